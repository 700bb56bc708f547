"""Per-row actions run where the rows live."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame


def run_on_each_row(df: DataFrame, action: Callable[[Any], None] | None = None) -> int:
    """Apply ``action`` to every row of ``df`` inside the executors; return the rows visited.

    Rows are never gathered on the driver: each task walks its own partition.
    The visit count is an accumulator updated inside an action, which Spark
    applies exactly once per successful task even when tasks are retried.
    """
    # A local function travels to the executors by value, so the default
    # needs nothing importable there.
    act = action if action is not None else (lambda _row: None)
    visited = df.sparkSession.sparkContext.accumulator(0)

    def visit_partition(rows) -> None:
        n = 0
        for row in rows:
            act(row)
            n += 1
        visited.add(n)

    df.foreachPartition(visit_partition)
    return int(visited.value)
