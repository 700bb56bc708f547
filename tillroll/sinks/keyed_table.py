"""A table with one current row per key, kept up to date by loads of new rows.

Every load writes only its own rows, each with its ``position`` in the feed, into a
numbered folder.  The current row of a key is the one with the greatest position over
all loads.  Loads may therefore come in any order and more than once.  Spark marks a
folder as complete last, and readers pass over folders without that mark, so a load
that stops half way leaves the table as it was.

Reading takes the newest merged folder and the loads after it.  :func:`merge` writes
such a folder from time to time, which keeps reads short.  Folders that a merge has
made superfluous stay until someone removes them.  One process loads at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.files import file_system, overwrite

POSITION = "position"
MERGE_EVERY = 16


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row with the greatest ``position`` of every key; copies of a row collapse before they move."""
    others = [column for column in rows.columns if column not in (*keys, POSITION)]
    best = F.max(F.struct(POSITION, *others)).alias("best")
    return rows.groupBy(*keys).agg(best).select(*keys, "best.*").select(rows.columns)


def complete_folders(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the complete folders of one kind, in order."""
    system, parent = file_system(spark, path)
    if not system.exists(parent):
        return []
    names = [status.getPath().getName() for status in system.listStatus(parent)]
    numbers = [int(name.rpartition("-")[2]) for name in names if re.fullmatch(rf"{kind}-[0-9]+", name)]
    return sorted(n for n in numbers if system.exists(file_system(spark, f"{path}/{kind}-{n}/_SUCCESS")[1]))


def _parts(spark: SparkSession, path: str) -> list[str]:
    """The folders that together hold the table."""
    merged = complete_folders(spark, path, "merged")[-1:]
    loads = [n for n in complete_folders(spark, path, "load") if not merged or n > merged[0]]
    return [*(f"{path}/merged-{n}" for n in merged), *(f"{path}/load-{n}" for n in loads)]


def next_load(spark: SparkSession, path: str) -> int:
    """The number of the next load.  A load that was stopped gives its number to the next one."""
    return max([0, *complete_folders(spark, path, "load")]) + 1


def add_load(rows: DataFrame, path: str, keys: Sequence[str], merge_every: int = MERGE_EVERY) -> None:
    """Add rows, which have the ``keys``, a ``position`` and any other columns, to the table at ``path``."""
    spark = rows.sparkSession
    number = next_load(spark, path)
    overwrite(newest(rows, keys).write).parquet(f"{path}/load-{number}")
    if number - max([0, *complete_folders(spark, path, "merged")]) >= merge_every:
        merge(spark, path, keys)


def current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key, with its ``position``."""
    parts = _parts(spark, path)
    if not parts:
        raise FileNotFoundError(f"{path} holds no complete load")
    rows = spark.read.schema(spark.read.parquet(parts[0]).schema).parquet(*parts)
    return rows if len(parts) == 1 else newest(rows, keys)


def merge(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Write the current rows as one folder, which later reads start from."""
    number = next_load(spark, path) - 1
    overwrite(current(spark, path, keys).write).parquet(f"{path}/merged-{number}")
