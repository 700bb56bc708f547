"""Repeating rows by a count, safely for any count.

A generator hands every row it makes from one input row downstream at once,
so exploding a range of n numbers costs memory proportional to n in one
task.  ``repeat_rows`` keeps that bounded: rows whose count is at most
``block`` expand directly, with no shuffle; larger counts first expand into
blocks, which are spread over tasks, and every block then expands into at
most ``block`` rows.  A single huge count is thereby split across the
cluster instead of filling one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.nested import inclusive_range

REPEAT_BLOCK = 4096

_COUNT = "_repeat_count"
_BLOCK = "_repeat_block"


def _cores(df: DataFrame) -> int:
    """Task slots of the cluster: the spread that keeps every core busy."""
    try:
        return max(1, df.sparkSession.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def repeat_rows(df: DataFrame, count: Column, index: str, block: int = REPEAT_BLOCK) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times, numbered 1..count in column ``index`` (bigint).

    Rows with a null, zero or negative count vanish.
    """
    columns = df.columns
    counted = df.withColumn(_COUNT, count.cast("bigint"))
    one = F.lit(1).cast("bigint")
    direct = counted.where(F.col(_COUNT) <= F.lit(block)).select(
        *columns, F.explode(inclusive_range(one, F.col(_COUNT), "bigint")).alias(index)
    )
    last_block = F.floor((F.col(_COUNT) - F.lit(1)) / F.lit(block))
    blocks = counted.where(F.col(_COUNT) > F.lit(block)).select(
        *columns, _COUNT, F.explode(inclusive_range(F.lit(0).cast("bigint"), last_block, "bigint")).alias(_BLOCK)
    )
    spread = blocks.repartition(_cores(df), *[F.col(c) for c in blocks.columns])
    first = F.col(_BLOCK) * F.lit(block) + F.lit(1)
    last = F.least(F.col(_COUNT), (F.col(_BLOCK) + F.lit(1)) * F.lit(block))
    blocked = spread.select(*columns, F.explode(F.sequence(first, last)).alias(index))
    return direct.unionByName(blocked)
