"""Split a corpus into contiguous shards whose largest one is as small as possible.

Documents with equal texts stay together.  Texts are laid out by hash and
gathered into at most 65,536 ordered atoms, so the list of atom sizes has a
fixed bound whatever the corpus.  The smallest capacity with which a greedy
pass needs no more than the wanted shards is found by binary search; the cuts
then follow from it.  Everything per document is a DataFrame expression.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, parts_for, saved, utf8_crc32

ATOM_BITS = 16
ROW_OVERHEAD = 8


def shard_ends(sizes: list[int], shards: int) -> list[int]:
    """Ends (exclusive) of ``shards`` contiguous runs of ``sizes``, with the smallest possible largest run."""
    ends = [0, *accumulate(sizes)]

    def fits(start: int, left: int, capacity: int) -> bool:
        for _ in range(left):
            start = bisect_right(ends, ends[start] + capacity) - 1
        return start == len(sizes)

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(0, shards, middle):
            high = middle
        else:
            low = middle + 1

    # Several sets of cuts reach that capacity; take the most even one, so that
    # one large atom does not leave later shards empty.
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        goal = ends[start] + (ends[-1] - ends[start]) / left
        below = max(start, bisect_right(ends, goal) - 1)
        options = sorted({below, min(below + 1, len(sizes))}, key=lambda end: abs(ends[end] - goal))
        options.append(bisect_right(ends, ends[start] + low) - 1)
        start = next(end for end in options if ends[end] - ends[start] <= low and fits(end, left - 1, low))
        cuts.append(start)
    return cuts


def _shard_of(atom: Column, sizes: dict[int, int], shards: int) -> Column:
    """The shard of an atom: atoms above an even share come first, the others in hash order."""
    share = sum(sizes.values()) / shards
    large = sorted(a for a, size in sizes.items() if size > share)
    key = {a: large.index(a) if a in large else len(large) + a for a in sizes}
    order = sorted(sizes, key=key.get)
    position = atom + len(large)
    for place, a in enumerate(large):
        position = F.when(atom == a, place).otherwise(position)
    starts = [key[order[cut]] for cut in shard_ends([sizes[a] for a in order], shards)[:-1] if cut < len(order)]
    return sum(((position >= start).cast("int") for start in starts), F.lit(0))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give every row of ``docs`` a shard and a place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` from 0 and ``slot``, gapless from 0 in each shard.  A null text has
    no bytes, and null texts form one group.  Repeated rows keep a slot each.  An
    empty table gives an empty result; other columns are ignored.
    """
    rows = saved(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
            utf8_crc32("text").alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64("text"), 64 - ATOM_BITS).cast("int").alias("atom"),
        ),
        "shard-rows",
    )
    atoms = rows.groupBy("atom").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {a["atom"]: a["size"] for a in atoms}
    parts = parts_for(sum(a["n"] for a in atoms) // shards)

    placed = rows.withColumn("shard", _shard_of(F.col("atom"), sizes, shards)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )


def run_document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
