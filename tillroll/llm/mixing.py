"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by hash and laid end to end, then cut
into blocks of equal word counts.  The schedule walks the golden-ratio
sequence; a point falls into one source's stretch of the cumulative targets
and takes the next block of that source.  Any stretch of the schedule is thus
mixed close to the targets.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD_PATTERN, documents, parts_for, saved

SLOTS = 1 << 18
# 2^32 divided by the golden ratio: multiples of it, modulo 2^32, fill the range evenly.
GOLDEN_STEP = 2654435769


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Targets per source from its size.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order (null
    last) get the weights in turn.  Together they receive ``share`` times all words,
    none more than ``most`` times its own; what a capped source leaves goes to the
    others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    # In this order the capped sources come first.
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    # The first source that is not capped sets the level of all that follow.
    level = F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))
    return (
        sizes.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("budget", share * F.sum("source_size").over(everyone))
        .withColumn("capped", F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open"))
        .withColumn("level", F.max(level).over(everyone))
        .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))))
        .select("number", "source", "source_size", "target", "budget")
    )


def _laid_out(rows: DataFrame, parts: int) -> DataFrame:
    """Add ``start``: the words of the same source before each row in shuffled order."""
    keys = ["number", "part"]
    rows = rows.withColumn("part", F.floor((F.col("shuffle") / 2.0**63 + 1) / 2 * parts).cast("int"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(keys).agg(F.sum("size").alias("words")).select(
        *keys, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy(keys).orderBy("shuffle", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, keys)
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("part", "offset")
    )


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The order of the mix: ``slot``, source ``number``, ``block`` and the share of the block taken.

    ``targets`` comes from :func:`source_targets`.  Blocks of a source are taken in
    turn, from the first again after the last.  The few slots by which the sequence
    misses a source's target are added at the end, and surplus ones are left out.
    """
    spark = targets.sparkSession
    upper = F.sum("target").over(Window.orderBy("number")) / F.col("budget")
    quota = F.col("target") / F.col("source_size") * F.col("blocks")
    sources = (
        targets.filter("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") * slots / F.col("budget")))
        .withColumn("quota", quota)
        .withColumn("upper", upper)
        .withColumn("lower", F.coalesce(F.lag("upper").over(Window.orderBy("number")), F.lit(0.0)))
        # Cells of the unit range turn the range lookup into an equality join.
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("lower") * 1024), F.floor(F.col("upper") * 1024))))
    )
    point = F.pmod(F.col("id") * GOLDEN_STEP, F.lit(1 << 32)) / float(1 << 32)
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * 1024))
        .join(sources, "cell")
        .filter("point >= lower and point < upper")
        .withColumn("turn", F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1)
        .select("slot", "number", "turn")
    )
    counted = drawn.groupBy("number").agg(F.count("*").alias("turns"))
    plain = sources.select("number", "blocks", "quota").distinct()
    missing = (
        plain.join(counted, "number", "left")
        .withColumn("turns", F.coalesce("turns", F.lit(0)))
        .filter(F.col("turns") < F.ceil("quota"))
        .select(F.lit(slots).cast("long").alias("slot"), "number", F.explode(F.sequence("turns", F.ceil("quota") - 1)).alias("turn"))
    )
    return (
        drawn.unionByName(missing)
        .join(plain, "number")
        .filter(F.col("turn") < F.col("quota"))
        .select(
            "slot", "number", "blocks", (F.col("turn") % F.col("blocks")).alias("block"),
            F.least(F.lit(1.0), F.col("quota") - F.col("turn")).alias("part_taken"),
        )
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, slots: int = SLOTS
) -> DataFrame:
    """Words that the mix takes of every document.

    Returns ``doc_id, size, source, source_size, target, shuffle, taken``, one row per
    row of ``docs``; ``shuffle`` is the hash that orders the documents of a source.  ``size`` is the number of words, 0 for a null text.  A document taken
    twice counts twice in ``taken``, which never exceeds ``most`` times its size.
    Null sources form one source.  Runs over the same rows agree.
    """
    rows = saved(
        docs.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            _shuffle_key().alias("shuffle"),
        ),
        "mix-rows",
    )
    targets = saved(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most),
        "mix-targets",
    )
    known = rows.join(targets.drop("budget"), rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    placed = _laid_out(known, parts_for(rows.count()))

    taken = (
        F.least(F.col("start") + F.col("size"), _edge(F.col("block") + 1)) - F.greatest("start", _edge(F.col("block")))
    ) * F.col("passes")
    used = schedule(targets, slots).groupBy("number", "blocks", "block").agg(F.sum("part_taken").alias("passes"))
    blocks = used.select("number", "blocks").distinct()
    keys = ["doc_id", "size", "source", "source_size", "target", "shuffle", "start", "number"]
    first = F.floor(F.col("start") * F.col("blocks") / F.col("source_size"))
    last = F.floor((F.col("start") + F.col("size") - 1) * F.col("blocks") / F.col("source_size"))
    filled = (
        placed.filter("size > 0")
        .join(blocks, "number")
        .withColumn("block", F.explode(F.sequence(F.greatest(first - 1, F.lit(0)), F.least(last + 1, F.col("blocks") - 1))))
        .join(used.drop("blocks"), ["number", "block"], "left")
        .groupBy(keys)
        .agg(F.sum(F.greatest(F.coalesce(taken, F.lit(0)), F.lit(0))).alias("taken"))
    )
    empty = placed.filter("size = 0").withColumn("taken", F.lit(0.0))
    columns = ["doc_id", "size", "source", "source_size", "target", "shuffle", F.round("taken").cast("long").alias("taken")]
    return filled.select(columns).unionByName(empty.select(columns))


def _shuffle_key() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def _edge(block: Column) -> Column:
    """First word of a block; a source's blocks differ by one word at most."""
    return F.floor(block * F.col("source_size") / F.col("blocks"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when the sources are mixed 3 : 1 : 2."""
    return mix_sources(documents(spark, root)).drop("source", "shuffle")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes its words, to the nearest whole time."""
    times = mix_sources(docs).groupBy("shuffle").agg(
        F.round(F.try_divide(F.sum("taken"), F.max("size"))).cast("int").alias("times")
    )
    return (
        docs.select(F.struct("*").alias("row"), _shuffle_key().alias("shuffle"))
        .dropDuplicates(["shuffle"])
        .join(times.filter("times > 0"), "shuffle")
        .select("row", F.explode(F.sequence(F.lit(1), "times")))
        .select("row.*")
    )
