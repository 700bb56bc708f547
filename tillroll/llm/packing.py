"""Pack tokenized documents into as few sequences of fixed length as possible.

Texts are tokenized once; only documents longer than a sequence are cut.  Full
pieces are sequences of their own.  The others are dealt into blocks of a few
thousand, and a grouping genetic algorithm packs each block: a child takes
whole well-filled sequences from one parent, drops the other parent's
sequences that repeat their pieces, and gives the displaced pieces the best
fitting free space.  Several islands evolve every block and pass each other
their best packings between epochs.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_tokens import byte_vocabulary, default_ranks
from tillroll.llm.common import documents, map_texts, parts_for, saved

SEQUENCE_TOKENS = 1024
END_ID = 2
BLOCK_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 8
POPULATION = 4

def document_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece; a null text is empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = byte_vocabulary(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = vocabulary.encode(text or "") + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                # The first piece takes what is over, so that all others are full.
                ends = range((n - 1) % length + 1, n + 1, length)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], sizes: list[int], capacity: int) -> Bins:
    """Put each item, largest first, where it leaves the least space."""
    free: dict[int, list[int]] = {}
    spaces = 0

    def offer(space: int, place: int) -> None:
        nonlocal spaces
        free.setdefault(space, []).append(place)
        spaces |= 1 << space

    for place, held in enumerate(bins):
        offer(capacity - sum(sizes[i] for i in held), place)
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = spaces >> size
        if fitting:
            # The lowest set bit is the tightest space that is large enough.
            space = size + (fitting & -fitting).bit_length() - 1
            place = free[space].pop()
            if not free[space]:
                spaces &= ~(1 << space)
            bins[place].append(item)
        else:
            space, place = capacity, len(bins)
            bins.append([item])
        offer(space - size, place)
    return bins


def crossed(giver: Bins, taker: Bins, sizes: list[int], capacity: int, chance: random.Random) -> Bins:
    """A child of two packings."""
    full = [held for held in giver if sum(sizes[i] for i in held) >= 0.995 * capacity and chance.random() < 0.6]
    taken = {i for held in full for i in held}
    kept = [held for held in taker if taken.isdisjoint(held)]
    displaced = [i for held in taker if not taken.isdisjoint(held) for i in held if i not in taken]
    return best_fit([list(held) for held in [*full, *kept]], displaced, sizes, capacity)


def _worth(bins: Bins, sizes: list[int]) -> tuple[int, int]:
    """Fewer sequences first, then fuller ones."""
    return len(bins), -sum(sum(sizes[i] for i in held) ** 2 for held in bins)


def evolve(sizes: list[int], capacity: int, elites: list[Bins], seed: int) -> Bins:
    """Evolve packings of ``sizes`` from ``elites`` and fresh ones; return the best."""
    chance = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    people = [*elites]
    if not people:
        people.append(best_fit([], list(range(len(sizes))), sizes, capacity))
    while len(people) < POPULATION and len(min(people, key=len)) > fewest:
        # Start from a random half in random order, so that the packings differ.
        items = chance.sample(range(len(sizes)), len(sizes))
        half = best_fit([], items[: len(items) // 2], sizes, capacity)
        people.append(best_fit(half, items[len(items) // 2 :], sizes, capacity))
    for _ in range(GENERATIONS):
        people.sort(key=lambda bins: _worth(bins, sizes))
        if len(people[0]) <= fewest:
            break
        giver, taker = chance.sample(people, 2)
        people[-1] = min(people[-1], crossed(giver, taker, sizes, capacity, chance), key=lambda bins: _worth(bins, sizes))
    return min(people, key=lambda bins: _worth(bins, sizes))


def _places(bins: Bins, n: int) -> list[int]:
    places = [0] * n
    for place, held in enumerate(bins):
        for item in held:
            places[item] = place
    return places


def _packing(places: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(places, default=-1) + 1)]
    for item, place in enumerate(places):
        bins[place].append(item)
    return bins


def _epoch(blocks: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """One epoch on all islands of all blocks, started from the packings in ``elites``."""

    @F.pandas_udf("array<int>")
    def packed(sizes: pd.Series, elites: pd.Series, seed: pd.Series) -> pd.Series:
        out = []
        for lengths, best, n in zip(sizes, elites, seed):
            lengths = [int(x) for x in lengths]
            out.append(_places(evolve(lengths, capacity, [_packing([int(x) for x in e]) for e in best], int(n)), len(lengths)))
        return pd.Series(out, dtype=object)

    seed = F.xxhash64("block", "island", F.lit(epoch))
    return blocks.withColumn("places", packed("sizes", "elites", seed))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``capacity``."""
    pieces = saved(pieces.withColumn("key", F.monotonically_increasing_id()), "pack-pieces")
    open_pieces = pieces.filter(F.col("length") < capacity).select("key", "length")
    n_blocks = parts_for(open_pieces.count(), BLOCK_PIECES)
    blocks = (
        open_pieces.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("key", F.col("length").cast("int").alias("length")))).alias("held"))
        .select("block", F.col("held.key").alias("keys"), F.col("held.length").alias("sizes"))
    )
    blocks = saved(blocks, "pack-blocks")
    islands = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
    elites = F.array().cast("array<array<int>>").alias("elites")
    state = blocks.select("block", "sizes", elites)
    for epoch in range(EPOCHS):
        # The best packing of every island moves to all islands of its block.
        evolved = _epoch(state.select("*", islands).repartition(F.col("block"), F.col("island")), capacity, epoch)
        state = saved(
            evolved.groupBy("block").agg(F.first("sizes").alias("sizes"), F.collect_list("places").alias("elites")),
            "pack-elites",
        )
    best = F.reduce(
        "elites", F.element_at("elites", 1),
        lambda a, b: F.when(F.array_max(b) < F.array_max(a), b).otherwise(a),
    )
    in_order = Window.partitionBy("block", "places").orderBy("keys").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        state.select("block", best.alias("places")).join(blocks, "block")
        .select("block", F.explode(F.arrays_zip("keys", "sizes", "places")).alias("p"))
        .select("block", "p.*")
        .select(
            F.col("keys").alias("key"),
            (F.col("block") * (1 << 20) + F.col("places")).cast("long").alias("sequence_id"),
            F.coalesce(F.sum("sizes").over(in_order), F.lit(0)).cast("long").alias("offset"),
        )
    )
    full = pieces.filter(F.col("length") >= capacity)
    return (
        pieces.join(placed, "key")
        .unionByName(full.withColumns({"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")}))
        .drop("key")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every row of ``docs`` into sequences of up to ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A document is its token ids and an end id; a null text
    is empty and has only the end id.  Repeated rows are packed each.
    """
    return pack_pieces(document_pieces(docs, tokenizer or default_ranks(), length), length)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(documents(spark, root))
