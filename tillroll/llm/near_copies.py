"""Near-copies by DartMinHash signatures, banded joining and exact confirmation.

The five-word shingles of a text form a weighted set: a shingle that occurs w
times owns a region of w unit cells.  Hashed darts fall on every cell at
random ranks, the same ones whichever text the cell is in.  A text throws only
as many darts as it needs to hit all coordinates of its signature and keeps
the earliest dart of each.  Two texts agree in a coordinate with a probability
equal to their weighted Jaccard similarity.

Texts that share a band of coordinates are candidates.  In each band a text
first meets its neighbour and the band's first text, so a group of thousands of
copies stays linear; links are confirmed exactly and joined into classes.  Then
all pairs that share a band but not a class are settled: in small bands each is
compared, and the texts of large bands are joined on their rarest shingles, of
which two texts that are similar enough have at least one in common.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, saved, stretches
from tillroll.llm.text_hashes import BASE, BLOCK_BYTES, Texts, mixed, ngrams, repeated

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 40
BAND_ROWS = 6
NEIGHBOURS = 8
# Texts with one rare shingle are joined in portions of about this many.
PORTION = 1000


def cells(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The unit cells of all texts' shingles, as hashes, and the text of each.

    A text with fewer than five words has one shingle: all its words.
    """
    laid = Texts(texts)
    words, doc = laid.word_hashes(), laid.word_doc
    grams, first = ngrams(words, doc, SHINGLE_WORDS)
    owner = doc[first]
    count = np.bincount(doc, minlength=laid.n)
    for n in range(1, SHINGLE_WORDS):
        short, start = ngrams(words, doc, n)
        whole = count[doc[start]] == n
        grams, owner = np.concatenate([grams, short[whole]]), np.concatenate([owner, doc[start][whole]])
    # The second and later copies of a shingle in a text are cells of their own.
    keyed = grams ^ mixed(owner.astype(np.uint64) + BASE)
    again = np.flatnonzero(repeated(keyed))
    order = again[np.argsort(keyed[again], kind="stable")]
    ordered = keyed[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(order)]
    place = np.arange(len(order))
    copy = place - np.maximum.accumulate(np.where(fresh, place, 0))
    later, copy = order[copy > 0], copy[copy > 0]
    grams[later] = mixed(grams[later] + copy.astype(np.uint64) * BASE)
    return grams, owner


def signatures(texts: Sequence[bytes], coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``coordinates`` dart ids per text, and whether the text has any words."""
    cell, owner = cells(texts)
    weight = np.bincount(owner, minlength=len(texts))
    found = np.zeros((len(texts), coordinates), np.uint64)
    earliest = np.full(len(texts) * coordinates, np.inf)
    # This many darts hit all coordinates most times; a text that misses some throws twice as many.
    limit = (coordinates * np.log(coordinates) + 2 * coordinates) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        active = np.flatnonzero(open_texts[owner])
        dart, who, rank = cell[active], owner[active], np.zeros(len(active))
        while len(dart):
            # The next dart on a cell follows the last one by an exponential gap.
            dart = mixed(dart + BASE)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
            near = rank <= limit[who]
            dart, who, rank = dart[near], who[near], rank[near]
            target = who * coordinates + (mixed(dart ^ BASE) % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(earliest, target, rank)
            first = rank == earliest[target]
            found.reshape(-1)[target[first]] = dart[first]
        open_texts &= np.isinf(earliest.reshape(len(texts), -1)).any(axis=1)
        limit = limit * 2
    return found, weight > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Some rows at a time and their texts, so that few texts are held twice."""
    for batch in batches:
        for first, last in stretches(pc.binary_length(batch["text"]).to_pylist(), BLOCK_BYTES):
            rows = batch.slice(first, last - first)
            yield rows, rows["text"].cast(pa.binary()).to_pylist()


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = np.random.default_rng(7).integers(1, 1 << 63, BAND_ROWS).astype(np.uint64) | np.uint64(1)
    band_seed = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for rows, texts in _blocks(batches):
        found, filled = signatures(texts, BANDS * BAND_ROWS)
        keys = mixed((found.reshape(-1, BANDS, BAND_ROWS) * weights).sum(axis=2, dtype=np.uint64) ^ band_seed)[filled]
        node = rows["node"].to_numpy()[filled]
        yield pa.RecordBatch.from_pydict({"band": keys.reshape(-1).view(np.int64), "node": np.repeat(node, BANDS)})


def similarities(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    n = len(left)
    cell, owner = cells([*left, *right])
    pair = owner % n
    # A cell occurs once in a text, so a value met twice in a pair is in both texts.
    shared = repeated(cell ^ mixed(pair.astype(np.uint64) + BASE)) & (owner < n)
    both = np.bincount(pair[shared], minlength=n)
    return both / np.maximum(np.bincount(pair, minlength=n) - both, 1)


def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    out = [np.zeros(0)]
    for first, last in stretches((len(a) + len(b) for a, b in zip(left, right)), BLOCK_BYTES):
        out.append(similarities([t.encode() for t in left.iloc[first:last]], [t.encode() for t in right.iloc[first:last]]))
    return pd.Series(np.concatenate(out))


def components(links: DataFrame) -> DataFrame:
    """The smallest node connected to every node of ``links(a, b)``: ``node, root``.

    Each pass hangs all larger neighbours of a node, then all smaller ones, on its
    smallest neighbour, until only stars are left.
    """
    edges = saved(_downward(links), "class-links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _downward(large.unionByName(least.select("a", F.col("m").alias("b"))))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").toDF("a", "b").unionByName(least.toDF("a", "b"))
        edges = saved(_downward(small), "class-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
            return edges.toDF("node", "root").unionByName(roots)
        state = now


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()


def text_node() -> Column:
    """The 64-bit hash that stands for a text."""
    return F.xxhash64("text")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    similarity = F.pandas_udf(_similarity, "double")
    return pairs.join(left, "a").join(right, "b").filter(similarity("text_a", "text_b") >= SIMILARITY).select("a", "b")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Every text with the first one of its band, and with its neighbour."""
    # Large bands are cut into pieces; the first text of the band holds them together.
    piece = F.pmod("node", F.ceil(F.col("n") / 10_000).cast("long"))
    beside = F.lag("node").over(Window.partitionBy("band", piece).orderBy("node"))
    return _downward(
        members.withColumn("beside", beside)
        .select(F.col("node").alias("a"), F.explode(F.array("first", F.coalesce("beside", "first"))).alias("b"))
    )


def _small_band_pairs(classed: DataFrame) -> DataFrame:
    """All pairs of different classes in bands of up to ``NEIGHBOURS + 1`` texts."""
    order = Window.partitionBy("band").orderBy("node")
    near = F.array(*[F.lag(F.struct("node", "root"), k).over(order) for k in range(1, NEIGHBOURS + 1)])
    return _downward(
        classed.filter(F.col("n") <= NEIGHBOURS + 1).withColumn("near", near)
        .select("node", "root", F.explode("near").alias("other"))
        .filter("other is not null and other.root != root")
        .select(F.col("node").alias("a"), F.col("other.node").alias("b"))
    )


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _blocks(batches):
        cell, owner = cells(texts)
        size = np.bincount(owner, minlength=len(texts))
        yield pa.RecordBatch.from_pydict({
            "cell": cell.view(np.int64), "node": rows["node"].to_numpy()[owner],
            "root": rows["root"].to_numpy()[owner], "size": size[owner],
        })


def rare_cell_pairs(texts: DataFrame) -> DataFrame:
    """Every pair of ``texts(node, root, text)`` of different roots that can be similar enough.

    Two texts of x and y cells need s / (1 + s) * (x + y) cells in common for a
    similarity of s.  With all cells in one order, rarest first, the first one in
    common then has at least as many cells from it on in both texts.  So it is among
    the first cells of both, and only these are joined.
    """
    rows = saved(texts.mapInArrow(_cells, "cell long, node long, root long, size long"), "copy-cells")
    by_root = rows.groupBy("cell", "root").agg(F.count("*").alias("n"))
    spread = by_root.groupBy("cell").agg(
        F.sum("n").alias("n"), F.max_by("root", "n").alias("main"), (F.count("*") > 1).alias("mixed"),
    )
    order = Window.partitionBy("node").orderBy("n", "cell")
    # A little room for rounding; the exact comparison follows.
    room = 1e-6
    left = F.col("size") - F.col("place")
    leading = saved(
        rows.join(spread, "cell").withColumn("place", F.row_number().over(order) - 1)
        .filter(F.col("mixed") & (left >= SIMILARITY * F.col("size") - room))
        .select("cell", "node", "root", "size", left.alias("left"), (F.col("root") == F.col("main")).alias("in_main"),
                F.ceil(F.col("n") / PORTION).cast("int").alias("portions")),
        "copy-leading-cells",
    )
    # Texts of a cell's largest class meet only those outside it.
    sides = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    need = SIMILARITY / (1 + SIMILARITY)
    smaller = (
        leading.filter(F.col("left") >= 2 * need * F.col("size") - room)
        .withColumn("main", F.explode(sides))
        .withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
        .select("cell", "main", "portion", F.struct("size", "node").alias("x"), F.col("root").alias("root_x"), F.col("left").alias("left_x"))
    )
    larger = leading.select(
        "cell", F.col("in_main").alias("main"), F.pmod(F.xxhash64("node"), "portions").cast("int").alias("portion"),
        F.struct("size", "node").alias("y"), F.col("root").alias("root_y"), F.col("left").alias("left_y"),
    )
    enough = F.least("left_x", "left_y") >= need * (F.col("x.size") + F.col("y.size")) - room
    return _downward(
        smaller.join(larger, ["cell", "main", "portion"]).filter((F.col("root_x") != F.col("root_y")) & (F.col("x") < F.col("y")) & enough)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )


def _missing_pairs(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs that share a band but no class, without those in large bands that cannot be similar enough."""
    classed = members.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = classed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    classed = saved(classed.join(split.filter("low != high").select("band", "n"), "band"), "copy-open-bands")
    crowded = classed.filter(F.col("n") > NEIGHBOURS + 1).select("node", "root").distinct()
    return _small_band_pairs(classed).unionByName(rare_cell_pairs(texts.join(crowded, "node"))).distinct()


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """The class of every distinct text of ``docs``: ``node, class_id``.

    ``node`` is the text's hash (see :func:`text_node`); ``class_id`` is the smallest
    ``doc_id`` in the class.  Null texts have no class.  Texts without words are
    copies only of equal texts.
    """
    rows = docs.select("doc_id", "text").filter("text is not null").withColumn("node", text_node())
    nodes = saved(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "copy-nodes")
    bands = saved(rows.select("node", "text").mapInArrow(_bands, "band long, node long"), "copy-bands")
    shared = (
        bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
        .filter("first != last").select("band", "first", "n")
    )
    members = saved(bands.join(shared, "band").distinct(), "copy-members")
    wanted = nodes.join(members.select("node").distinct(), "node")
    texts = saved(rows.join(wanted, ["node", "doc_id"], "left_semi").dropDuplicates(["node"]).select("node", "text"), "copy-texts")

    tested = saved(_first_pairs(members), "copy-pairs")
    links = saved(_confirmed(tested, texts), "copy-links")
    pairs = saved(_missing_pairs(members, components(links), texts).join(tested, ["a", "b"], "left_anti"), "copy-pairs")
    roots = components(links.unionByName(_confirmed(pairs, texts)))

    classed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classed.join(ids, "root").select("node", "class_id")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``.

    Rows with the same ``class_id`` are copies or linked by a chain of near-copies
    with a similarity of 0.8 or more.  A null text stands alone under its own id.
    """
    classes = near_copy_classes(docs)
    return (
        docs.select("doc_id", F.when(F.col("text").isNotNull(), text_node()).alias("node"))
        .join(classes, "node", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per class, the one with the smallest ``doc_id``, and all null texts."""
    classes = near_copy_classes(docs)
    # Whole rows travel as one column, so their names cannot clash.
    rows = docs.filter("text is not null").select(F.struct("*").alias("row"), text_node().alias("node")).join(classes, "node")
    firsts = rows.filter(F.col("row.doc_id").eqNullSafe(F.col("class_id"))).dropDuplicates(["class_id"])
    return firsts.select("row.*").unionByName(docs.filter("text is null"))


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy class of all documents."""
    return near_copies(documents(spark, root))
