"""Remove passages that occurred earlier in the corpus, by suffix arrays.

A byte is removed when a string of 100 bytes that covers it also starts earlier:
in a document with a smaller id, or before it in the same document.

* Every 100-byte string has an anchor, the smallest hash of its 24-byte strings,
  so equal strings have equal anchors.  Only text around anchors that occur more
  than once can repeat.
* That text is dealt into shards by anchor.  Each shard gets a suffix array,
  refined by doubling the sorted length while suffixes that are already told
  apart stay in place (Larsson and Sadakane).  Common prefix lengths of
  neighbours follow in text order, where the next length is mostly one less than
  the last (Kasai).
* An anchor with more text than one shard holds continues in the next one, in
  document order.  A later shard looks its strings up by binary search in the
  merged strings of the earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents
from tillroll.llm.text_hashes import blocks, rolling

SPAN = 100
ANCHOR = 24
# Small enough for a processor's cache; positions and ranks must fit in 20 bits each.
SHARD_BYTES = 1 << 18
PLACES = 1 << 16
# An anchor's first start and number of starts travel as one number; fewer than this many starts share one.
PLACE_STARTS = 128


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    held, out = 1, values
    while held * 2 <= width:
        out = np.minimum(out[:-held], out[held:])
        held *= 2
    rest = width - held
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text: hash, first start and number of starts of the strings that have it."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < SPAN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The low bits tell places apart, so that a recurring anchor counts each time.
    place = np.arange(len(data) - ANCHOR + 1, dtype=np.uint64) % np.uint64(PLACES)
    smallest = window_minimum(rolling(data, ANCHOR) // np.uint64(PLACES) * np.uint64(PLACES) + place, SPAN - ANCHOR + 1)
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    count = np.diff(np.append(first, len(smallest)))
    # Where places start anew, one row may stand for two occurrences; it counts as two.
    times = 1 + (first // PLACES != (first + count + SPAN - ANCHOR) // PLACES)
    return tuple(np.repeat(x, times) for x in (smallest[first] // np.uint64(PLACES), first, count))


def suffix_order(data: np.ndarray, depth: int, room: np.ndarray) -> np.ndarray:
    """Positions of ``data`` with ``depth`` bytes of room, in the order of those bytes, equal ones by position.

    ``room`` says how many bytes from each position on belong together.  ``data`` has
    fewer than 2^20 bytes.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(5, np.uint8)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(5):
        key = key << 8 | padded[k : k + n]
    key = np.sort(key << 20 | np.arange(n))
    order, head = key & 0xFFFFF, key >> 20
    place = np.arange(n)
    start = np.maximum.accumulate(np.where(np.concatenate([[True], head[1:] != head[:-1]]), place, 0))
    rank = np.zeros(n + depth, np.int64)  # position of the first suffix that is equal so far, from 1
    rank[order] = start + 1
    known = 5
    while known < depth:
        step = min(known, depth - known)
        # Suffixes with a rank of their own are settled, and short ones are sorted as far as they go.
        again = np.flatnonzero((np.bincount(rank[:n], minlength=n + 1)[rank[:n]] > 1) & (room >= known + step))
        if not len(again):
            break
        key = np.sort(rank[again] << 40 | rank[again + step] << 20 | again)
        suffix, both, group = key & 0xFFFFF, key >> 20, key >> 40
        place = np.arange(len(key))
        fresh = np.concatenate([[True], both[1:] != both[:-1]])
        group_start = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), place, 0))
        start = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[suffix] = group + start - group_start
        known += step
    whole = np.flatnonzero(room >= depth)
    return np.sort(rank[whole] << 20 | whole) & 0xFFFFF


def common_prefixes(data: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """For every position in ``order``, the bytes it has in common with the one before it there.

    Lengths are worked out in text order.  Where a position and its neighbour both
    moved on by one equal byte, the length is one less; the others are compared,
    until ``enough`` bytes agree.
    """
    n = len(data)
    words = np.zeros(n + 8, np.uint64)
    for k in range(8):
        words[: n - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    before = np.full(n + 1, -2, np.int64)
    before[order[1:]] = order[:-1]
    here = np.sort(order[1:])
    last = before[here - 1]
    follows = (before[here] == last + 1) & (here > 0) & (last >= 0) & (data[here - 1] == data[last])
    length = np.zeros(n + 1, np.int64)
    open_at = here[~follows]
    left, right = open_at.copy(), before[open_at].copy()
    while len(open_at):
        differ = words[left] ^ words[right]
        same = (differ == 0) & (left < n) & (right < n)
        lowest = differ[~same] & (~differ[~same] + np.uint64(1))
        length[open_at[~same]] += np.where(lowest > 0, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8, 0)
        length[open_at[same]] += 8
        same &= length[open_at] < enough
        open_at, left, right = open_at[same], np.minimum(left[same] + 8, n), np.minimum(right[same] + 8, n)
    # A run of following positions counts down from the compared one before it.
    anchor = np.maximum.accumulate(np.where(~follows, np.arange(len(here)), 0)) if len(here) else here
    length[here] = np.maximum(length[here[anchor]] - (here - here[anchor]), 0)
    out = length[order]
    out[:1] = 0
    return out


class _Earlier:
    """Strings of the last anchor of the shards so far, in case it continues."""

    def __init__(self) -> None:
        self.anchor: int | None = None
        self.strings = np.zeros(0, np.uint64)


def repeats_in_shard(passages: pd.DataFrame, earlier: _Earlier) -> pd.DataFrame:
    """Spans of a shard's passages that occurred earlier: ``row_key, first, last``.

    ``passages`` are sorted by anchor and document order.
    """
    sizes = np.array([len(p) for p in passages["passage"]])
    data = np.frombuffer(b"".join(passages["passage"]), np.uint8)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    room = ends[owner] - np.arange(len(data))
    is_start = room >= SPAN

    order = suffix_order(data, SPAN, room)
    found = np.zeros(len(data), bool)
    # Fewer than SPAN starts follow each other in a passage, so lengths beyond 2 * SPAN tell no more.
    found[order] = common_prefixes(data, order, 2 * SPAN) >= SPAN

    anchor = passages["anchor"].to_numpy()
    strings = rolling(data, SPAN)
    if earlier.anchor == anchor[0] and len(earlier.strings):
        mine = np.flatnonzero(is_start & (anchor[owner] == anchor[0]))
        at = np.minimum(np.searchsorted(earlier.strings, strings[mine]), len(earlier.strings) - 1)
        found[mine[earlier.strings[at] == strings[mine]]] = True
    last = np.unique(strings[np.flatnonzero(is_start & (anchor[owner] == anchor[-1]))])
    earlier.strings = np.union1d(earlier.strings, last) if earlier.anchor == anchor[-1] else last
    earlier.anchor = anchor[-1]

    edges = np.diff((found & is_start).astype(np.int8), prepend=0, append=0)
    # Starts of two passages never touch, since each passage ends with bytes that start nothing.
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    row = owner[first]
    offset = passages["start"].to_numpy()[row] - begins[row]
    return pd.DataFrame({
        "row_key": passages["row_key"].to_numpy()[row], "first": first + offset, "last": end - 1 + SPAN + offset,
    })


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [anchors(t.encode()) for t in batch["text"]]
        yield pd.DataFrame({
            "row_key": np.repeat(batch["row_key"].to_numpy(), [len(f[0]) for f in found]),
            "anchor": np.concatenate([f[0] for f in found]).view(np.int64),
            "place": np.concatenate([f[1] * PLACE_STARTS + f[2] for f in found]),
        }) if found else pd.DataFrame({"row_key": [], "anchor": [], "place": []})


def _passage_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t.encode() for t in batch["text"]]
        for first, last in blocks(texts):
            part = batch.iloc[first:last]
            # A repeated row brings each of its anchors twice.
            hits = [
                np.unique(np.stack([place, anchor]), axis=1) for place, anchor in zip(part["place"], part["anchor"])
            ]
            sizes = [h.shape[1] for h in hits]
            place, anchor = np.concatenate(hits, axis=1)
            start, starts = place // PLACE_STARTS, place % PLACE_STARTS
            owner = np.repeat(np.arange(first, last), sizes)
            yield pd.DataFrame({
                "anchor": anchor, "doc_id": part["doc_id"].astype("Int64").repeat(sizes).array,
                "row_key": np.repeat(part["row_key"].to_numpy(), sizes), "start": start,
                "passage": [texts[o][s : s + n + SPAN - 1] for o, s, n in zip(owner, start, starts)],
            })


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather sorted passages into shards and report their repeats."""
    earlier = _Earlier()
    held: list[pd.DataFrame] = []
    size, last = 0, None
    for batch in batches:
        # A repeated row has the same passages at the same places; one of each counts.
        places = batch[["anchor", "row_key", "start"]].to_numpy()
        if not len(places):
            continue
        again = (places == np.vstack([places[:1] if last is None else last, places[:-1]])).all(axis=1)
        again[0] &= last is not None
        last = places[-1:]
        batch = batch[~again]
        sizes = batch["passage"].str.len().to_numpy()
        begin = 0
        for row, n in enumerate(sizes):
            if size + n >= SHARD_BYTES:
                yield repeats_in_shard(pd.concat([*held, batch.iloc[begin:row]], ignore_index=True), earlier)
                held, size, begin = [], 0, row
            size += n
        held.append(batch.iloc[begin:])
    if size:
        yield repeats_in_shard(pd.concat(held, ignore_index=True), earlier)


def _cut(text: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
    """Texts without the spans, and how much went."""
    rows = []
    for t, first_of, last_of in zip(text, firsts, lasts):
        data = t.encode() if t is not None else b""
        kept, at, removed, runs = [], 0, 0, 0
        end = -1
        for first, last in sorted(zip(first_of, last_of)) if first_of is not None else ():
            if last <= end:
                continue
            runs += first > end
            begin = max(first, end, 0)
            kept.append(data[at:begin])
            removed += last - begin
            at = end = last
        rows.append((removed, runs, b"".join([*kept, data[at:]])))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def _cut_to_characters(text: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
    """Like :func:`_cut`, but of a character that a cut divides, nothing stays."""
    cut = _cut(text, firsts, lasts)
    return cut.assign(kept=[kept.decode(errors="ignore").encode() for kept in cut["kept"]])


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _later_copies(docs: DataFrame) -> DataFrame:
    """``row_key, first, last`` of the whole text of every document whose text an earlier one has."""
    sizes = docs.filter(F.octet_length("text") >= SPAN).select(
        F.xxhash64("text").alias("text_key"), F.hash("text").alias("check"),
        F.struct("doc_id", _row_key().alias("row_key")).alias("place"), F.octet_length("text").cast("long").alias("last"),
    )
    earliest = sizes.groupBy("text_key", "check").agg(F.min("place").alias("earliest"))
    later = sizes.join(earliest, ["text_key", "check"]).filter("place.row_key != earliest.row_key")
    return later.select("place.row_key", F.lit(0).cast("long").alias("first"), "last").distinct()


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Every ``row`` of ``docs``, as a struct, with ``n_bytes, n_removed, n_spans`` and the bytes ``kept``.

    Texts count as UTF-8 and a null one as empty; matches never cross documents.
    Repeated rows (the same id and text) are one document and get the same result.
    Different texts under one id come in the order of a hash.  Null ids come first.
    ``kept`` may end or start inside a character where a repeat does; with
    ``whole_characters`` what is left of such a character goes too.
    """
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key")).filter("row_key is not null")
    found = docs.select(_row_key().alias("row_key"), "text").filter(F.octet_length("text") >= SPAN).mapInPandas(
        _anchor_rows, "row_key long, anchor long, place long"
    )
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    hits = found.join(shared, "anchor").groupBy("row_key").agg(F.collect_list(F.struct("anchor", "place")).alias("hits"))
    # A later copy of a whole text repeats from end to end, so its passages need no sorting.
    copies = _later_copies(docs)
    passages = rows.join(hits.join(copies, "row_key", "left_anti"), "row_key").select(
        "row_key", "row.doc_id", "row.text", "hits.anchor", "hits.place"
    ).mapInPandas(
        _passage_rows, "anchor long, doc_id long, row_key long, start long, passage binary"
    )
    spans = (
        passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "row_key", "start")
        .mapInPandas(_shards, "row_key long, first long, last long").unionByName(copies)
        .groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    # Spark would cut every text again for each filter on the results of a deterministic function.
    cut = F.pandas_udf(
        _cut_to_characters if whole_characters else _cut, "n_removed long, n_spans long, kept binary"
    ).asNondeterministic()
    # Texts without repeats stay as they are and need not go to Python.
    repeats = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    text = F.coalesce("row.text", F.lit(""))
    return (
        rows.join(spans, "row_key", "left")
        .select("row", "spans", cut(repeats, "spans.first", "spans.last").alias("cut"))
        .select(
            "row", F.octet_length(text).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
            F.when(F.col("spans").isNull(), text.cast("binary")).otherwise(F.col("cut.kept")).alias("kept"),
        )
    )


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without repeated passages."""
    return without_repeats(documents(spark, root).select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from the texts; texts of which nothing is left go.

    Of a character that a cut divides, nothing stays.
    """
    cut = without_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept").cast("string"))
    rest = cut.filter("n_removed = 0 or n_removed < n_bytes").select("row", text.alias("rest"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("rest")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("rest").cast(docs.schema["n_chars"].dataType)
    return rest.select([value.alias(name) for name, value in columns.items()])
