"""Stupid-backoff scores of texts under the n-gram counts of the whole corpus.

A word scores the share of its n-gram among all places where the words before it
occur.  If no other text has the n-gram, the context loses its first word and the
score is multiplied by 0.4, down to the word's own share of all words.  A text's own
n-grams tell nothing about how usual it is, so they are subtracted from the counts.

Texts are dealt into groups.  Each group counts its distinct n-grams and sends their
hashes, sorted and packed, to the range of hashes that they fall in.  The range adds up
all groups and answers with the counts alone, in the order in which it was asked, and
the group scores its texts.  So no n-gram travels once per text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import WORD_PATTERN, documents, parts_for
from tillroll.llm.text_hashes import BASE, Texts, blocks, mixed, ngrams

BACKOFF = 0.4
ORDER = 3
# Bytes of text in a group, and n-grams that one range adds up.
GROUP_BYTES = 20 << 20
RANGE_GRAMS = 4_000_000


def text_grams(texts: Sequence[bytes], order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order from 1: the hashes of all n-grams, the index of their first words, and their texts."""
    laid = Texts(texts)
    words, doc = laid.word_hashes(), laid.word_doc
    out = []
    for n in range(1, order + 1):
        grams, first = ngrams(words, doc, n)
        # As arrays, since these products are meant to wrap around.
        out.append((mixed(grams ^ (np.array([n], np.uint64) * BASE)), first, doc[first]))
    return out


def pack(values: np.ndarray) -> bytes:
    """64-bit values as compressed bytes, all first bytes before all second ones and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` unsigned values of :func:`pack`."""
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).reshape(n)


def added_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in ascending order, and the sum of the counts of each."""
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
    return grams[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def group_counts(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all ``texts`` in ascending order, and how often each occurs."""
    grams = np.concatenate([level[0] for first, last in blocks(texts) for level in text_grams(texts[first:last], order)])
    # In place, since a group has millions of them.
    grams.sort()
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
    return grams[starts], np.diff(starts, append=len(grams)).view(np.uint64)


def asked(texts: Sequence[bytes], order: int, ranges: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Per range of hashes with any n-grams: its number, how many n-grams, their packed steps and counts."""
    grams, counts = group_counts(texts, order)
    width = (1 << 64) // ranges + 1
    cuts = np.searchsorted(grams, np.array([i * width for i in range(ranges)], np.uint64))
    for i, (first, last) in enumerate(zip(cuts, [*cuts[1:], len(grams)])):
        if first < last:
            yield i, int(last - first), pack(np.diff(grams[first:last], prepend=np.uint64(0))), pack(counts[first:last])


def answered(asked_rows: pa.Table) -> pa.Table:
    """The counts in the whole corpus of the n-grams that each group asked for in one range."""
    sizes = asked_rows["n"].to_pylist()
    grams = np.concatenate([np.cumsum(unpack(s, n), dtype=np.uint64) for s, n in zip(asked_rows["steps"].to_pylist(), sizes)])
    distinct, total = added_up(grams, np.concatenate([unpack(c, n) for c, n in zip(asked_rows["counts"].to_pylist(), sizes)]))
    ends = np.cumsum(sizes)
    # Each group's n-grams are in ascending order, so they are found quickly.
    packed = [pack(total[np.searchsorted(distinct, grams[end - n : end])]) for n, end in zip(sizes, ends)]
    return pa.table({"part": asked_rows["part"], "range": asked_rows["range"], "n": asked_rows["n"], "counts": pa.array(packed, pa.binary())})


def log_scores(texts: Sequence[bytes], known: np.ndarray, counts: np.ndarray, total: int, order: int, backoff: float) -> tuple[np.ndarray, list[float]]:
    """The number of words of each text and the sum of the logarithms of their scores.

    ``known`` holds all n-grams of the texts in ascending order, and ``counts`` how often
    each occurs in the corpus.
    """
    score, before = np.zeros(0), np.zeros(0, np.int64)
    n_words = np.zeros(len(texts), np.int64)
    for n, (grams, first, doc) in enumerate(text_grams(texts, order), 1):
        distinct, place = np.unique(grams, return_inverse=True)
        everywhere = counts[np.searchsorted(known, distinct)].astype(np.int64)[place]
        _, place, own = np.unique(grams ^ mixed(doc.astype(np.uint64) + BASE), return_inverse=True, return_counts=True)
        # Counts in other texts of the n-gram that starts at each word.
        elsewhere = everywhere - own[place]
        if n == 1:
            # All texts count for the word's own share, so that no word scores 0.
            score, n_words = everywhere / total, np.bincount(doc, minlength=len(texts))
        else:
            end = first + n - 1
            score[end] = np.where(elsewhere > 0, elsewhere / np.maximum(before[first], 1), backoff * score[end])
        before = np.zeros(len(score), np.int64)
        before[first] = elsewhere
    logs, ends = np.log(score), np.cumsum(n_words)
    return n_words, [float(logs[end - n : end].sum()) for n, end in zip(n_words, ends)]


def backoff_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` of every row of ``docs``.

    ``log_score`` is the sum of the natural logarithms of the word scores, 0 for a
    text without words; its mean is null there.  N-grams have up to ``order`` words;
    the first words of a text have shorter contexts.  Repeated rows count, and are
    scored, each.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size, total = rows.select(F.sum(F.octet_length("text")), F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)))).first()
    total = total or 0
    parts, ranges = parts_for(size or 0, GROUP_BYTES), parts_for(total * order, RANGE_GRAMS)
    texts = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    def ask(group: pa.Table) -> pa.Table:
        found = list(asked([t.encode() for t in group["text"].to_pylist()], order, ranges))
        number, n, steps, counts = zip(*found) if found else ((), (), (), ())
        return pa.table({
            "part": pa.array([group["part"][0].as_py()] * len(found), pa.int32()), "range": pa.array(number, pa.int32()),
            "n": pa.array(n, pa.int32()), "steps": pa.array(steps, pa.binary()), "counts": pa.array(counts, pa.binary()),
        })

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        said = [t.encode() for t in group["text"].to_pylist()]
        known = group_counts(said, order)[0]
        by_range = sorted(zip(answers["range"].to_pylist(), answers["n"].to_pylist(), answers["counts"].to_pylist()))
        counts = np.concatenate([np.zeros(0, np.uint64), *(unpack(packed, n) for _, n, packed in by_range)])
        found = [log_scores(said[first:last], known, counts, total, order, backoff) for first, last in blocks(said)]
        return pa.table({
            "doc_id": group["doc_id"], "n_words": pa.array(np.concatenate([n for n, _ in found]), pa.int64()),
            "log_score": pa.array([s for _, scores in found for s in scores], pa.float64()),
        })

    by_part = texts.groupBy("part")
    questions = by_part.applyInArrow(ask, "part int, range int, n int, steps binary, counts binary")
    answers = questions.groupBy("range").applyInArrow(answered, "part int, range int, n int, counts binary")
    return (
        by_part.cogroup(answers.groupBy("part")).applyInArrow(score, "doc_id long, n_words long, log_score double")
        .withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
    )


def run_backoff_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under the counts of all documents."""
    return backoff_scores(documents(spark, root))
