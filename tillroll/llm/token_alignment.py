"""Align the tokens that two tokenizers make of the same texts.

Each tokenizer's tokens and the bytes they cover form an incidence matrix.  The
product of one with the transpose of the other links the tokens that overlap.
Where tokens of both end together, a group ends; the product of the two
group-incidence matrices links all tokens that share a group.  Matrices are
compressed sparse rows in numpy, multiplied row by row (Gustavson's algorithm).

Both tokenizers start anew at a space before a word, so a block of texts is
aligned word by word, each distinct word once, and the links of a text are one
more product: its words times the links of every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_tokens import LOOSE_SPACE, byte_vocabulary, default_ranks
from tillroll.llm.common import documents, saved, stretches
from tillroll.llm.piece_encoding import default_model, vocabulary

BLOCK_BYTES = 1 << 21
# Products of matrices are worked out in slices of about this many terms.
SLICE_TERMS = 1 << 22
# The most id pairs whose counts are sent to every executor.
FREQUENT_PAIRS = 500_000


class Rows(NamedTuple):
    """A sparse matrix: row i holds ``columns`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    if len(keys) and (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first) if len(first) else values[:0]


def incidence(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> Rows:
    """The matrix that counts every (row, column) pair."""
    keys, counts = _summed(rows * shape[1] + columns, np.ones(len(rows), np.int64))
    return Rows(np.searchsorted(keys, np.arange(shape[0] + 1) * shape[1]), keys % shape[1], counts)


def product(left: Rows, right: Rows, width: int) -> Rows:
    """``left`` times ``right``, which has ``width`` columns.

    Each row of the result is the sum of the rows of ``right`` that the row of
    ``left`` names, in slices of rows that together have a bounded number of terms.
    """
    n = len(left.starts) - 1
    terms = (right.starts[1:] - right.starts[:-1])[left.columns]
    before = np.concatenate([[0], np.cumsum(terms)])
    at_row = before[left.starts]
    done, found = 0, []
    while done < n:
        stop = max(done + 1, int(np.searchsorted(at_row, at_row[done] + SLICE_TERMS, "right")) - 1)
        entries = slice(left.starts[done], left.starts[stop])
        count = terms[entries]
        row = np.repeat(np.arange(done, stop), np.diff(left.starts[done : stop + 1]))
        place = np.repeat(right.starts[left.columns[entries]] - before[entries] + at_row[done], count)
        place += np.arange(len(place))
        found.append(
            _summed(np.repeat(row, count) * width + right.columns[place], np.repeat(left.values[entries], count) * right.values[place])
        )
        done = stop
    keys = np.concatenate([np.zeros(0, np.int64), *(k for k, _ in found)])
    values = np.concatenate([np.zeros(0, np.int64), *(v for _, v in found)])
    return Rows(np.searchsorted(keys, np.arange(n + 1) * width), keys % width, values)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Rows:
    """How many bytes every token of one sequence shares with those of another over the same bytes."""
    n_bytes = int(a_sizes.sum())
    ones = np.ones(n_bytes, np.int64)
    a_bytes = Rows(_starts(a_sizes), np.arange(n_bytes), ones)
    bytes_b = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), ones)
    return product(a_bytes, bytes_b, len(b_sizes))


def groups(links: Rows, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token on either side; a group ends where tokens of both sides end."""
    a = np.repeat(np.arange(len(links.starts) - 1), np.diff(links.starts))
    b = links.columns
    # Within a group, each link shares a token with the one before it.
    of_link = np.cumsum(np.concatenate([np.zeros(min(1, len(a)), bool), (a[1:] != a[:-1]) & (b[1:] != b[:-1])]))
    of_b = np.zeros(n_b, np.int64)
    of_b[b] = of_link
    return of_link[links.starts[:-1]], of_b


class Alignment:
    """Aligns texts under two vocabularies."""

    def __init__(self, ranks: str, model: str):
        self.a, self.b = byte_vocabulary(ranks), vocabulary(model)
        self.a_bytes = np.zeros(max(self.a.tokens.values()) + 1, np.int64)
        for token, number in self.a.tokens.items():
            self.a_bytes[number] = len(token)
        self.b_bytes = np.array([len(surface) for surface in self.b.surfaces], np.int64)
        # Ids as text with each mark that may follow: more tokens, the other side, the next group.
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.names = [f"{i}{mark}" for i in range(most) for mark in ",|;"]

    def words(self, words: list[str]) -> tuple[np.ndarray, list[str], Rows]:
        """Counts (tokens of both, groups, links; all 0 where the bytes differ), groups as text, and links of id pairs."""
        encoded = [self.a.encode(word, special=False) for word in words], [self.b.encode(word[1:]) for word in words]
        sizes = [np.array([len(ids) // 4 for ids in side], np.int64) for side in encoded]
        a, b = (np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in encoded)
        n = len(words)
        a_word, b_word = (np.repeat(np.arange(n), size) for size in sizes)
        same = np.bincount(a_word, self.a_bytes[a], n) == np.bincount(b_word, self.b_bytes[b], n)
        a, b, a_word, b_word = a[same[a_word]], b[same[b_word]], a_word[same[a_word]], b_word[same[b_word]]

        a_group, b_group = groups(overlaps(self.a_bytes[a], self.b_bytes[b]), len(b))
        n_groups = int(a_group[-1]) + 1 if len(a) else 0
        width = len(self.b_bytes)
        # One row for every id in a word; its links are those of the groups that hold it.
        a_ids, row = np.unique(a_word * len(self.a_bytes) + a, return_inverse=True)
        by_id = product(incidence(row, a_group, (len(a_ids), n_groups)), incidence(b_group, b, (n_groups, width)), width)
        id_of = np.repeat(a_ids, np.diff(by_id.starts))
        links = Rows(
            np.searchsorted(id_of, np.arange(n + 1) * len(self.a_bytes)),
            id_of % len(self.a_bytes) * width + by_id.columns,
            by_id.values,
        )
        group_word = np.zeros(n_groups, np.int64)
        group_word[a_group] = a_word
        counts = np.stack([
            np.bincount(a_word, minlength=n), np.bincount(b_word, minlength=n), np.bincount(group_word, minlength=n),
            np.bincount(np.repeat(np.arange(n), np.diff(links.starts)), links.values, n).astype(np.int64),
        ])
        return np.concatenate([counts, same[None]]), self._written(a, b, a_group, b_group, counts[0] + counts[1]), links

    def _written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of every word: ids of both sides, as in ``a1,a2|b1;a3|b2,b3;``."""
        n = int(a_group[-1]) + 1 if len(a) else 0
        a_ends, b_ends = np.cumsum(np.bincount(a_group, minlength=n)), np.cumsum(np.bincount(b_group, minlength=n))
        marked = np.zeros(len(a) + len(b), np.int64)
        at_a = np.arange(len(a)) + np.concatenate([[0], b_ends])[a_group]
        at_b = np.arange(len(b)) + a_ends[b_group]
        marked[at_a], marked[at_b] = 3 * a, 3 * b
        marked[at_a[a_ends - 1]] += 1
        marked[at_b[b_ends - 1]] += 2
        names = list(map(self.names.__getitem__, marked.tolist()))
        ends = _starts(sizes).tolist()
        return ["".join(names[start:end]) for start, end in zip(ends, ends[1:])]

    def texts(self, texts: list[str]) -> tuple[np.ndarray, list[str], Rows]:
        """The same as :meth:`words` for whole texts, each with a space before it."""
        numbers: dict[str, int] = {}
        held = []
        for text in texts:
            spaced = " " + text
            words = [] if not text else [spaced] if LOOSE_SPACE.search(spaced) else [" " + w for w in text.split(" ")]
            held.append([numbers.setdefault(word, len(numbers)) for word in words])
        counts, written, links = self.words(list(numbers))
        text_of = np.repeat(np.arange(len(texts)), [len(words) for words in held])
        word_of = np.array([word for words in held for word in words], np.int64)
        # A text with one word whose bytes differ has no tokens.
        whole = np.bincount(text_of, counts[4][word_of] == 0, len(texts)) == 0
        text_of, word_of = text_of[whole[text_of]], word_of[whole[text_of]]
        totals = np.stack([np.bincount(text_of, row[word_of], len(texts)).astype(np.int64) for row in counts[:4]])
        said = ["".join(map(written.__getitem__, words))[:-1] if ok else "" for words, ok in zip(held, whole)]
        width = len(self.a_bytes) * len(self.b_bytes)
        return totals, said, product(incidence(text_of, word_of, (len(texts), len(numbers))), links, width)


@lru_cache(1)
def _alignment(ranks: str, model: str) -> Alignment:
    """Both vocabularies, read once in each Python worker."""
    return Alignment(ranks, model)


COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def align_documents(docs: DataFrame, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """Align every text, with a space before it, under a byte-level BPE and a SentencePiece vocabulary.

    Returns per row the tokens of both (``n_a, n_b``), ``n_groups, n_links``, the
    ``groups`` as text and the linked id pairs: ``pairs`` holds the first id times the
    size of the second vocabulary, plus the second id, and ``times`` the links of each.
    Null and empty texts, and texts that one vocabulary does not keep byte by byte,
    have no tokens.  Repeated rows are aligned each.
    """
    ranks, model = ranks or default_ranks(), model or default_model()
    names = [column.split()[0] for column in COLUMNS.split(", ")]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignment = _alignment(ranks, model)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            for first, stop in stretches(sizes, BLOCK_BYTES):
                totals, said, links = alignment.texts([text or "" for text in batch["text"][first:stop].to_pylist()])
                starts = links.starts.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:stop], *map(pa.array, totals), pa.array(said, pa.string()),
                        pa.ListArray.from_arrays(starts, links.columns), pa.ListArray.from_arrays(starts, links.values),
                    ],
                    names,
                )

    return docs.select("doc_id", "text").mapInArrow(aligned, COLUMNS)


def with_pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows with ``pairs`` and ``times``, which go.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up the
    counts of all links, and ``n_best`` counts the links whose pair is the most
    frequent one of its first id.  ``width`` is the size of the second vocabulary.
    """
    keys = [column for column in aligned.columns if column not in ("pairs", "times")]
    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counted = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counted = saved(counted.withColumn("a", F.floor(F.col("pair") / width)), "pair-counts")
    # One row for each id of the first vocabulary.
    best = counted.groupBy("a").agg(F.max("n").alias("most"))
    counts = counted.join(F.broadcast(best), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    # No more than FREQUENT_PAIRS pairs can each hold that share of all counts.
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT_PAIRS >= total

    links = rows.select("row", *keys, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", *keys, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    met = links.join(F.broadcast(counts.filter(frequent)), "pair", "left")
    if not counted.filter(~frequent).isEmpty():
        rare = met.filter("n is null and pair is not null").drop("n", "is_best")
        met = met.filter("n is not null or pair is null").unionByName(rare.join(counts.filter(~frequent), "pair"))
    return met.groupBy("row", *keys).agg(
        F.coalesce(F.sum(F.when(F.col("is_best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("n")), F.lit(0)).alias("count_sum"),
    ).drop("row")


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Groups and links of every document's tokens under two vocabularies."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(documents(spark, root)).withColumn("groups_sha256", digest).drop("groups")
    return with_pair_counts(aligned, len(vocabulary(default_model()).surfaces))
