"""Find stretches of texts that repeat the same words over and over, and shorten them.

A run is a stretch of words with a smallest period q (words q apart are equal) that
is at least four periods and six words long and cannot be made longer.

Periods are searched at dyadic scales.  A run with a period of b to 2b - 1 words
holds an aligned block of b words that occurs again exactly one period later.  For
many blocks at once, a number-theoretic transform convolves the squared differences
between each block and the words after it.  Where their sum is zero, the block
occurs again, and the distance seeds a run, which is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stretches

LEAST_PERIODS = 4
LEAST_WORDS = 6
BLOCK_BYTES = 1 << 22
# A prime with roots of unity for transforms of up to 2^23 numbers, and a generator.
PRIME, GENERATOR = 998244353, 3
# Numbers that are worked on together.
SLICE_NUMBERS = 1 << 19


@lru_cache(64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(half, np.int64)
    for i in range(half.bit_length() - 1):
        out[1 << i : 2 << i] = out[: 1 << i] * pow(root, 1 << i, PRIME) % PRIME
    return out


def _transform(rows: np.ndarray) -> np.ndarray:
    """Transform every row in place; the results come in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0].copy(), pairs[:, :, 1]
        pairs[:, :, 0] = (first + second) % PRIME
        pairs[:, :, 1] = (first - second) * _roots(half, False) % PRIME
        half //= 2
    return rows


def _restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transform`, in place."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0].copy(), pairs[:, :, 1] * _roots(half, True) % PRIME
        pairs[:, :, 0] = (first + second) % PRIME
        pairs[:, :, 1] = (first - second) % PRIME
        half *= 2
    return rows * pow(rows.shape[1], -1, PRIME) % PRIME


def occurrences(values: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` values seem to occur again ``size`` to ``2 * size - 1`` places on.

    Returns the numbers of blocks and the distances.  All true ones are found; the sum
    of squares is known modulo a prime only, so callers compare the values themselves.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    reach = np.arange(2 * size)
    blocks = np.zeros((len(starts), 2 * size), np.int64)
    blocks[:, :size] = values[starts[:, None] + reach[size - 1 :: -1]]
    # The last place is beyond the last occurrence and does not count.
    after = values[np.minimum(starts[:, None] + size + reach, len(values) - 1)]
    own = (blocks * blocks % PRIME).sum(1) % PRIME
    squares = np.cumsum(after * after % PRIME, 1)
    squares = squares[:, size - 1 : -1] - np.concatenate([np.zeros((len(starts), 1), np.int64), squares[:, : size - 1]], 1)
    crossed = _restore(_transform(blocks) * _transform(after) % PRIME)[:, size - 1 : -1]
    block, distance = np.nonzero((own[:, None] + squares - 2 * crossed) % PRIME == 0)
    return block, distance + size


def _equal_ahead(words: np.ndarray, start: np.ndarray, distance: np.ndarray, step: int, most: int | None = None) -> np.ndarray:
    """How many words from ``start`` on, forwards or backwards, equal those ``distance`` later.

    With ``most``, counting may stop once it reaches that number.
    """
    found = np.zeros(len(start), np.int64)
    active, width = np.arange(len(start)), 8
    while len(active):
        rest = []
        for part in np.array_split(active, len(active) * width // SLICE_NUMBERS + 1):
            at = (start[part] + step * found[part])[:, None] + step * np.arange(width)
            equal = words.take(at, mode="clip") == words.take(at + distance[part, None], mode="clip")
            whole = equal.all(1)
            found[part] += np.where(whole, width, equal.argmin(1))
            rest.append(part[whole if most is None else whole & (found[part] < most)])
        active, width = np.concatenate(rest), min(2 * width, SLICE_NUMBERS)
    return found


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of all runs, in order.

    ``words`` holds the numbers of the words of many texts, with a number of its own
    before, between and after them, and ``longest`` is the longest text's length.
    """
    n = len(words)
    values = np.random.default_rng(5).integers(1, PRIME, int(words.max(initial=0)) + 1)[words]
    order = np.argsort(words, kind="stable")
    # How far on each word occurs again; the largest distance in every aligned block.
    gaps = np.full(n, n, np.int64)
    again = words[order[1:]] == words[order[:-1]]
    gaps[order[:-1][again]] = (order[1:] - order[:-1])[again]
    runs = np.zeros((0, 3), np.int64)
    size = 1
    while LEAST_PERIODS * size <= longest:
        # A block can only occur again within the distance if each of its words does.
        starts = np.flatnonzero(gaps < 2 * size) * size
        # Inside a run with a shorter period, all occurrences belong to that run.
        covered = np.zeros(n + 1, np.int64)
        np.maximum.at(covered, runs[:, 0], runs[:, 0] + runs[:, 1])
        covered = np.maximum.accumulate(covered)
        starts = starts[covered[starts] < starts + 3 * size - 1]
        seeds = [np.zeros((2, 0), np.int64)]
        for part in np.array_split(starts, 2 * size * len(starts) // SLICE_NUMBERS + 1):
            block, distance = occurrences(values, part, size)
            start = part[block]
            new = covered[start] < start + distance + size
            seeds.append(np.stack([distance[new], start[new]]))
        distance, start = np.concatenate(seeds, 1)
        true = _equal_ahead(words, start, distance, 1, size) >= size
        distance, start = distance[true], start[true]
        order = np.lexsort((start, distance))
        distance, start = distance[order], start[order]
        # Neighbouring blocks with one distance lie in one run.
        first = np.ones(len(start), bool)
        first[1:] = (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + size)
        distance, start = distance[first], start[first]
        before = _equal_ahead(words, start - 1, distance, -1)
        length = before + _equal_ahead(words, start, distance, 1) + distance
        found = np.stack([start - before, length, distance], 1)
        runs = np.concatenate([runs, found[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)]])
        # A stretch that was also found with a multiple of its period counts once.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.concatenate([np.ones(min(1, len(runs)), bool), (runs[1:, :2] != runs[:-1, :2]).any(1)])]
        size *= 2
        gaps = np.maximum(gaps[: len(gaps) // 2 * 2 : 2], gaps[1::2])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: Sequence[bytes]) -> list[tuple[np.ndarray, bytes]]:
    """The runs of every text, and the text without the repeats: its other words, joined by one space."""
    said = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in said], np.int64)
    known = np.fromiter((numbers.setdefault(w, len(numbers)) for words in said for w in words), np.int64, int(sizes.sum()))
    # Each text has a number of its own before it, and there is one at the end.
    begins = np.cumsum(sizes + 1) - sizes
    marked = np.arange(len(numbers), len(numbers) + len(known) + len(said) + 1)
    marked[np.arange(len(known)) + np.repeat(np.arange(1, len(said) + 1), sizes)] = known
    runs = find_runs(marked, int(sizes.max(initial=0)))
    ends = np.searchsorted(runs[:, 0], np.concatenate([begins, [len(marked)]]))
    out = []
    for words, begin, first, stop in zip(said, begins, ends, ends[1:]):
        own = runs[first:stop] - [begin, 0, 0]
        if len(own):
            # Every word of a run after its first period goes.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append((own, b" ".join(words)))
    return out


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text``: the runs of every text in order, and the text without their repeats.

    Words are split at ASCII white space and numbered from 0.  A null text is empty,
    and repeated rows are examined each.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for first, stop in stretches(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), BLOCK_BYTES):
                out = runs_of_texts([text or b"" for text in texts[first:stop].to_pylist()])
                runs = np.concatenate([own for own, _ in out])
                ends = np.cumsum([0, *(len(own) for own, _ in out)]).astype(np.int32)
                fields = [pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)]
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(RUN)))
                kept = pa.array([text for _, text in out], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:stop], lists, kept], ["doc_id", "runs", "text"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(found, schema)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per text: its number of runs, its longest run, and digests of all runs and of the shortened text.

    Of equally long runs the first counts.  A text without runs has nulls for its longest run.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"]))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
