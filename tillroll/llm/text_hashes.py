"""Word and shingle hashes of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)
IS_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
# Texts are examined together up to this many bytes; a longer text is examined alone.
BLOCK_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1), modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    # Double the hashed length and append the pieces that make up the width.
    piece, length, factor = _BYTE_VALUES[data], 1, int(BASE)
    out, done = None, 0
    while True:
        if width & length:
            tail = piece[done:]
            out = piece if out is None else out[: len(tail)] * np.uint64(factor) + tail[: len(out)]
            done += length
        if done == width:
            return mixed(out)
        piece = piece[:-length] * np.uint64(factor) + piece[length:]
        length, factor = length * 2, factor * factor % (1 << 64)


def blocks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to BLOCK_BYTES together."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > BLOCK_BYTES:
            yield first, i
            first, held = i, 0
        held += len(text)
    if len(texts):
        yield first, len(texts)


class Texts:
    """Texts laid end to end with a newline after each, and the words in them."""

    def __init__(self, texts: Sequence[bytes]):
        self.n = len(texts)
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.sizes = np.array([len(t) + 1 for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.in_word = ~IS_SPACE[self.data]
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False, append=False))
        self.word_starts, self.word_ends = edges[::2], edges[1::2]
        self.word_doc = self.doc_at(self.word_starts)
        values = _BYTE_VALUES[self.data] * powers(BASE, len(self.data))
        self._rolled = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        self._shift = powers(_BASE_INVERSE, len(self.data) + 1)

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each position lies."""
        return np.searchsorted(self.ends, positions, side="right")

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the bytes from ``first`` to ``last`` (exclusive), for many spans."""
        return mixed((self._rolled[last] - self._rolled[first]) * self._shift[first] + (last - first).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        """A hash of every word."""
        return self.hashes(self.word_starts, self.word_ends)


def ngrams(words: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = max(0, len(words) - n + 1)
    first = np.flatnonzero(doc[n - 1 :] == doc[:count])
    grams = np.zeros(len(first), np.uint64)
    for k in range(n):
        grams = grams * BASE + words[first + k]
    return mixed(grams), first
