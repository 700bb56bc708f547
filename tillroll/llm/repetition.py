"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Texts are examined whole, as UTF-8 bytes in numpy.  A rolling polynomial hash
gives every word and line a 64-bit value; word values roll on into n-grams of
several lengths.  Equal values within one text mark repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import documents, map_texts
from tillroll.llm.text_hashes import BASE, Texts, blocks, mixed, ngrams, repeated

# Largest share of a text's word characters that may lie in repeated n-grams, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.30
LINE_CHARS_LIMIT = 0.20
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, line_char_share double, ngram_shares array<double>, base_failed boolean, kept boolean"
)


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Words inside an n-word window whose start is marked."""
    edges = np.zeros(len(starts) + n, np.int32)
    edges[: len(starts)] += starts
    edges[n:] -= starts
    return np.cumsum(edges)[: len(starts)] > 0


def repetition_stats(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Counts and shares for each text; see :func:`repetition_report`."""
    laid = Texts(texts)
    n_docs, doc, words = laid.n, laid.word_doc, laid.word_hashes()
    chars_before = np.concatenate([[0], np.cumsum(laid.in_word & ((laid.data & 0xC0) != 0x80))])

    def per_doc(owner: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights, n_docs).astype(np.int64)

    chars = chars_before[laid.word_ends] - chars_before[laid.word_starts]
    seed = mixed(np.arange(1, n_docs + 1, dtype=np.uint64) * BASE)
    total = per_doc(doc, chars)

    shares, repeat_words = [], np.zeros(n_docs, np.int64)
    for n in sorted({*NGRAM_LIMITS, WINDOW}):
        grams, first = ngrams(words, doc, n)
        marked = np.zeros(len(words), bool)
        marked[first] = repeated(grams ^ seed[doc[first]])
        inside = _covered(marked, n)
        if n == WINDOW:
            repeat_words = per_doc(doc, inside)
        if n in NGRAM_LIMITS:
            shares.append(per_doc(doc, chars * inside) / np.maximum(total, 1))

    line_end = np.flatnonzero(laid.data == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    line_chars = chars_before[line_end] - chars_before[line_start]
    filled = line_chars > 0
    line_start, line_end, line_chars = line_start[filled], line_end[filled], line_chars[filled]
    line_doc = laid.doc_at(line_start)
    lines = laid.hashes(line_start, line_end) ^ seed[line_doc]
    later = np.ones(len(lines), bool)
    later[np.unique(lines, return_index=True)[1]] = False
    n_lines = np.bincount(line_doc, minlength=n_docs)
    dup_lines = per_doc(line_doc, later)

    n_words = np.bincount(doc, minlength=n_docs)
    base_failed = (n_words < 20) | (100 * repeat_words > 30 * n_words)
    line_share = dup_lines / np.maximum(n_lines, 1)
    line_char_share = per_doc(line_doc, line_chars * later) / np.maximum(total, 1)
    ngram_shares = np.stack(shares, axis=1)
    repetitive = (
        (line_share > LINE_LIMIT) | (line_char_share > LINE_CHARS_LIMIT)
        | (ngram_shares > np.array([NGRAM_LIMITS[n] for n in sorted(NGRAM_LIMITS)])).any(axis=1)
    )
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[laid.data])])
    return {
        "n_words": n_words, "word_chars": total, "n_symbols": symbols[laid.ends] - symbols[laid.ends - laid.sizes],
        "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "line_share": line_share,
        "line_char_share": line_char_share, "ngram_shares": list(ngram_shares),
        "base_failed": base_failed, "kept": ~base_failed & ~repetitive,
    }


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [b"" if t is None else t.encode() for t in batch["text"]]
        for first, last in blocks(texts):
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:last].to_numpy(), **repetition_stats(texts[first:last])})


def repetition_report(docs: DataFrame) -> DataFrame:
    """Repetition figures and the verdict for every row of ``docs``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in 8-word windows that occur at least twice.
    ``line_share`` and ``line_char_share`` are the repeated lines' shares of lines and
    of word characters, ``ngram_shares`` the shares of word characters inside repeated
    n-grams of 5 to 10 words.  A text fails the base rule with fewer than 20 words or
    with over 30% repeated words; it is kept if it passes and stays within all limits.
    A null or empty text has no words and fails.  Repeated rows are judged alike.
    """
    return map_texts(docs.select("doc_id", "text"), _report, SCHEMA)


def run_repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """The repetition report of all documents."""
    return repetition_report(documents(spark, root))
