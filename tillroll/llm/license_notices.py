"""Find license notices by conditional compression and name the exact wording differences.

Around each mention of licensing, the words before and after it are
compressed alone and again with each known notice as a raw zstandard dictionary.
The notices that save most are confirmed by comparing words over the whole block:
what was left out, what was added.  Line breaks and comment marks do not count.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, map_texts
from tillroll.llm.license_texts import NOTICES

SPEAKS_OF_LICENSING = re.compile(r"(?i)licen[sc]e|permission|redistribution|all rights reserved")
WORD = re.compile(r"\w+(?:[.-]\w+)*")
# Candidates whose words are compared, and the largest share of a notice's words that may differ.
CONFIRMED = 3
DIFFERENT = 0.3
# A part of a notice names the license too if it has this many of its words.
PART_WORDS = 12

SCHEMA = "doc_id long, line int, notice string, license string, saved double, differences array<string>, exact boolean"
_PLAIN = {"level": 9, "write_content_size": False, "write_dict_id": False}


@cache
def _known() -> list[tuple[str, list[str], zstandard.ZstdCompressor, int]]:
    """License, words, compressor and compressed size of every notice."""
    out = []
    for name, notices in NOTICES.items():
        for notice in notices:
            words = WORD.findall(notice.lower())
            data = " ".join(words).encode()
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            out.append((name, words, zstandard.ZstdCompressor(dict_data=known, **_PLAIN), _size(data)))
    return out


def _size(data: bytes) -> int:
    return len(zstandard.ZstdCompressor(**_PLAIN).compress(data))


def compared(said: list[str], known: list[str]) -> tuple[int, int, int, list[str], int]:
    """Where the notice ``known`` starts and ends in ``said``, its words found, and the differences.

    Differences are words left out (``-``) and words added within the notice (``+``);
    the last number counts those between the first and last word found.
    """
    runs = SequenceMatcher(None, known, said, autojunk=False).get_matching_blocks()[:-1]
    # Words far from the rest are met by chance.
    while len(runs) > 1 and runs[1].b - runs[0].b - runs[0].size > runs[0].size:
        runs = runs[1:]
    while len(runs) > 1 and runs[-1].b - runs[-2].b - runs[-2].size > runs[-1].size:
        runs = runs[:-1]
    if not runs:
        return 0, 0, 0, [], 0
    inside = []
    for one, two in zip(runs, runs[1:]):
        inside += ["-" + word for word in known[one.a + one.size : two.a]] + ["+" + word for word in said[one.b + one.size : two.b]]
    before, after = known[: runs[0].a], known[runs[-1].a + runs[-1].size :]
    differences = ["-" + word for word in before] + inside + ["-" + word for word in after]
    return runs[0].b, runs[-1].b + runs[-1].size, sum(run.size for run in runs), differences, len(inside)


def identify(words: list[str], low: int, first: int, last: int) -> tuple[str | None, float, list[str], int, int]:
    """The license named around ``words[first:last]``, not before ``low``: name, saving, differences, start and end."""
    tried = []
    for name, known, compressor, size in _known():
        start = max(low, first - len(known))
        said = words[start : last + len(known) + int(DIFFERENT * len(known))]
        data = " ".join(said).encode()
        tried.append(((_size(data) - len(compressor.compress(data))) / size, name, known, compressor, start, said))
    best = []
    for _, name, known, compressor, start, said in sorted(tried, key=lambda t: -t[0])[:CONFIRMED]:
        a, b, found, differences, inside = compared(said, known)
        whole = len(differences) <= DIFFERENT * len(known)
        part = found >= PART_WORDS and inside <= DIFFERENT * found
        if (whole or part) and start + a < last and start + b > first:
            data = " ".join(said[a:b]).encode()
            saved = 1 - len(compressor.compress(data)) / _size(data)
            best.append((-found, len(differences), -saved, name, differences, start + a, start + b))
    if not best:
        return None, 0.0, [], first, last
    _, _, less, name, differences, a, b = min(best)
    return name, -less, differences, a, b


def notices_in(text: str) -> Iterator[tuple[int, str, str | None, float, list[str], bool]]:
    """Line, wording, license, saving, differences and exactness of every notice in ``text``."""
    lines = text.split("\n")
    words, starts = [], [0]
    for line in lines:
        words += WORD.findall(line.lower())
        starts.append(len(words))
    done = 0
    for number, line in enumerate(lines):
        mentions = [m.start() for m in SPEAKS_OF_LICENSING.finditer(line)] if starts[number + 1] > done else []
        ends = [word.end() for word in WORD.finditer(line)] if mentions else []
        named = not mentions or starts[number] < done
        for mention in mentions:
            word = starts[number] + bisect_right(ends, mention)
            # A line may hold several notices, each after the end of the one before.
            if word < done or word == len(words):
                continue
            name, saved, differences, a, b = identify(words, done, word, word + 1)
            if name is not None:
                top, end, done, named = bisect_left(starts, a + 1) - 1, bisect_left(starts, b), b, True
                yield top, "\n".join(lines[top:end]), name, saved, differences, not differences
        if not named:
            yield number, line, None, 0.0, [], False


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"]) for found in notices_in(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "line", "notice", "license", "saved", "differences", "exact"])


def license_notices(docs: DataFrame) -> DataFrame:
    """Every license notice in ``docs``, and every other line that speaks of licensing.

    ``notice`` has all lines of a notice, ``line`` is its first; a line with several
    notices gives a row for each.  ``license`` is null where no known notice fits.
    ``saved`` is the share of the compressed size that the notice saves, ``differences`` lists wording changes.
    Documents without such lines, and null texts, give no rows; repeated rows give
    their rows each.
    """
    mentioned = docs.select("doc_id", "text").filter(F.col("text").rlike(SPEAKS_OF_LICENSING.pattern))
    return map_texts(mentioned, _scan, SCHEMA)


def run_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(documents(spark, root))
