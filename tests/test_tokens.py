"""Tokenizing note lines: the split rules and the reports built on them."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions.tokens import tokens
from tillroll.plans.text import (
    line_tokens_mapped,
    line_tokens_matching,
    line_word_at,
    text_token_count,
    text_tokens,
    token_frequency,
    token_regex_groups,
)

CASES = [
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("x　y z", ["x　y", "z"]),
    ("no break", ["no break"]),
    ("Bel bel. bel", ["Bel", "bel.", "bel"]),
]


@pytest.fixture()
def notes(spark):
    rows = [("f.txt", i + 1, line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_token_table(spark, notes):
    got = {r["line_no"]: r["t"] for r in notes.select("line_no", tokens(F.col("value")).alias("t")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i + 1] == expected


def test_tokens_with_positions_and_count(spark, notes):
    rows = text_tokens(notes).collect()
    expected = [(i + 1, p, t) for i, (_, toks) in enumerate(CASES) for p, t in enumerate(toks)]
    assert sorted((r["line_no"], r["pos"], r["value"]) for r in rows) == sorted(expected)
    assert text_token_count(notes).first()["token_count"] == len(expected)


def test_token_count_of_empty_table(spark):
    empty = spark.createDataFrame([], "file_name string, line_no bigint, value string")
    assert text_token_count(empty).first()["token_count"] == 0
    assert token_regex_groups(empty).count() == 0


def test_frequency_is_exact(spark, notes):
    freq = {r["token"]: r["count"] for r in token_frequency(notes).collect()}
    assert freq["bel"] == 1 and freq["Bel"] == 1 and freq["bel."] == 1
    assert freq[""] == 3
    assert sum(freq.values()) == text_token_count(notes).first()["token_count"]


def test_regex_groups(spark):
    rows = [("f", 1, "in Ink ï I ií ab"), ("f", 2, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    groups = {r["has_i"]: r["token_count"] for r in token_regex_groups(df).collect()}
    # 'in' and 'ií' contain a lowercase i; 'Ink', 'ï', 'I', 'ab' and '' do not
    assert groups == {True: 2, False: 5}


def test_word_at_positions(spark, notes):
    at0 = {r["line_no"]: r["word"] for r in line_word_at(notes, 0).collect()}
    assert at0[3] == "" and at0[4] is None and at0[2] == ""
    at2 = {r["line_no"]: r["word"] for r in line_word_at(notes, 2).collect()}
    assert at2[1] == "b" and at2[2] is None
    assert all(r["word"] is None for r in line_word_at(notes, -1).collect())


def test_mapped_and_matching(spark, notes):
    mapped = {r["line_no"]: r["mapped"] for r in line_tokens_mapped(notes).collect()}
    assert mapped[1] == ["a mapped", " mapped", "b mapped"]
    assert mapped[4] == []
    matches = {r["line_no"]: r["matches"] for r in line_tokens_matching(notes, "bel").collect()}
    assert matches[8] == ["bel"]
    assert matches[1] == []
