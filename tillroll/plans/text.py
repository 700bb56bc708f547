"""Token reports over free-text note lines.

Lines split into tokens as described in :mod:`tillroll.functions.tokens`.
Counting reports sum per-line token counts instead of exploding tokens into
rows, so they need no shuffle; reports per distinct token explode and then
aggregate with map-side partial counts, which keeps a very frequent token
cheap.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.tokens import has_i, mapped_tokens, matching_tokens, token_at, tokens
from tillroll.sinks.actions import run_on_each_row
from tillroll.sources import tables
from tillroll.sources.text import read_lines

# Word kept by the token-matching report unless another is given.
DEFAULT_MATCH_WORD = "bel"

# DuckDB statements of the token reports over table text_lines.  DuckDB's
# string_split keeps every empty piece, as Spark's split with limit -1 does.
TOKENS_SQL = """
SELECT file_name, line_no,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
FROM text_lines
"""

TEXT_TOKENS_SQL = f"""
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS value
FROM ({TOKENS_SQL}) t, range(1, len(tokens) + 1) r(i)
"""

TEXT_TOKEN_COUNT_SQL = f"""
SELECT CAST(COALESCE(SUM(len(tokens)), 0) AS BIGINT) AS token_count FROM ({TOKENS_SQL}) t
"""

TOKEN_FREQUENCY_SQL = f"""
SELECT token, COUNT(*) AS count FROM ({TOKENS_SQL}) t, unnest(tokens) u(token) GROUP BY token
"""

TOKEN_REGEX_GROUPS_SQL = f"""
SELECT regexp_full_match(token, '.*i.*') AS has_i, COUNT(*) AS token_count
FROM ({TOKENS_SQL}) t, unnest(tokens) u(token) GROUP BY 1
"""

LINE_WORD_AT_SQL = f"""
SELECT file_name, line_no, tokens[1] AS word FROM ({TOKENS_SQL}) t
"""

LINE_TOKENS_MAPPED_SQL = f"""
SELECT file_name, line_no, list_transform(tokens, lambda x: x || ' mapped') AS mapped FROM ({TOKENS_SQL}) t
"""

LINE_TOKENS_MATCHING_SQL = f"""
SELECT file_name, line_no, list_filter(tokens, lambda x: x = 'bel') AS matches FROM ({TOKENS_SQL}) t
"""


def token_count_of_files(spark: SparkSession, path: str) -> DataFrame:
    """``token_count`` over plain text files at ``path``, one line per row."""
    return text_token_count(read_lines(spark, path))


def text_tokens(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, pos, value``: one row per token with its 0-based place."""
    return lines.select(
        "file_name",
        "line_no",
        F.posexplode(tokens(F.col("value"))).alias("pos", "value"),
    )


def text_token_count(lines: DataFrame) -> DataFrame:
    """``token_count``: all tokens over all lines, repeated lines each time."""
    per_line = F.when(F.col("value").isNotNull(), F.size(tokens(F.col("value"))))
    return lines.agg(F.coalesce(F.sum(per_line), F.lit(0)).cast("bigint").alias("token_count"))


def token_frequency(lines: DataFrame) -> DataFrame:
    """``token, count`` per distinct token, compared exactly."""
    exploded = lines.select(F.explode(tokens(F.col("value"))).alias("token"))
    return exploded.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def token_regex_groups(lines: DataFrame) -> DataFrame:
    """``has_i, token_count``: tokens containing a lowercase i versus the rest.

    Each line contributes its two counts; one global sum follows, so no token
    ever leaves its task.  Groups with no tokens are left out.
    """
    line_tokens = tokens(F.col("value"))
    present = F.col("value").isNotNull()
    per_line = lines.select(
        F.when(present, F.size(F.filter(line_tokens, has_i))).alias("with_i"),
        F.when(present, F.size(line_tokens)).alias("all_tokens"),
    )
    totals = per_line.agg(
        F.coalesce(F.sum("with_i"), F.lit(0)).cast("bigint").alias("with_i"),
        F.coalesce(F.sum("all_tokens"), F.lit(0)).cast("bigint").alias("all_tokens"),
    )
    groups = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("has_i"), F.col("with_i").alias("token_count")),
                F.struct(F.lit(False).alias("has_i"), (F.col("all_tokens") - F.col("with_i")).alias("token_count")),
            )
        ).alias("g")
    ).select("g.has_i", "g.token_count")
    return groups.where(F.col("token_count") > 0)


def line_word_at(lines: DataFrame, position: int = 0) -> DataFrame:
    """``file_name, line_no, word``: the token at ``position``, null when absent."""
    return lines.select("file_name", "line_no", token_at(F.col("value"), position).alias("word"))


def line_tokens_mapped(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, mapped``: each token followed by ' mapped', in order."""
    return lines.select("file_name", "line_no", mapped_tokens(F.col("value")).alias("mapped"))


def line_tokens_matching(lines: DataFrame, word: str = DEFAULT_MATCH_WORD) -> DataFrame:
    """``file_name, line_no, matches``: the tokens equal to ``word``, in order."""
    return lines.select("file_name", "line_no", matching_tokens(F.col("value"), word).alias("matches"))


def row_side_effect_count(spark: SparkSession, lines: DataFrame,
                          action: Callable[[Any], None] | None = None) -> DataFrame:
    """Run ``action`` on every token row where it lives; report the rows visited.

    The action runs inside the executors' tasks.  The count comes from an
    accumulator updated in an action, which Spark applies once per
    successful task, so retried tasks do not count twice.  The action itself
    may see a row again when a task is retried; make it idempotent.
    """
    visited = run_on_each_row(text_tokens(lines), action)
    return spark.createDataFrame([(visited,)], "rows_visited bigint")


def run_text_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text_tokens(tables.note_lines(spark, root))


def run_text_token_count(spark: SparkSession, root: str) -> DataFrame:
    return text_token_count(tables.note_lines(spark, root))


def run_token_frequency(spark: SparkSession, root: str) -> DataFrame:
    return token_frequency(tables.note_lines(spark, root))


def run_token_regex_groups(spark: SparkSession, root: str) -> DataFrame:
    return token_regex_groups(tables.note_lines(spark, root))


def run_line_word_at(spark: SparkSession, root: str) -> DataFrame:
    return line_word_at(tables.note_lines(spark, root))


def run_line_tokens_mapped(spark: SparkSession, root: str) -> DataFrame:
    return line_tokens_mapped(tables.note_lines(spark, root))


def run_line_tokens_matching(spark: SparkSession, root: str) -> DataFrame:
    return line_tokens_matching(tables.note_lines(spark, root))


def run_row_side_effect_count(spark: SparkSession, root: str) -> DataFrame:
    return row_side_effect_count(spark, tables.note_lines(spark, root))
