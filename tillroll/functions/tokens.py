"""Splitting note lines into space-separated tokens.

A line splits at every single space U+0020 after its trailing spaces are
dropped, so leading and doubled spaces give empty tokens.  Two cases follow
the JVM's ``String.split``: an empty line has one empty token, and a line of
only spaces has none.  Tabs, no-break and ideographic spaces do not split.
Spark's ``rtrim`` removes only U+0020, which is what is wanted here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a whole token containing a lowercase i and no line break; Java's
# ``.`` excludes line terminators, and \A..\z anchor the whole token.
HAS_I_PATTERN = r"\A.*i.*\z"


def tokens(line: Column) -> Column:
    """The tokens of ``line`` as ``array<string>``; null for a null line."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_at(line: Column, position: int) -> Column:
    """Token at 0-based ``position``, null when the line is too short or it is negative."""
    return F.get(tokens(line), F.lit(position))


def mapped_tokens(line: Column, suffix: str = " mapped") -> Column:
    """Each token followed by ``suffix``, in line order."""
    return F.transform(tokens(line), lambda t: F.concat(t, F.lit(suffix)))


def matching_tokens(line: Column, word: str) -> Column:
    """The tokens exactly equal to ``word``, in line order."""
    return F.filter(tokens(line), lambda t: t == F.lit(word))


def has_i(token: Column) -> Column:
    """Whether the whole token matches ``.*i.*``."""
    return token.rlike(HAS_I_PATTERN)
