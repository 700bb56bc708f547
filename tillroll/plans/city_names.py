"""Revenue per city with the spellings of one city merged.

Spark has no function for Unicode normal forms, so Python normalizes the names: each
distinct spelling once, after revenue has been totalled per spelling.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_money
from tillroll.operators.order_totals import totals_by_order_keys
from tillroll.sources import tables

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def normalized_name(name: str) -> str:
    """A name without case, surplus white space or differences of Unicode form."""
    spaced = WHITE_SPACE.sub(" ", name).strip(" ")
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", spaced).casefold())


def normalized(names: Column) -> Column:
    """:func:`normalized_name` of a text column; null stays null."""

    @F.pandas_udf("string")
    def names_of(batch: pd.Series) -> pd.Series:
        return batch.map(normalized_name, na_action="ignore")

    return names_of(names)


def city_revenue_normalized(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``City, TotalPrice`` per normalized city; empty and all-space cities are one, null is another."""
    totals = totals_by_order_keys(lines, orders, ["City"], {"TotalPrice": F.col("TotalPrice")})
    return totals.groupBy(normalized(F.col("City")).alias("City")).agg(round_money(F.sum("TotalPrice")).alias("TotalPrice"))


def run_city_revenue_normalized(spark: SparkSession, root: str) -> DataFrame:
    return city_revenue_normalized(tables.order_lines(spark, root), tables.order_headers(spark, root))
