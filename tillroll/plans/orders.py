"""Per-order projections with strings, arrays, maps and structs.

Each report keeps one output row per order row (repeats included), except
the expected line numbers, which fan out to one row per expected line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.nested import (
    address_map,
    flatten_values,
    format_label,
    lookup,
    place_lists,
    suffix_from,
)
from tillroll.operators.expand import repeat_rows
from tillroll.sources import tables

DEFAULT_SUFFIX_START = 3
DEFAULT_ATTRIBUTE = "ZipCode"

# DuckDB statements over table order_header.
ZIP_CODE_SUFFIX_SQL = "SELECT OrderId, substr(ZipCode, 4) AS suffix FROM order_header"
CITY_LABEL_FORMAT_SQL = "SELECT OrderId, COALESCE(City, 'null') || ' mapped' AS label FROM order_header"
CITY_COUNT_IF_SQL = "SELECT COUNT(*) FILTER (WHERE City = City) AS city_count FROM order_header"
EXPECTED_ORDER_LINE_NUMBERS_SQL = """
SELECT OrderId, CAST(r.i AS INTEGER) AS OrderLine
FROM order_header, range(1, COALESCE(NumOrderLines, 0) + 1) r(i)
"""
ORDER_ATTRIBUTE_LOOKUP_SQL = "SELECT OrderId, ZipCode AS value FROM order_header"
ORDER_ATTRIBUTE_KEYS_VALUES_SQL = """
SELECT OrderId, ['City', 'State', 'ZipCode'] AS keys, [City, State, ZipCode] AS "values" FROM order_header
"""
ORDER_PLACE_VALUES_FLAT_SQL = 'SELECT OrderId, [City, State, ZipCode] AS "values" FROM order_header'


def zip_code_suffix(orders: DataFrame, start: int = DEFAULT_SUFFIX_START) -> DataFrame:
    """``OrderId, suffix``: the zip code without its first ``start`` characters."""
    return orders.select("OrderId", suffix_from(F.col("ZipCode"), start).alias("suffix"))


def city_label_format(orders: DataFrame) -> DataFrame:
    """``OrderId, label``: the city put into the template '<value> mapped'."""
    return orders.select("OrderId", format_label(F.col("City")).alias("label"))


def city_count_if(orders: DataFrame) -> DataFrame:
    """``city_count``: order rows for which ``City = City`` holds (non-null cities)."""
    return orders.agg(F.count_if(F.col("City") == F.col("City")).alias("city_count"))


def expected_order_line_numbers(orders: DataFrame) -> DataFrame:
    """``OrderId, OrderLine`` for each line number 1..NumOrderLines of each order row.

    Expansion goes through :func:`tillroll.operators.expand.repeat_rows`, so
    a huge (possibly corrupt) recorded count is generated in bounded blocks
    spread over tasks.
    """
    numbered = repeat_rows(orders.select("OrderId", "NumOrderLines"), F.col("NumOrderLines"), "OrderLine")
    return numbered.select("OrderId", F.col("OrderLine").cast("int").alias("OrderLine"))


def order_summary_struct(orders: DataFrame) -> DataFrame:
    """``OrderId, summary``: a record of city, units, has-lines flag and payment type."""
    summary = F.struct(
        F.col("City"),
        F.col("NumUnits"),
        (F.col("NumOrderLines") > F.lit(0)).alias("has_lines"),
        F.col("PaymentType"),
    )
    return orders.select("OrderId", summary.alias("summary"))


def order_attribute_lookup(orders: DataFrame, key: str = DEFAULT_ATTRIBUTE) -> DataFrame:
    """``OrderId, value``: the address-map entry under ``key``; null when absent."""
    return orders.select("OrderId", lookup(address_map(), key).alias("value"))


def order_attribute_keys_values(orders: DataFrame) -> DataFrame:
    """``OrderId, keys, values`` of each order's address map, in map order."""
    mapping = address_map()
    return orders.select("OrderId", F.map_keys(mapping).alias("keys"), F.map_values(mapping).alias("values"))


def order_place_values_flat(orders: DataFrame) -> DataFrame:
    """``OrderId, values``: the place and postal lists flattened into one list."""
    return orders.select("OrderId", flatten_values(place_lists()).alias("values"))


def run_zip_code_suffix(spark: SparkSession, root: str) -> DataFrame:
    return zip_code_suffix(tables.order_headers(spark, root))


def run_city_label_format(spark: SparkSession, root: str) -> DataFrame:
    return city_label_format(tables.order_headers(spark, root))


def run_city_count_if(spark: SparkSession, root: str) -> DataFrame:
    return city_count_if(tables.order_headers(spark, root))


def run_expected_order_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    return expected_order_line_numbers(tables.order_headers(spark, root))


def run_order_summary_struct(spark: SparkSession, root: str) -> DataFrame:
    return order_summary_struct(tables.order_headers(spark, root))


def run_order_attribute_lookup(spark: SparkSession, root: str) -> DataFrame:
    return order_attribute_lookup(tables.order_headers(spark, root))


def run_order_attribute_keys_values(spark: SparkSession, root: str) -> DataFrame:
    return order_attribute_keys_values(tables.order_headers(spark, root))


def run_order_place_values_flat(spark: SparkSession, root: str) -> DataFrame:
    return order_place_values_flat(tables.order_headers(spark, root))

