"""Priced order lines and the reports built on them.

A priced line carries ``OrderId, Unit_price, NumUnits, TotalPrice`` (rounded
to cents), ``OrderLine`` (as text), ``ShipDayOfMonth, Promo, PromoAmount``
and ``TotalBill``; see :mod:`tillroll.functions.pricing` for the formulas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.pricing import priced_line_columns, promo_amount, promo_rate, total_bill
from tillroll.functions.rounding import round_money
from tillroll.operators.order_totals import AMOUNT, LINE_COUNT, lines_with_orders, totals_by_order_keys
from tillroll.sources import tables

PRICED_COLUMNS = [
    "OrderId", "Unit_price", "NumUnits", "TotalPrice", "OrderLine",
    "ShipDayOfMonth", "Promo", "PromoAmount", "TotalBill",
]

# Filter applied before the city reports: more than this many units, shipped
# on one of these days of the month.
MIN_UNITS_EXCLUSIVE = 2
SHIP_DAYS = (1, 15, 30)

# DuckDB statements of the pricing reports over table order_line.  The CASE
# mirrors the promo tiers; casting a double to DECIMAL before ROUND gives
# Spark's half-away-from-zero rounding of the value's shortest decimal form.
PROMO_TIERS_SQL = """
SELECT *,
       CASE WHEN TotalPrice < 20 THEN CAST(0.0 AS DOUBLE)
            WHEN TotalPrice > 200 AND TotalPrice < 600 THEN CAST(0.05 AS DOUBLE)
            ELSE CAST(0.07 AS DOUBLE) END AS Promo
FROM order_line
"""

PRICED_ORDER_LINES_SQL = f"""
WITH tiers AS ({PROMO_TIERS_SQL})
SELECT OrderId,
       UnitPrice AS Unit_price,
       NumUnits,
       CAST(ROUND(CAST(TotalPrice AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice,
       CAST(OrderLine AS VARCHAR) AS OrderLine,
       CAST(DAYOFMONTH(ShipDate) AS INTEGER) AS ShipDayOfMonth,
       Promo,
       Promo * TotalPrice AS PromoAmount,
       CAST(ROUND(CAST(TotalPrice - Promo * TotalPrice + TotalPrice * CAST(0.175 AS DOUBLE)
                       AS DECIMAL(38, 10)), 0) AS DOUBLE) AS TotalBill
FROM tiers
"""

SHIP_DAY_LINE_COUNTS_SQL = """
SELECT CAST(DAYOFMONTH(ShipDate) AS INTEGER) AS ShipDayOfMonth, COUNT(*) AS line_count
FROM order_line GROUP BY 1
"""

NUM_UNITS_DOUBLED_SQL = """
SELECT OrderId, OrderLine, CAST(NumUnits AS BIGINT) * 2 AS doubled FROM order_line
"""

PROMO_TIER_SUMMARY_SQL = f"""
WITH tiers AS ({PROMO_TIERS_SQL})
SELECT Promo, COUNT(*) AS line_count,
       CAST(ROUND(CAST(SUM(TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice,
       CAST(ROUND(CAST(SUM(Promo * TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS PromoAmount
FROM tiers GROUP BY Promo
"""

FILTERED_LINES_WITH_CITY_SQL = f"""
WITH priced AS ({PRICED_ORDER_LINES_SQL})
SELECT p.*, h.City
FROM priced p JOIN order_header h ON p.OrderId = h.OrderId
WHERE p.NumUnits > 2 AND p.ShipDayOfMonth IN (1, 15, 30)
"""

FILTERED_CITY_TOTALS_SQL = f"""
WITH priced AS ({PRICED_ORDER_LINES_SQL})
SELECT h.City,
       CAST(ROUND(CAST(SUM(p.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM priced p JOIN order_header h ON p.OrderId = h.OrderId
WHERE p.NumUnits > 2 AND p.ShipDayOfMonth IN (1, 15, 30)
GROUP BY h.City
"""

CITY_BILL_TOTALS_SQL = f"""
WITH tiers AS ({PROMO_TIERS_SQL})
SELECT h.City, COUNT(*) AS line_count,
       CAST(ROUND(CAST(SUM(t.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice,
       CAST(ROUND(CAST(SUM(t.Promo * t.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS PromoAmount,
       SUM(CAST(ROUND(CAST(t.TotalPrice - t.Promo * t.TotalPrice + t.TotalPrice * CAST(0.175 AS DOUBLE)
                           AS DECIMAL(38, 10)), 0) AS DOUBLE)) AS TotalBill
FROM tiers t JOIN order_header h ON t.OrderId = h.OrderId
GROUP BY h.City
"""


def priced_order_lines(lines: DataFrame) -> DataFrame:
    """Every order line priced; one output row per input row."""
    return lines.select(*priced_line_columns())


def shipped_in_bulk_on_key_days(priced: DataFrame) -> Column:
    """Priced lines with more than two units shipped on day 1, 15 or 30; nulls fail."""
    return (F.col("NumUnits") > F.lit(MIN_UNITS_EXCLUSIVE)) & F.col("ShipDayOfMonth").isin(*SHIP_DAYS)


def filtered_priced_lines(lines: DataFrame) -> DataFrame:
    """Priced lines passing the bulk and ship-day filter.

    Both predicates are on line columns, so Catalyst evaluates them right
    after the scan, before any join or shuffle.
    """
    priced = priced_order_lines(lines)
    return priced.where(shipped_in_bulk_on_key_days(priced))


def filtered_lines_with_city(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Filtered priced lines, each joined to every order row of its ``OrderId``, plus ``City``."""
    joined = lines_with_orders(filtered_priced_lines(lines), orders, ["City"])
    return joined.select(*PRICED_COLUMNS, "City")


def filtered_city_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``City, TotalPrice``: sum of the filtered lines' rounded prices, per city.

    The sum of cent values is rounded to cents again to drop float noise.
    """
    totals = totals_by_order_keys(filtered_priced_lines(lines), orders, ["City"],
                                  {"TotalPrice": F.col("TotalPrice")})
    return totals.select("City", round_money(F.col("TotalPrice")).alias("TotalPrice"))


def city_bill_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``City, line_count, TotalPrice, PromoAmount, TotalBill`` over all joined lines.

    Price and discount sums are rounded to cents; the bill is a sum of
    whole-unit bills.
    """
    t = F.col("TotalPrice")
    rate = promo_rate(t)
    measures = {
        "TotalPrice": t,
        "PromoAmount": promo_amount(t, rate),
        "TotalBill": total_bill(t, rate),
    }
    totals = totals_by_order_keys(lines, orders, ["City"], measures)
    return totals.select(
        "City",
        LINE_COUNT,
        round_money(F.col("TotalPrice")).alias("TotalPrice"),
        round_money(F.col("PromoAmount")).alias("PromoAmount"),
        F.col("TotalBill").cast("double").alias("TotalBill"),
    )


def promo_tier_summary(lines: DataFrame) -> DataFrame:
    """``Promo, line_count, TotalPrice, PromoAmount`` per promo rate present."""
    t = F.col("TotalPrice")
    t_exact = F.col("t").cast(AMOUNT)
    rate = promo_rate(t)
    return (
        lines.select(rate.alias("Promo"), t.alias("t"))
        .groupBy("Promo")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            round_money(F.sum(t_exact)).alias("TotalPrice"),
            round_money(F.sum((F.col("Promo") * F.col("t")).cast(AMOUNT))).alias("PromoAmount"),
        )
    )


def order_line_preview(lines: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` priced lines (fewer if the table is smaller), for a quick look.

    Which lines appear is not defined; the limit lets Spark stop reading
    once it has ``n`` rows.
    """
    return priced_order_lines(lines).limit(n)


def ship_day_line_counts(lines: DataFrame) -> DataFrame:
    """``ShipDayOfMonth, line_count``; a null ship date is its own group."""
    return (
        lines.groupBy(F.dayofmonth("ShipDate").alias("ShipDayOfMonth"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def num_units_doubled(lines: DataFrame) -> DataFrame:
    """``OrderId, OrderLine, doubled``: twice ``NumUnits`` as a 64-bit integer."""
    return lines.select("OrderId", "OrderLine", (F.col("NumUnits").cast("bigint") * F.lit(2)).alias("doubled"))


def run_priced_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return priced_order_lines(tables.order_lines(spark, root))


def run_filtered_lines_with_city(spark: SparkSession, root: str) -> DataFrame:
    return filtered_lines_with_city(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_filtered_city_totals(spark: SparkSession, root: str) -> DataFrame:
    return filtered_city_totals(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_city_bill_totals(spark: SparkSession, root: str) -> DataFrame:
    return city_bill_totals(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_promo_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return promo_tier_summary(tables.order_lines(spark, root))


def run_order_line_preview(spark: SparkSession, root: str) -> DataFrame:
    return order_line_preview(tables.order_lines(spark, root))


def run_ship_day_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return ship_day_line_counts(tables.order_lines(spark, root))


def run_num_units_doubled(spark: SparkSession, root: str) -> DataFrame:
    return num_units_doubled(tables.order_lines(spark, root))
