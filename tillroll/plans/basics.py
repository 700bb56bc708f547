"""Single-operator reports over the order tables.

Each report applies one operator of the pricing pipeline on its own:
projections, renames, casts, arithmetic, conditionals, filters, rounding,
date parts, the inner join and the basic aggregates.  They are the building
blocks the larger reports combine, exposed so each can be run and checked
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.pricing import MIDDLE_RANGE, line_tax, open_range, promo_amount, promo_rate, total_bill
from tillroll.functions.rounding import round_money
from tillroll.operators.order_totals import lines_with_orders
from tillroll.plans.pricing import MIN_UNITS_EXCLUSIVE, SHIP_DAYS
from tillroll.sources import tables

# DuckDB statements over tables order_line and order_header.
PROMO_SQL = ("CASE WHEN TotalPrice < 20 THEN CAST(0.0 AS DOUBLE) "
             "WHEN TotalPrice > 200 AND TotalPrice < 600 THEN CAST(0.05 AS DOUBLE) ELSE CAST(0.07 AS DOUBLE) END")
ORDER_CITIES_SQL = "SELECT OrderId, City FROM order_header"
UNIT_PRICES_SQL = 'SELECT OrderId, UnitPrice AS "Unit price" FROM order_line'
ORDER_LINE_LABELS_SQL = "SELECT OrderId, CAST(OrderLine AS VARCHAR) AS OrderLine FROM order_line"
LINE_AMOUNTS_SQL = f"""
SELECT OrderId, TotalPrice,
       TotalPrice * CAST(0.175 AS DOUBLE) AS Taxes,
       TotalPrice - ({PROMO_SQL}) * TotalPrice AS Discounted,
       TotalPrice - ({PROMO_SQL}) * TotalPrice + TotalPrice * CAST(0.175 AS DOUBLE) AS Billed
FROM order_line
"""
LINE_PROMO_SQL = f"""
SELECT OrderId, TotalPrice, {PROMO_SQL} AS Promo, ({PROMO_SQL}) * TotalPrice AS PromoAmount,
       TotalPrice * CAST(0.175 AS DOUBLE) AS Taxes,
       CAST(ROUND(CAST(TotalPrice - ({PROMO_SQL}) * TotalPrice + TotalPrice * CAST(0.175 AS DOUBLE)
                       AS DECIMAL(38, 10)), 0) AS DOUBLE) AS TotalBill
FROM order_line
"""
BULK_LINES_SQL = "SELECT * FROM order_line WHERE NumUnits > 2"
KEY_DAY_LINES_SQL = "SELECT * FROM order_line WHERE NumUnits > 2 AND DAYOFMONTH(ShipDate) IN (1, 15, 30)"
MIDDLE_TIER_LINES_SQL = "SELECT * FROM order_line WHERE TotalPrice > 200 AND TotalPrice < 600"
ROUNDED_PRICES_SQL = """
SELECT OrderId, TotalPrice,
       CAST(ROUND(CAST(TotalPrice AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Cents,
       CAST(ROUND(CAST(TotalPrice AS DECIMAL(38, 10)), 0) AS DOUBLE) AS Whole
FROM order_line
"""
SHIP_DAYS_SQL = "SELECT OrderId, ShipDate, CAST(DAYOFMONTH(ShipDate) AS INTEGER) AS ShipDayOfMonth FROM order_line"
LINES_WITH_CITY_SQL = """
SELECT l.OrderId, l.OrderLine, l.ProductId, l.ShipDate, l.BillDate, l.UnitPrice, l.NumUnits, l.TotalPrice, h.City
FROM order_line l JOIN order_header h ON l.OrderId = h.OrderId
"""
ORDER_LINE_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM order_line"


def order_cities(orders: DataFrame) -> DataFrame:
    """``OrderId, City``: the two order columns the city reports use."""
    return orders.select("OrderId", "City")


def unit_prices(lines: DataFrame) -> DataFrame:
    """``OrderId`` and the unit price under the display name ``Unit price``."""
    return lines.select("OrderId", F.col("UnitPrice").alias("Unit price"))


def order_line_labels(lines: DataFrame) -> DataFrame:
    """``OrderId`` and the line number as decimal text."""
    return lines.select("OrderId", F.col("OrderLine").cast("string").alias("OrderLine"))


def line_amounts(lines: DataFrame) -> DataFrame:
    """``OrderId, TotalPrice, Taxes, Discounted, Billed``: the unrounded line arithmetic."""
    t = F.col("TotalPrice")
    discount = promo_amount(t)
    return lines.select(
        "OrderId", "TotalPrice",
        line_tax(t).alias("Taxes"),
        (t - discount).alias("Discounted"),
        (t - discount + line_tax(t)).alias("Billed"),
    )


def line_promo(lines: DataFrame) -> DataFrame:
    """``OrderId, TotalPrice, Promo, PromoAmount, Taxes, TotalBill`` per line."""
    t = F.col("TotalPrice")
    rate = promo_rate(t)
    return lines.select(
        "OrderId", "TotalPrice",
        rate.alias("Promo"),
        promo_amount(t, rate).alias("PromoAmount"),
        line_tax(t).alias("Taxes"),
        total_bill(t, rate).alias("TotalBill"),
    )


def bulk_lines(lines: DataFrame) -> DataFrame:
    """Order lines with more than two units; a null unit count fails."""
    return lines.where(F.col("NumUnits") > F.lit(MIN_UNITS_EXCLUSIVE))


def key_day_lines(lines: DataFrame) -> DataFrame:
    """Bulk lines shipped on day 1, 15 or 30 of a month; a null date fails."""
    return bulk_lines(lines).where(F.dayofmonth("ShipDate").isin(*SHIP_DAYS))


def middle_tier_lines(lines: DataFrame) -> DataFrame:
    """Lines priced strictly between the middle-tier bounds (200 and 600)."""
    lo, hi = MIDDLE_RANGE
    return lines.where(open_range(F.col("TotalPrice"), lo, hi))


def rounded_prices(lines: DataFrame) -> DataFrame:
    """``OrderId, TotalPrice, Cents, Whole``: the price rounded to cents and to a whole unit."""
    t = F.col("TotalPrice")
    return lines.select("OrderId", "TotalPrice", round_money(t, 2).alias("Cents"), round_money(t, 0).alias("Whole"))


def ship_days(lines: DataFrame) -> DataFrame:
    """``OrderId, ShipDate, ShipDayOfMonth`` per line."""
    return lines.select("OrderId", "ShipDate", F.dayofmonth("ShipDate").alias("ShipDayOfMonth"))


def lines_with_city(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line joined to every order row of its ``OrderId``, with ``City``."""
    return lines_with_orders(lines, orders, ["City"])


def order_line_count(lines: DataFrame) -> DataFrame:
    """``row_count``: the number of order lines."""
    return lines.agg(F.count(F.lit(1)).alias("row_count"))


def run_order_cities(spark: SparkSession, root: str) -> DataFrame:
    return order_cities(tables.order_headers(spark, root))


def run_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    return unit_prices(tables.order_lines(spark, root))


def run_order_line_labels(spark: SparkSession, root: str) -> DataFrame:
    return order_line_labels(tables.order_lines(spark, root))


def run_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    return line_amounts(tables.order_lines(spark, root))


def run_line_promo(spark: SparkSession, root: str) -> DataFrame:
    return line_promo(tables.order_lines(spark, root))


def run_bulk_lines(spark: SparkSession, root: str) -> DataFrame:
    return bulk_lines(tables.order_lines(spark, root))


def run_key_day_lines(spark: SparkSession, root: str) -> DataFrame:
    return key_day_lines(tables.order_lines(spark, root))


def run_middle_tier_lines(spark: SparkSession, root: str) -> DataFrame:
    return middle_tier_lines(tables.order_lines(spark, root))


def run_rounded_prices(spark: SparkSession, root: str) -> DataFrame:
    return rounded_prices(tables.order_lines(spark, root))


def run_ship_days(spark: SparkSession, root: str) -> DataFrame:
    return ship_days(tables.order_lines(spark, root))


def run_lines_with_city(spark: SparkSession, root: str) -> DataFrame:
    return lines_with_city(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_order_line_count(spark: SparkSession, root: str) -> DataFrame:
    return order_line_count(tables.order_lines(spark, root))
