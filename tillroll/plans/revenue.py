"""Revenue reports over order lines joined to their orders.

Each report joins order lines to every order row with the same ``OrderId``
(repeats multiply, null and unmatched ids drop), groups by attributes of the
order as stored (case, spaces and Unicode form matter; null is one group),
sums the line prices and rounds the sum to cents half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_money
from tillroll.operators.expand import repeat_rows
from tillroll.operators.order_totals import AMOUNT, LINE_COUNT, totals_by_order_keys
from tillroll.sources import tables
from tillroll.sources.jdbc import read_jdbc_query

# City revenue as Spark SQL over session views ``order_lines`` and ``orders``.
# Both sides shrink to about one row per order before they meet.
CITY_REVENUE_SPARK_SQL = """
WITH line_totals AS (
  SELECT OrderId, CAST(SUM(CAST(TotalPrice AS DECIMAL(27, 10))) AS DECIMAL(27, 10)) AS amount
  FROM order_lines WHERE OrderId IS NOT NULL GROUP BY OrderId
), city_orders AS (
  SELECT OrderId, City, CAST(COUNT(*) AS DECIMAL(10, 0)) AS copies
  FROM orders WHERE OrderId IS NOT NULL GROUP BY OrderId, City
)
SELECT City, CAST(ROUND(SUM(amount * copies), 2) AS DOUBLE) AS TotalPrice
FROM city_orders JOIN line_totals USING (OrderId)
GROUP BY City
"""

# DuckDB statement of city revenue over tables order_line and order_header.
# Casting the double sum to DECIMAL before ROUND rounds its shortest decimal
# form half away from zero, which is Spark's rule for doubles.
CITY_REVENUE_SQL = """
SELECT h.City,
       CAST(ROUND(CAST(SUM(l.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM order_line l JOIN order_header h ON l.OrderId = h.OrderId
GROUP BY h.City
"""

STATE_CITY_REVENUE_SQL = """
SELECT h.State, h.City,
       CAST(ROUND(CAST(SUM(l.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM order_line l JOIN order_header h ON l.OrderId = h.OrderId
GROUP BY h.State, h.City
"""

CAMPAIGN_REVENUE_SQL = """
SELECT h.CampaignId, COUNT(*) AS line_count,
       CAST(ROUND(CAST(SUM(l.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM order_line l JOIN order_header h ON l.OrderId = h.OrderId
GROUP BY h.CampaignId
"""

PAYMENT_TYPE_REVENUE_SQL = """
SELECT h.PaymentType, COUNT(*) AS line_count,
       CAST(ROUND(CAST(SUM(l.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM order_line l JOIN order_header h ON l.OrderId = h.OrderId
GROUP BY h.PaymentType
"""

CUSTOMER_REVENUE_SQL = """
SELECT h.CustomerId, COUNT(*) AS line_count,
       CAST(ROUND(CAST(SUM(l.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM order_line l JOIN order_header h ON l.OrderId = h.OrderId
GROUP BY h.CustomerId
"""

PRODUCT_REVENUE_SQL = """
SELECT ProductId, COUNT(*) AS line_count, SUM(NumUnits) AS units,
       CAST(ROUND(CAST(SUM(TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM order_line
GROUP BY ProductId
"""

STATE_CITY_ORDER_VALUE_SQL = """
SELECT State AS state, City AS city,
       SUM(CAST(ROUND(CAST(NumUnits * TotalPrice AS DECIMAL(38, 10)), 0) AS DOUBLE)) AS totalValue
FROM order_header
GROUP BY State, City
"""

ORDER_LINE_RECONCILIATION_SQL = """
WITH found AS (
  SELECT OrderId, COUNT(*) AS n, SUM(NumUnits) AS u,
         CAST(ROUND(CAST(SUM(TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS t
  FROM order_line WHERE OrderId IS NOT NULL GROUP BY OrderId
)
SELECT h.OrderId, h.NumOrderLines, COALESCE(f.n, 0) AS lines_found,
       h.NumUnits, COALESCE(f.u, 0) AS units_found,
       h.TotalPrice, COALESCE(f.t, 0.0) AS total_found
FROM order_header h LEFT JOIN found f ON h.OrderId = f.OrderId
WHERE h.OrderId IS NOT NULL
  AND (h.NumOrderLines IS DISTINCT FROM COALESCE(f.n, 0)
       OR h.NumUnits IS DISTINCT FROM COALESCE(f.u, 0)
       OR h.TotalPrice IS DISTINCT FROM COALESCE(f.t, 0.0))
"""

# The order value per state and city, worked out inside a relational database.
# Decimals round half away from zero in every database; doubles do not.
STATE_CITY_ORDER_VALUE_DB_SQL = """
SELECT state, city, SUM(order_value) AS totalValue
FROM (SELECT state, city, ROUND(CAST(totalprice * numunits AS DECIMAL(30, 10)), 0) AS order_value FROM {table}) priced
GROUP BY state, city
"""


def _revenue(lines: DataFrame, orders: DataFrame, keys: list[str], with_count: bool) -> DataFrame:
    totals = totals_by_order_keys(lines, orders, keys, {"TotalPrice": F.col("TotalPrice")})
    counts = [F.col(LINE_COUNT)] if with_count else []
    return totals.select(*keys, *counts, round_money(F.col("TotalPrice")).alias("TotalPrice"))


def city_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``City, TotalPrice``: line prices of joined lines per city, summed, then rounded."""
    return _revenue(lines, orders, ["City"], with_count=False)


def city_revenue_sql(spark: SparkSession, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The same report as SQL text over views ``order_lines`` and ``orders``.

    The views are registered in the session that owns ``lines`` and
    ``orders``; pass frames from a session of their own (see
    :func:`run_city_revenue_sql`) to keep other views of those names intact.
    """
    lines.createOrReplaceTempView("order_lines")
    orders.select("OrderId", "City").createOrReplaceTempView("orders")
    return spark.sql(CITY_REVENUE_SPARK_SQL)


def state_city_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``State, City, TotalPrice`` per (state, city) pair of the joined orders."""
    return _revenue(lines, orders, ["State", "City"], with_count=False)


def campaign_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``CampaignId, line_count, TotalPrice`` per marketing campaign."""
    return _revenue(lines, orders, ["CampaignId"], with_count=True)


def payment_type_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``PaymentType, line_count, TotalPrice`` per payment type exactly as recorded."""
    return _revenue(lines, orders, ["PaymentType"], with_count=True)


def customer_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``CustomerId, line_count, TotalPrice`` per customer."""
    return _revenue(lines, orders, ["CustomerId"], with_count=True)


def product_revenue(lines: DataFrame) -> DataFrame:
    """``ProductId, line_count, units, TotalPrice`` over all lines, matched or not.

    A product holding a large share of lines is handled by partial
    aggregation: each task emits one partial row per product it saw.
    """
    return lines.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("NumUnits").alias("units"),
        round_money(F.sum(F.col("TotalPrice").cast(AMOUNT))).alias("TotalPrice"),
    )


def state_city_order_value(orders: DataFrame, half_even: bool = False) -> DataFrame:
    """``state, city, totalValue``: per order ``round(NumUnits * TotalPrice)``, summed.

    The product multiplies a recorded order total by its units again; rows
    with a null factor are skipped.  Rounding is half away from zero; with
    ``half_even`` ties go to the even neighbour instead, as some databases
    round.
    """
    product = F.col("NumUnits") * F.col("TotalPrice")
    value = F.bround(product, 0) if half_even else round_money(product, 0)
    return orders.groupBy(F.col("State").alias("state"), F.col("City").alias("city")).agg(
        F.sum(value).alias("totalValue")
    )


def state_city_order_value_from_database(spark: SparkSession, url: str, table: str = "orders",
                                         user: str | None = None, password: str | None = None,
                                         driver: str | None = None) -> DataFrame:
    """The same order value per state and city, evaluated by the database holding ``table``.

    Only one row per (state, city) crosses the network.  The per-order
    rounding is half away from zero.  Credentials come from the
    caller and are never stored.
    """
    query = STATE_CITY_ORDER_VALUE_DB_SQL.format(table=table)
    return read_jdbc_query(spark, url, query, user=user, password=password, driver=driver)


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order rows whose recorded line count, units or total disagree with their lines.

    Found values are 0 for an order without lines; a null recorded value
    always disagrees.  Both sides are collapsed before the join: lines to one
    row per ``OrderId``, order rows to one row per distinct recorded row with
    its number of copies.  Copies of one order row therefore cannot skew the
    join; disagreeing rows are expanded back to their copies at the end.
    """
    found = (
        lines.where(F.col("OrderId").isNotNull())
        .groupBy("OrderId")
        .agg(
            F.count(F.lit(1)).alias("lines_found"),
            F.sum("NumUnits").alias("units_found"),
            round_money(F.sum(F.col("TotalPrice").cast(AMOUNT))).alias("total_found"),
        )
    )
    recorded = ["OrderId", "NumOrderLines", "NumUnits", "TotalPrice"]
    distinct_rows = (
        orders.where(F.col("OrderId").isNotNull())
        .groupBy(*recorded)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = distinct_rows.join(found, on="OrderId", how="left")
    lines_found = F.coalesce(F.col("lines_found"), F.lit(0).cast("bigint"))
    units_found = F.coalesce(F.col("units_found"), F.lit(0).cast("bigint"))
    total_found = F.coalesce(F.col("total_found"), F.lit(0.0))
    differs = (
        ~F.col("NumOrderLines").eqNullSafe(lines_found)
        | ~F.col("NumUnits").eqNullSafe(units_found)
        | ~F.col("TotalPrice").eqNullSafe(total_found)
    )
    disagreeing = joined.where(differs).select(
        "OrderId",
        "NumOrderLines",
        lines_found.alias("lines_found"),
        "NumUnits",
        units_found.alias("units_found"),
        "TotalPrice",
        total_found.alias("total_found"),
        "copies",
    )
    return repeat_rows(disagreeing, F.col("copies"), "copy").drop("copies", "copy")


def run_city_revenue(spark: SparkSession, root: str) -> DataFrame:
    return city_revenue(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_city_revenue_sql(spark: SparkSession, root: str) -> DataFrame:
    """City revenue through SQL text, in a session of its own so the views stay private."""
    own = spark.newSession()
    return city_revenue_sql(own, tables.order_lines(own, root), tables.order_headers(own, root))


def run_state_city_revenue(spark: SparkSession, root: str) -> DataFrame:
    return state_city_revenue(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    return campaign_revenue(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_payment_type_revenue(spark: SparkSession, root: str) -> DataFrame:
    return payment_type_revenue(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customer_revenue(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return product_revenue(tables.order_lines(spark, root))


def run_state_city_order_value(spark: SparkSession, root: str) -> DataFrame:
    return state_city_order_value(tables.order_headers(spark, root))


def run_order_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return order_line_reconciliation(tables.order_headers(spark, root), tables.order_lines(spark, root))
