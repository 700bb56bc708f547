"""Reports on what sells together and how revenue develops over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_money
from tillroll.operators.order_totals import AMOUNT, totals_by_order_keys
from tillroll.sources import tables

COMPANIONS = 5
# Products of one order that a task pairs with as many others at a time.
ORDER_BLOCK = 256
# Lines whose products one task pairs, so that a task needs the same memory however many lines there are.
PART_LINES = 250_000
# The date that stands for an unknown day.
PLACEHOLDER_DATE = "1900-01-01"

PRODUCT_COMPANIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT OrderId, ProductId FROM order_line WHERE OrderId IS NOT NULL AND ProductId IS NOT NULL
), together AS (
  SELECT a.ProductId, b.ProductId AS companion_id, COUNT(*) AS orders_together
  FROM bought a JOIN bought b ON a.OrderId = b.OrderId AND a.ProductId <> b.ProductId
  GROUP BY ALL
)
SELECT ProductId, CAST(row_number() OVER (PARTITION BY ProductId ORDER BY orders_together DESC, companion_id) AS INTEGER) AS rank,
       companion_id, orders_together
FROM together QUALIFY rank <= 5
"""

CUSTOMER_COHORT_REVENUE_SQL = """
WITH used AS (
  SELECT *, CAST(date_trunc('month', OrderDate) AS DATE) AS month,
         CAST(date_trunc('month', MIN(OrderDate) OVER (PARTITION BY CustomerId)) AS DATE) AS cohort_month
  FROM order_header WHERE CustomerId IS NOT NULL AND OrderDate <> DATE '1900-01-01'
), spent AS (
  SELECT cohort_month, month, SUM(CAST(l.TotalPrice AS DECIMAL(27, 10))) AS total
  FROM used u JOIN order_line l ON u.OrderId = l.OrderId GROUP BY ALL
), seen AS (
  SELECT cohort_month, month, COUNT(DISTINCT CustomerId) AS customers FROM used GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, customers,
       CAST(ROUND(total, 2) AS DOUBLE) AS TotalPrice
FROM seen LEFT JOIN spent USING (cohort_month, month)
"""

STATE_MONTHLY_REVENUE_SQL = """
WITH totals AS (
  SELECT State, CAST(date_trunc('month', OrderDate) AS DATE) AS month,
         ROUND(SUM(CAST(l.TotalPrice AS DECIMAL(27, 10))), 2) AS total
  FROM order_line l JOIN order_header h ON l.OrderId = h.OrderId GROUP BY ALL
)
SELECT t.State, t.month, CAST(t.total AS DOUBLE) AS TotalPrice, CAST(e.total AS DOUBLE) AS year_earlier,
       CAST(t.total - e.total AS DOUBLE) AS change
FROM totals t LEFT JOIN totals e ON t.State IS NOT DISTINCT FROM e.State AND e.month = t.month - INTERVAL 12 MONTH
"""


def product_companions(lines: DataFrame, companions: int = COMPANIONS, block: int = ORDER_BLOCK) -> DataFrame:
    """``ProductId, rank, companion_id, orders_together``: the products most often bought in the same order.

    An order's products are dealt into blocks of about ``block``, and each pair of
    blocks is a join key of its own.  Orders of many thousands of products are thus
    paired by many tasks.  Each pair is counted once and then read both ways.
    """
    used = lines.where("OrderId is not null and ProductId is not null").select("OrderId", "ProductId")
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, -(-used.count() // PART_LINES))
    bought = used.repartition(parts, "OrderId", "ProductId").distinct()
    sizes = bought.groupBy("OrderId").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = bought.join(sizes, "OrderId", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("ProductId"), "blocks").cast("int"))
    left = dealt.select("OrderId", F.col("ProductId").alias("a"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("OrderId", F.col("ProductId").alias("b"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    blocks = ["OrderId", "i", "j"]
    pairs = (
        left.repartition(parts, *blocks).join(right.repartition(parts, *blocks), blocks).where("i < j or a < b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).repartition(parts, "a", "b")
        .groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    )
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    best_first = Window.partitionBy("ProductId").orderBy(F.desc("orders_together"), "companion_id")
    return (
        pairs.select(both_ways, "orders_together")
        .select(F.col("pair.a").alias("ProductId"), F.col("pair.b").alias("companion_id"), "orders_together")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= companions)
        .select("ProductId", "rank", "companion_id", "orders_together")
    )


def _month(date: str):
    return F.trunc(date, "month")


def customer_cohort_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``cohort_month, months_since, customers, TotalPrice``: who comes back after their first month, and what they spend.

    Orders are first totalled per customer and month, so that finding a customer's
    first month never gathers all orders of a large account in one task.
    """
    used = (
        orders.where(F.col("CustomerId").isNotNull() & (F.col("OrderDate") != F.lit(PLACEHOLDER_DATE).cast("date")))
        .select("CustomerId", "OrderId", _month("OrderDate").alias("month"))
    )
    keys = ["CustomerId", "month"]
    spent = totals_by_order_keys(lines, used, keys, {"TotalPrice": F.col("TotalPrice")})
    seen = used.select(keys).distinct().join(spent, keys, "left")
    return (
        seen.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerId")))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("*").alias("customers"), round_money(F.sum("TotalPrice")).alias("TotalPrice"))
    )


def state_monthly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``State, month, TotalPrice, year_earlier, change`` per state and month of the joined orders.

    Orders without a state or a date form groups of their own; without a date there
    is no earlier year.
    """
    dated = orders.select("OrderId", "State", _month("OrderDate").alias("month"))
    totals = totals_by_order_keys(lines, dated, ["State", "month"], {"TotalPrice": F.col("TotalPrice")})
    number = F.year("month") * 12 + F.month("month")
    # Exactly the row twelve months before, if there is one.
    earlier = Window.partitionBy("State").orderBy("number").rangeBetween(-12, -12)
    return (
        totals.select("State", "month", number.alias("number"), round_money("TotalPrice").alias("TotalPrice"))
        .withColumn("year_earlier", F.when(F.col("month").isNotNull(), F.max("TotalPrice").over(earlier)))
        .withColumn("change", round_money(F.col("TotalPrice").cast(AMOUNT) - F.col("year_earlier").cast(AMOUNT)))
        .drop("number")
    )


def run_product_companions(spark: SparkSession, root: str) -> DataFrame:
    return product_companions(tables.order_lines(spark, root))


def run_customer_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_revenue(tables.order_lines(spark, root), tables.order_headers(spark, root))


def run_state_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return state_monthly_revenue(tables.order_lines(spark, root), tables.order_headers(spark, root))
