"""Totals of order lines grouped by attributes of their orders.

Lines join their orders on ``OrderId`` as an inner equi-join: null and
unmatched ids drop, and a line whose ``OrderId`` sits on k order rows counts
k times.  A group's total is therefore

    sum over (OrderId, keys) of  rows(OrderId, keys) * lines(OrderId)

where ``rows`` counts the order rows of that id carrying those key values
and ``lines`` is the total of the lines of that id.  That identity gives the
plan used here, which holds up at scale:

1. aggregate the lines per ``OrderId`` (map-side partial aggregation, then a
   shuffle on ``OrderId``): the largest table shrinks to one row per order
   and an ``OrderId`` with many lines cannot skew the join;
2. aggregate the order rows per ``(OrderId, keys)`` the same way: repeated
   or restated order rows collapse before they move, so an ``OrderId``
   holding a large share of order rows cannot skew the join either;
3. join the two on ``OrderId`` (each side now has about one row per order;
   adaptive execution may broadcast a side whose measured size is small);
4. aggregate by the keys with partial aggregation, weighting each order's
   line totals by its row count, so a hot city, customer or campaign costs
   one partial row per task.

Sums skip nulls and are null when no value remains, exactly as a single
``SUM`` over the joined lines would be.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.expand import repeat_rows

# Amounts are summed as decimals, so totals are exact and do not depend on partitioning.  An amount or a
# total too large for its type raises an error.
AMOUNT = "decimal(27,10)"
LINE_COUNT = "line_count"
ORDER_ROWS = "order_rows"


def times_rows(total: str, rows: str) -> Column:
    """An order's total times its number of order rows, with all ten decimals."""
    return F.col(total).cast(AMOUNT) * F.col(rows).cast("decimal(10,0)")


def totals_per_order(lines: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row per non-null ``OrderId``: the line count and the exact sum of each amount."""
    return (
        lines.where(F.col("OrderId").isNotNull())
        .groupBy("OrderId")
        .agg(
            F.count(F.lit(1)).alias(LINE_COUNT),
            *[F.sum(expr.cast(AMOUNT)).alias(name) for name, expr in measures.items()],
        )
    )


def totals_by_order_keys(
    lines: DataFrame,
    orders: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Line count and measure sums per distinct ``keys`` of the joined orders.

    ``measures`` maps output names to expressions over line columns.  Null
    keys form one group each, as in SQL ``GROUP BY``.
    """
    per_order = totals_per_order(lines, measures)
    order_rows = (
        orders.where(F.col("OrderId").isNotNull())
        .groupBy("OrderId", *keys)
        .agg(F.count(F.lit(1)).alias(ORDER_ROWS))
    )
    joined = per_order.join(order_rows, on="OrderId", how="inner")
    return joined.groupBy(*keys).agg(
        F.sum(F.col(LINE_COUNT) * F.col(ORDER_ROWS)).alias(LINE_COUNT),
        *[F.sum(times_rows(name, ORDER_ROWS)).alias(name) for name in measures],
    )


def lines_with_orders(lines: DataFrame, orders: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Every (line, order row) pair with equal non-null ``OrderId``, ``OrderId`` once.

    Order rows are first collapsed to one row per ``(OrderId, columns)`` with
    their number of copies, so copies of an order row never pile up in one
    join task; each joined line is then repeated once per copy (see
    :func:`tillroll.operators.expand.repeat_rows`), which gives exactly the
    pairs of the plain join.
    """
    order_rows = (
        orders.where(F.col("OrderId").isNotNull())
        .groupBy("OrderId", *order_columns)
        .agg(F.count(F.lit(1)).alias(ORDER_ROWS))
    )
    joined = lines.join(order_rows, on="OrderId", how="inner")
    return repeat_rows(joined, F.col(ORDER_ROWS), "_copy").drop(ORDER_ROWS, "_copy")
