"""Joins and totals on hand-made orders with null, missing and repeated keys."""

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.pricing import city_bill_totals, filtered_city_totals, filtered_lines_with_city
from tillroll.plans.revenue import (
    campaign_revenue,
    city_revenue,
    city_revenue_sql,
    order_line_reconciliation,
    product_revenue,
    state_city_order_value,
    state_city_revenue,
)


def _line(order_id, price, units=3, line=1, product=1, ship=None):
    return (line, order_id, product, ship, None, None, units, price)


def _order(order_id, city, state="S", campaign=0, total=None, n_lines=None, units=None):
    return (order_id, 1, campaign, None, city, state, "01234", "CARD", total, n_lines, units)


# Made-up order lines and orders with null, missing and repeated keys.
@pytest.fixture()
def lines(spark):
    rows = [
        _line(1, 10.0), _line(1, 5.0, line=2),
        _line(2, 0.004), _line(2, 0.004, line=2),
        _line(3, 7.0),            # order 3 is on two order rows
        _line(4, 100.0),          # order 4 has no order row
        _line(None, 50.0),        # null key never joins
        _line(5, None),           # all-null prices under city NULLCITY
        _line(1, 10.0),           # exact repeat of a line
    ]
    return spark.createDataFrame(rows, schemas.ORDER_LINE)


@pytest.fixture()
def orders(spark):
    rows = [
        _order(1, "A", total=25.0, n_lines=3, units=9),
        _order(2, "B", total=0.01, n_lines=2, units=6),
        _order(3, "A", state="T"),
        _order(3, "C"),
        _order(5, None),
        _order(6, "D", total=0.0, n_lines=0, units=0),   # order without lines
        _order(None, "E"),
    ]
    return spark.createDataFrame(rows, schemas.ORDER_HEADER)


def test_city_revenue_semantics(spark, lines, orders):
    got = {r["City"]: r["TotalPrice"] for r in city_revenue(lines, orders).collect()}
    assert got == {"A": 32.0, "B": 0.01, "C": 7.0, None: None}


def test_sql_form_agrees(spark, lines, orders):
    own = spark.newSession()
    l2 = own.createDataFrame(lines.collect(), lines.schema)
    o2 = own.createDataFrame(orders.collect(), orders.schema)
    sql = {r["City"]: r["TotalPrice"] for r in city_revenue_sql(own, l2, o2).collect()}
    assert sql == {r["City"]: r["TotalPrice"] for r in city_revenue(lines, orders).collect()}


def test_state_city_and_campaign(spark, lines, orders):
    got = {(r["State"], r["City"]): r["TotalPrice"] for r in state_city_revenue(lines, orders).collect()}
    assert got[("S", "A")] == 25.0 and got[("T", "A")] == 7.0 and got[("S", "C")] == 7.0
    campaigns = {r["CampaignId"]: (r["line_count"], r["TotalPrice"]) for r in campaign_revenue(lines, orders).collect()}
    assert campaigns == {0: (8, 39.01)}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_independent_of_partitioning(spark, lines, orders, partitions):
    base = sorted(city_revenue(lines, orders).collect(), key=repr)
    again = sorted(city_revenue(lines.repartition(partitions), orders.repartition(partitions)).collect(), key=repr)
    assert base == again


def test_product_revenue_keeps_unmatched_lines(spark, lines):
    got = {r["ProductId"]: (r["line_count"], r["units"], r["TotalPrice"]) for r in product_revenue(lines).collect()}
    assert got == {1: (9, 27, 182.01)}


def test_order_value_rounds_per_order(spark):
    rows = [_order(1, "A", total=2.5, units=1), _order(2, "A", total=-2.5, units=1),
            _order(3, "A", total=1.0, units=None), _order(4, "B", total=None, units=2)]
    df = spark.createDataFrame(rows, schemas.ORDER_HEADER)
    got = {(r["state"], r["city"]): r["totalValue"] for r in state_city_order_value(df).collect()}
    assert got == {("S", "A"): 0.0, ("S", "B"): None}


def test_reconciliation(spark, lines, orders):
    got = {r["OrderId"]: r for r in order_line_reconciliation(orders, lines).collect()}
    # order 1: three lines (one repeated), 9 units, total 25.0 - agrees
    assert 1 not in got
    # order 2: total 0.008 rounds to 0.01 and units 6 agree
    assert 2 not in got
    assert 6 not in got
    assert got[5]["lines_found"] == 1 and got[5]["total_found"] == 0.0
    assert got[3]["lines_found"] == 1 and got[3]["NumOrderLines"] is None
    assert None not in got


def test_filtered_totals_match_filtered_lines(spark):
    import datetime
    rows = [
        _line(1, 10.004, units=3, ship=datetime.date(2020, 1, 1)),
        _line(1, 20.0, units=2, ship=datetime.date(2020, 1, 1)),
        _line(1, 30.0, units=5, ship=datetime.date(2020, 1, 31)),
        _line(1, 40.0, units=5, ship=None),
        _line(2, 5.0, units=9, ship=datetime.date(2020, 6, 30)),
    ]
    lines = spark.createDataFrame(rows, schemas.ORDER_LINE)
    orders = spark.createDataFrame([_order(1, "A"), _order(2, "B"), _order(2, "B")], schemas.ORDER_HEADER)
    totals = {r["City"]: r["TotalPrice"] for r in filtered_city_totals(lines, orders).collect()}
    assert totals == {"A": 10.0, "B": 10.0}
    tiny = spark.createDataFrame([_line(3, 0.004, units=3, ship=datetime.date(2020, 1, 15))] * 2, schemas.ORDER_LINE)
    tiny_orders = spark.createDataFrame([_order(3, "T")], schemas.ORDER_HEADER)
    # Each line rounds to 0.00 before summing here, while city revenue rounds the sum (0.008) to 0.01.
    assert filtered_city_totals(tiny, tiny_orders).first()["TotalPrice"] == 0.0
    assert city_revenue(tiny, tiny_orders).first()["TotalPrice"] == 0.01
    listed = filtered_lines_with_city(lines, orders).collect()
    assert len(listed) == 3
    assert listed[0]["OrderLine"] == "1"


def test_city_bill_totals_law(spark, lines, orders):
    for r in city_bill_totals(lines, orders).collect():
        if r["TotalPrice"] is None:
            assert r["TotalBill"] is None
            continue
        assert abs(r["TotalBill"] - (1.175 * r["TotalPrice"] - r["PromoAmount"])) <= 0.5 * r["line_count"] + 0.01


def test_hot_order_id_on_both_sides(spark):
    # One OrderId holds a third of the order rows (copies and restatements) and a third of the lines.
    orders_rows = [_order(7, "HOT" if i % 5 else "RESTATED") for i in range(300)]
    orders_rows += [_order(100 + i, f"C{i % 13}") for i in range(600)]
    lines_rows = [_line(7, 1.25, line=i) for i in range(400)]
    lines_rows += [_line(100 + (i % 600), float(i % 17), line=i) for i in range(800)]
    lines = spark.createDataFrame(lines_rows, schemas.ORDER_LINE).repartition(7)
    orders = spark.createDataFrame(orders_rows, schemas.ORDER_HEADER).repartition(5)

    expected: dict = {}
    line_sum: dict = {}
    for ln in lines_rows:
        line_sum.setdefault(ln[1], []).append(ln[7])
    for od in orders_rows:
        for price in line_sum.get(od[0], []):
            expected[od[4]] = expected.get(od[4], 0.0) + price
    got = {r["City"]: r["TotalPrice"] for r in city_revenue(lines, orders).collect()}
    assert got == {k: round(v, 2) for k, v in expected.items()}

    plan = city_revenue(lines, orders)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    below = plan[join_at:]
    assert below.count("Aggregate [OrderId") >= 2


def test_order_value_half_even_option(spark):
    rows = [_order(1, "A", total=2.5, units=1), _order(2, "A", total=3.5, units=1)]
    df = spark.createDataFrame(rows, schemas.ORDER_HEADER)
    assert state_city_order_value(df).first()["totalValue"] == 7.0
    assert state_city_order_value(df, half_even=True).first()["totalValue"] == 6.0


def test_large_totals_are_exact_under_any_partitioning(spark):
    """Eight million prices that end in .99 add up to the cent."""
    n = 8_000_000
    orders = spark.range(1000).select(F.col("id").alias("OrderId"), F.lit("x").alias("City"))
    expected = round(n * 499.99 + n // 1000 * sum(range(1000)) / 1000 * 1.0, 2)
    for parts in (2, 7):
        lines = spark.range(0, n, 1, parts).select(
            (F.col("id") % 1000).alias("OrderId"), F.lit(1).cast("long").alias("ProductId"), F.lit(1).alias("NumUnits"),
            (499.99 + (F.col("id") % 1000) / 1000).alias("TotalPrice"),
        )
        assert [r["TotalPrice"] for r in city_revenue(lines, orders).collect()] == [expected]
        assert [r["TotalPrice"] for r in product_revenue(lines).collect()] == [expected]
