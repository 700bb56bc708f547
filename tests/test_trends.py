"""Companions of large orders, cohorts, monthly revenue and merged city names, on rows made up for the tests."""

import datetime
import random
from collections import Counter
from itertools import combinations

from tillroll.plans import city_names, trends

LINE = "OrderId long, ProductId long, TotalPrice double"


def test_companions_of_large_orders_equal_brute_force(spark):
    rng = random.Random(2)
    orders = [[rng.randrange(60) for _ in range(rng.randrange(1, 9))] for _ in range(80)] + [list(range(200)), [5, 5], [None, 7]]
    rows = [(i if i else None, p, 1.0) for i, products in enumerate(orders) for p in products]
    together = Counter()
    for i, products in enumerate(orders):
        for a, b in combinations(sorted({p for p in products if p is not None}), 2) if i else ():
            together[a, b] += 1
            together[b, a] += 1
    expected = set()
    for product in {a for a, _ in together}:
        best = sorted((-n, b) for (a, b), n in together.items() if a == product)[:5]
        expected |= {(product, rank, b, -n) for rank, (n, b) in enumerate(best, 1)}
    out = trends.product_companions(spark.createDataFrame(rows, LINE), block=16).collect()
    assert {tuple(r) for r in out} == expected and len(out) == len(expected)


def test_companions_are_paired_in_more_parts_the_more_lines_there_are(spark, monkeypatch):
    monkeypatch.setattr(trends, "PART_LINES", 10)
    lines = spark.createDataFrame([(i // 4, i % 7, 1.0) for i in range(1000)], LINE)
    out = trends.product_companions(lines)
    # Lines, both sides of the pairs, and the pairs.
    assert out._jdf.queryExecution().executedPlan().toString().count(", 100), REPARTITION_BY_NUM") >= 4
    assert out.where("rank = 1").count() == 7


def test_cohorts_add_up_to_all_customers(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.01/order_header.parquet")
    out = trends.run_customer_cohort_revenue(spark, f"{data_root}/sf0.01")
    used = orders.where("CustomerId is not null and OrderDate <> date'1900-01-01'").select("CustomerId").distinct().count()
    assert out.where("months_since = 0").agg({"customers": "sum"}).first()[0] == used


def test_year_earlier_with_gaps_and_nulls(spark):
    day = datetime.date
    orders = [(1, "IL", day(2020, 3, 9)), (2, "IL", day(2021, 3, 1)), (3, None, day(2020, 3, 1)), (4, None, day(2021, 3, 31)),
              (5, "IL", day(2021, 5, 1)), (6, "IL", None), (7, "IL", None)]
    lines = [(1, 1, 10.1), (2, 1, 30.3), (3, 1, 5.0), (4, 1, None), (5, 1, 1.0), (6, 1, 2.0), (7, 1, 2.0)]
    out = trends.state_monthly_revenue(spark.createDataFrame(lines, LINE), spark.createDataFrame(orders, "OrderId long, State string, OrderDate date"))
    assert {(r.State, str(r.month)): (r.TotalPrice, r.year_earlier, r.change) for r in out.collect()} == {
        ("IL", "2020-03-01"): (10.1, None, None), ("IL", "2021-03-01"): (30.3, 10.1, 20.2), ("IL", "2021-05-01"): (1.0, None, None),
        ("IL", "None"): (4.0, None, None), (None, "2020-03-01"): (5.0, None, None), (None, "2021-03-01"): (None, 5.0, None),
    }


def test_spellings_of_a_city_are_merged(spark):
    names = [" DOR  Lin", "Dor lin", "dor lin ", "Straße", "STRASSE", "José", "JOSÉ", "Jose", "", " 　", None]
    orders = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "OrderId long, City string")
    lines = spark.createDataFrame([(i, 1, 1.0) for i in range(len(names))], LINE)
    out = {r.City: r.TotalPrice for r in city_names.city_revenue_normalized(lines, orders).collect()}
    assert out == {"dor lin": 3.0, "strasse": 2.0, "josé": 2.0, "jose": 1.0, "": 2.0, None: 1.0}
