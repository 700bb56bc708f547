"""Repeating rows by a count: exact multiplicities for small, block-sized and huge counts."""

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.expand import REPEAT_BLOCK, repeat_rows
from tillroll.plans.revenue import order_line_reconciliation


@pytest.mark.parametrize("block", [3, REPEAT_BLOCK])
def test_counts_and_indexes(spark, block):
    counts = [0, 1, 2, 3, 4, 7, 9, None, -5, 25]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "k int, n int")
    out = repeat_rows(df, F.col("n"), "idx", block=block)
    got = {}
    for r in out.collect():
        got.setdefault(r["k"], []).append(r["idx"])
    for k, n in enumerate(counts):
        if n is None or n < 1:
            assert k not in got
        else:
            assert sorted(got[k]) == list(range(1, n + 1))


def test_reconciliation_keeps_every_copy(spark):
    # Made-up orders: one order row copied 5,000 times, disagreeing with its single line.
    header = (9, 1, 0, None, "c", "s", "z", "p", 99.0, 1, 1)
    other = (10, 1, 0, None, "c", "s", "z", "p", 5.0, 1, 2)
    orders = spark.createDataFrame([header] * 5000 + [other, other], schemas.ORDER_HEADER)
    lines = spark.createDataFrame([(1, 9, 1, None, None, 1.0, 1, 5.0), (1, 10, 1, None, None, 1.0, 2, 5.0)],
                                  schemas.ORDER_LINE)
    out = order_line_reconciliation(orders, lines)
    rows = out.groupBy(*out.columns).count().collect()
    assert [(r["OrderId"], r["total_found"], r["count"]) for r in rows] == [(9, 5.0, 5000)]
