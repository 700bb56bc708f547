"""Promo tiers, tax and bill on hand-made prices, including every tier boundary."""

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.pricing import open_range
from tillroll.plans.pricing import order_line_preview, priced_order_lines

# (TotalPrice, Promo, PromoAmount, TotalBill)
BOUNDARIES = [
    (-10.0, 0.0, 0.0, -12.0),
    (0.0, 0.0, 0.0, 0.0),
    (19.99, 0.0, 0.0, 23.0),
    (20.0, 0.07, 1.4, 22.0),
    (100.0, 0.07, 7.0, 111.0),
    (200.0, 0.07, 14.0, 221.0),
    (200.01, 0.05, 10.0005, 225.0),
    (599.99, 0.05, 29.9995, 675.0),
    (600.0, 0.07, 42.0, 663.0),
    (None, 0.07, None, None),
]


def _lines(spark, prices):
    rows = [(i + 1, 7, 1, None, None, None, 3, p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, schemas.ORDER_LINE)


def test_promo_boundaries(spark):
    out = priced_order_lines(_lines(spark, [b[0] for b in BOUNDARIES])).orderBy(F.col("OrderLine").cast("int")).collect()
    for row, (price, promo, amount, bill) in zip(out, BOUNDARIES):
        assert row["Promo"] == promo, price
        if amount is None:
            assert row["PromoAmount"] is None and row["TotalBill"] is None
        else:
            assert row["PromoAmount"] == pytest.approx(amount, abs=1e-9), price
            assert row["TotalBill"] == bill, price


def test_priced_columns_and_types(spark):
    df = priced_order_lines(_lines(spark, [1.005, -2.5]))
    assert [f.name for f in df.schema.fields] == [
        "OrderId", "Unit_price", "NumUnits", "TotalPrice", "OrderLine",
        "ShipDayOfMonth", "Promo", "PromoAmount", "TotalBill",
    ]
    assert df.schema["OrderLine"].dataType.simpleString() == "string"
    prices = sorted(r["TotalPrice"] for r in df.collect())
    assert prices == [-2.5, 1.01]


def test_rounding_half_away_from_zero(spark):
    df = _lines(spark, [1.005, -2.5, 2.5, 0.004])
    rounded = [r[0] for r in df.select(F.round("TotalPrice", 2)).collect()]
    whole = [r[0] for r in df.select(F.round("TotalPrice", 0)).collect()]
    assert rounded == [1.01, -2.5, 2.5, 0.0]
    assert whole == [1.0, -3.0, 3.0, 0.0]


def test_open_range_excludes_both_ends(spark):
    df = spark.createDataFrame([(200.0,), (200.01,), (599.99,), (600.0,), (None,)], "t double")
    flags = [r[0] for r in df.select(open_range(F.col("t"), 200, 600)).collect()]
    assert flags == [False, True, True, False, None]


@pytest.mark.parametrize("n", [0, 5, 20, 100])
def test_preview_is_a_sub_multiset(spark, n):
    lines = _lines(spark, [10.0, 10.0, 250.0, None, 700.0, 19.99, 20.0])
    full = [tuple(r) for r in priced_order_lines(lines).collect()]
    preview = [tuple(r) for r in order_line_preview(lines, n).collect()]
    assert len(preview) == min(n, len(full))
    for row in set(preview):
        assert preview.count(row) <= full.count(row)
