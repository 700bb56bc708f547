"""Per-order nested values and invoice billing on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.billing import invoice_taxes
from tillroll.functions.nested import suffix_from
from tillroll.plans.invoices import invoice_billing, invoice_client_taxes, invoice_order_records
from tillroll.plans.orders import (
    city_count_if,
    city_label_format,
    expected_order_line_numbers,
    order_attribute_keys_values,
    order_attribute_lookup,
    order_place_values_flat,
    order_summary_struct,
    zip_code_suffix,
)


@pytest.fixture()
def orders(spark):
    rows = [
        (1, 1, 0, None, "Paris", "IL", "01234-5678", "CARD", 1.0, 3, 7),
        (2, 1, 0, None, None, None, None, None, None, None, None),
        (3, 1, 0, None, "", "IL", "12", "cash ", 1.0, 0, 1),
        (3, 1, 0, None, "", "IL", "12", "cash ", 1.0, -2, 1),
    ]
    return spark.createDataFrame(rows, schemas.ORDER_HEADER)


def test_suffix_examples(spark):
    df = spark.createDataFrame([("hello world!",), ("ab",), (None,)], "s string")
    assert [r[0] for r in df.select(suffix_from(F.col("s"), 3)).collect()] == ["lo world!", "", None]
    assert df.select(suffix_from(F.col("s"), 4)).first()[0] == "o world!"
    assert df.select(suffix_from(F.col("s"), 0)).first()[0] == "hello world!"
    with pytest.raises(ValueError):
        suffix_from(F.col("s"), -1)


def test_zip_and_label(spark, orders):
    assert {r["OrderId"]: r["suffix"] for r in zip_code_suffix(orders).collect()}[1] == "34-5678"
    labels = sorted((r["OrderId"], r["label"]) for r in city_label_format(orders).collect())
    assert labels == [(1, "Paris mapped"), (2, "null mapped"), (3, " mapped"), (3, " mapped")]


def test_count_if(spark, orders):
    assert city_count_if(orders).first()["city_count"] == 3


def test_expected_line_numbers(spark, orders):
    rows = sorted((r["OrderId"], r["OrderLine"]) for r in expected_order_line_numbers(orders).collect())
    assert rows == [(1, 1), (1, 2), (1, 3)]


def test_struct_and_maps(spark, orders):
    summary = {r["OrderId"]: r["summary"] for r in order_summary_struct(orders).collect()}
    assert tuple(summary[1]) == ("Paris", 7, True, "CARD")
    assert tuple(summary[2]) == (None, None, None, None)
    looked = {r["OrderId"]: r["value"] for r in order_attribute_lookup(orders, "ZipCode").collect()}
    assert looked[1] == "01234-5678" and looked[2] is None
    assert all(r["value"] is None for r in order_attribute_lookup(orders, "Country").collect())
    assert all(r["value"] is None for r in order_attribute_lookup(orders, "city").collect())
    kv = {r["OrderId"]: (r["keys"], r["values"]) for r in order_attribute_keys_values(orders).collect()}
    assert kv[2] == (["City", "State", "ZipCode"], [None, None, None])
    flat = {r["OrderId"]: r["values"] for r in order_place_values_flat(orders).collect()}
    assert flat[1] == ["Paris", "IL", "01234-5678"]


@pytest.mark.parametrize("amount, expected", [
    (10.0, 175.0), (1.2, 21.0), (2.5 / 17.5, 3.0), (-2.5 / 17.5, -2.0), (None, None),
])
def test_invoice_taxes(spark, amount, expected):
    df = spark.createDataFrame([(amount,)], "a double")
    assert df.select(invoice_taxes(F.col("a"))).first()[0] == expected


def test_ties_toward_positive_infinity(spark):
    from tillroll.functions.rounding import round_half_up
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49999999999999994,), (-0.5,), (1e17,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"))).collect()] == [3.0, -2.0, 0.0, 0.0, 1e17]


# Made up for the test: invoice numbers, clients and a stale invoice copy.
@pytest.fixture()
def invoice_data(spark):
    inv = [("AB0000000001", "07/02/2020", "Birch Ltd", 812.5), ("AB0000000002", None, "birch ltd ", None),
           ("AB0000000003", "2020-02-07", None, 1.0)]
    copy = ("AB0000000001", "07/02/2020", "Old Name", 1.0)
    lines = [(copy, "QX71", 1, 1.20), (copy, "QX71", 1, 1.20), (("AB0000000002", None, "birch ltd ", None), "X", 2, None),
             (("ZZ0000000009", None, None, None), "Y", 1, 1.0), (None, "Z", 1, 1.0),
             (("AB0000000003", None, None, None), "W", -1, 2.0)]
    return (spark.createDataFrame(inv, schemas.INVOICE), spark.createDataFrame(lines, schemas.INVOICE_LINE))


def test_invoice_billing(spark, invoice_data):
    _, lines = invoice_data
    rows = invoice_billing(lines).collect()
    assert (rows[0]["invoice_id"], rows[0]["revenue"], rows[0]["taxes"]) == ("AB0000000001", 1.2, 21.0)
    assert rows[2]["revenue"] is None and rows[2]["taxes"] is None
    assert rows[4]["invoice_id"] is None


def test_invoice_records(spark, invoice_data):
    _, lines = invoice_data
    rows = invoice_order_records(lines).collect()
    assert len(rows) == 6
    for r in rows:
        assert r["invoice"] == r["product_billingSchema"]
        assert r["product"] is not None
    assert tuple(rows[0]["product"]) == ("QX71", 1, 1.2)
    assert rows[4]["invoice"] is None


def test_client_totals_use_invoice_table(spark, invoice_data):
    inv, lines = invoice_data
    got = {r["clientName"]: (r["line_count"], r["revenue"], r["taxes"]) for r in invoice_client_taxes(lines, inv).collect()}
    assert got == {"Birch Ltd": (2, 2.4, 42.0), "birch ltd ": (1, None, None), None: (1, -2.0, -35.0)}


def test_line_numbers_across_blocks(spark):
    from tillroll.operators.expand import REPEAT_BLOCK as LINE_NUMBER_BLOCK
    counts = [LINE_NUMBER_BLOCK - 1, LINE_NUMBER_BLOCK, LINE_NUMBER_BLOCK + 1, 2 * LINE_NUMBER_BLOCK + 5, 1, 0, -3, None]
    rows = [(i, 1, 0, None, "c", "s", "z", "p", 1.0, n, 1) for i, n in enumerate(counts)]
    got = expected_order_line_numbers(spark.createDataFrame(rows, schemas.ORDER_HEADER))
    per_order = {r["OrderId"]: (r["n"], r["lo"], r["hi"]) for r in
                 got.groupBy("OrderId").agg(F.count("*").alias("n"), F.min("OrderLine").alias("lo"),
                                            F.max("OrderLine").alias("hi")).collect()}
    for i, n in enumerate(counts):
        if n is None or n < 1:
            assert i not in per_order
        else:
            assert per_order[i] == (n, 1, n)
    assert got.where(F.col("OrderId") == 3).select("OrderLine").distinct().count() == 2 * LINE_NUMBER_BLOCK + 5


def test_line_numbers_of_a_huge_count_stream(spark):
    rows = [(1, 1, 0, None, "c", "s", "z", "p", 1.0, 2147483647, 1)]
    got = expected_order_line_numbers(spark.createDataFrame(rows, schemas.ORDER_HEADER))
    sample = [r["OrderLine"] for r in got.limit(3).collect()]
    assert len(set(sample)) == 3 and all(1 <= v <= 2147483647 for v in sample)


def test_line_numbers_of_a_large_count_are_complete(spark):
    rows = [(1, 1, 0, None, "c", "s", "z", "p", 1.0, 3_000_000, 1), (2, 1, 0, None, "c", "s", "z", "p", 1.0, 2, 1)]
    got = expected_order_line_numbers(spark.createDataFrame(rows, schemas.ORDER_HEADER))
    stats = got.groupBy("OrderId").agg(F.count("*").alias("n"), F.countDistinct("OrderLine").alias("d"),
                                       F.min("OrderLine").alias("lo"), F.max("OrderLine").alias("hi"))
    assert sorted(tuple(r) for r in stats.collect()) == [(1, 3_000_000, 3_000_000, 1, 3_000_000), (2, 2, 2, 1, 2)]
