"""Warehouse table loads and per-row actions."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.text import row_side_effect_count, text_tokens
from tillroll.sinks.actions import run_on_each_row
from tillroll.sinks.warehouse import load_order_tables, load_overwrite

# Made up for the test: raw files with a blank line and a deliberately corrupted record.
LINE_FILE = ["OrderLine\tOrderId\tProductId\tShipDate\tBillDate\tUnitPrice\tNumUnits\tTotalPrice",
             "1\t10\t100\t2020-01-15\t2020-01-16\t2.50\t3\t7.5", "  ", "2\tx\t1\t\t\t\t\t"]
ORDER_FILE = ["orderid\tcustomerid\tcampaignid\torderdate\tcity\tstate\tzipcode\tpaymenttype\ttotalprice\tnumorderlines\tnumunits",
              "10\t5\t1\t2020-01-10\tParis\tST\t01234\tCARD\t20.0\t3\t7"]


def _raw(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(lines)], schemas.RAW_LINES)


def test_load_twice_gives_same_tables(spark, scratch):
    db = "retail_test_load"
    for _ in range(2):
        counts = load_order_tables(spark, _raw(spark, "l.txt", LINE_FILE), _raw(spark, "o.txt", ORDER_FILE),
                                   f"{scratch}/wh", db)
        assert sorted((r["table_name"], r["row_count"]) for r in counts.collect()) == [("order_lines", 2), ("orders", 1)]
    table = spark.table(f"{db}.order_lines")
    assert [(f.name, f.dataType) for f in table.schema.fields] == [(f.name, f.dataType) for f in schemas.ORDER_LINE.fields]
    assert spark.table(f"{db}.orders").first()["City"] == "Paris"


def test_failed_load_leaves_the_table_and_a_new_location_is_used(spark, scratch):
    db = "retail_test_failure"
    load_order_tables(spark, _raw(spark, "l.txt", LINE_FILE), _raw(spark, "o.txt", ORDER_FILE), f"{scratch}/one", db)
    orders = spark.table(f"{db}.orders")
    broken = orders.withColumn("City", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        load_overwrite(broken, f"`{db}`.`orders`", f"{scratch}/one")
    assert spark.table(f"{db}.orders").first()["City"] == "Paris"
    # A table can be replaced with rows read from itself, and at another place.
    load_overwrite(spark.table(f"{db}.orders").withColumn("City", F.lit("Lyon")), f"`{db}`.`orders`", f"{scratch}/two")
    assert spark.table(f"{db}.orders").first()["City"] == "Lyon"
    assert "/two/" in spark.table(f"{db}.orders").inputFiles()[0]


def test_action_runs_on_every_row(spark, scratch):
    notes = spark.createDataFrame([("n.txt", 1, "a b"), ("n.txt", 2, ""), ("n.txt", 3, "   "), ("n.txt", 4, "c  d")],
                                  schemas.RAW_LINES).repartition(3)
    sink = f"{scratch}/sink"
    os.makedirs(sink)

    def emit(row):
        with open(f"{sink}/{row['line_no']}-{row['pos']}", "w") as fh:
            fh.write(row["value"])

    assert run_on_each_row(text_tokens(notes), emit) == 6
    assert sorted(os.listdir(sink)) == ["1-0", "1-1", "2-0", "4-0", "4-1", "4-2"]
    assert row_side_effect_count(spark, notes).first()["rows_visited"] == 6
