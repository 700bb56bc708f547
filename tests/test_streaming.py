"""The incremental city revenue stream: restarts neither lose nor double-count files."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll import schemas
from tillroll.plans.files import city_revenue_from_files
from tillroll.streaming.incremental import city_totals, prepare_orders, read_city_revenue, start_city_revenue

HEADER = "OrderLine\tOrderId\tProductId\tShipDate\tBillDate\tUnitPrice\tNumUnits\tTotalPrice"
ORDER_HEADER = "OrderId\tCustomerId\tCampaignId\tOrderDate\tCity\tState\tZipCode\tPaymentType\tTotalPrice\tNumOrderLines\tNumUnits"

# Made up for the test: three daily drops, one with a deliberately corrupted line.
DROPS = {
    "orderline_20200101_000.txt": [HEADER, "1\t1\t5\t2020-01-01\t2020-01-01\t1.0\t1\t10.005", "2\t2\t5\t2020-01-01\t2020-01-01\t1.0\t1\t2.5", ""],
    "orderline_20200102_000.txt": [HEADER, "1\t3\t5\t2020-01-02\t2020-01-02\t1.0\t1\t4.0", "x\t1\tbad\tline"],
    "orderline_20200103_000.txt": [HEADER, "1\t1\t5\t2020-01-03\t2020-01-03\t1.0\t1\t1.0", "1\t9\t5\t2020-01-03\t2020-01-03\t1.0\t1\t1.0"],
}
ORDERS = [ORDER_HEADER, "1\t1\t0\t2020-01-01\tParis\tIL\t01234\tCARD\t1.0\t1\t1",
          "2\t1\t0\t2020-01-01\t\tIL\t01234\tCARD\t1.0\t1\t1", "3\t1\t0\t2020-01-02\tParis\tIL\t01234\tCARD\t1.0\t1\t1",
          "1\t1\t0\t2020-01-01\tLyon\tIL\t01234\tCARD\t1.0\t1\t1"]
SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])


def _land(folder, name):
    os.makedirs(folder, exist_ok=True)
    lines = DROPS[name]
    table = pa.table({"file_name": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)), "value": lines},
                     schema=SCHEMA)
    pq.write_table(table, f"{folder}/.{name}.tmp")
    os.replace(f"{folder}/.{name}.tmp", f"{folder}/{name}.parquet")


def _raw(spark, names):
    rows = [(n, i + 1, v) for n in names for i, v in enumerate(DROPS[n])]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def test_restarts_resume_exactly(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    order_text = spark.createDataFrame([("orders.txt", i + 1, v) for i, v in enumerate(ORDERS)], schemas.RAW_LINES)
    orders = prepare_orders(spark, order_text, f"{scratch}/orders", "stream_test_orders")
    assert read_city_revenue(spark, out).count() == 0

    names = sorted(DROPS)
    for name in names[:2]:
        _land(landing, name)
    start_city_revenue(spark, landing, orders, out, ckpt, files_per_batch=1).awaitTermination()
    assert_same_rows(read_city_revenue(spark, out).collect(),
                     city_revenue_from_files(_raw(spark, names[:2]), order_text).collect(), "first run")

    start_city_revenue(spark, landing, orders, out, ckpt).awaitTermination()
    _land(landing, names[2])
    start_city_revenue(spark, landing, orders, out, ckpt).awaitTermination()
    final = read_city_revenue(spark, out).collect()
    assert_same_rows(final, city_revenue_from_files(_raw(spark, names), order_text).collect(), "after restart")
    assert {r["City"]: r["TotalPrice"] for r in final} == {"Paris": 15.01, "Lyon": 11.01, None: 2.5}


def test_a_file_dated_long_before_the_others_counts_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    order_text = spark.createDataFrame([("orders.txt", i + 1, v) for i, v in enumerate(ORDERS)], schemas.RAW_LINES)
    orders = prepare_orders(spark, order_text, f"{scratch}/orders", "stream_test_late")
    names = sorted(DROPS)
    _land(landing, names[0])
    start_city_revenue(spark, landing, orders, out, ckpt).awaitTermination()
    for name, days in [(names[1], 0), (names[2], 365)]:
        _land(landing, name)
        then = time.time() - days * 86400
        os.utime(f"{landing}/{name}.parquet", (then, then))
    start_city_revenue(spark, landing, orders, out, ckpt).awaitTermination()
    start_city_revenue(spark, landing, orders, out, ckpt).awaitTermination()
    assert {r["City"]: r["TotalPrice"] for r in read_city_revenue(spark, out).collect()} == {"Paris": 15.01, "Lyon": 11.01, None: 2.5}


def test_lines_are_totalled_per_order_before_the_join(spark):
    lines = spark.range(10).select(F.col("id").alias("OrderId"), F.lit(1.0).alias("TotalPrice"))
    orders = spark.range(10).select(F.col("id").alias("OrderId"), F.lit("x").alias("City"), F.lit(1).alias("order_rows"))
    plan = city_totals(lines, orders)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [OrderId" in plan[plan.index("Join"):]


def test_prepared_orders_are_read_in_place(spark, scratch):
    order_text = spark.createDataFrame([("orders.txt", i + 1, v) for i, v in enumerate(ORDERS)], schemas.RAW_LINES)
    orders = prepare_orders(spark, order_text, f"{scratch}/orders", "stream_test_bucketed", buckets=4)
    lines = spark.createDataFrame([(1, 10.0), (3, 2.0)], "OrderId bigint, TotalPrice double").repartition(3)
    joined = lines.join(orders.hint("merge"), "OrderId")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_one_file_per_bucket(spark, scratch):
    order_text = spark.createDataFrame([("orders.txt", i + 1, v) for i, v in enumerate(ORDERS)], schemas.RAW_LINES)
    prepare_orders(spark, order_text.repartition(3), f"{scratch}/bucketed", "stream_test_files", buckets=5)
    files = [f for f in os.listdir(f"{scratch}/bucketed") if f.endswith(".parquet")]
    assert 1 <= len(files) <= 5
