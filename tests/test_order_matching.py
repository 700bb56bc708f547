"""Lines and orders as two streams: the bound on days, either stream ahead, and restarts."""

from tests.helpers import assert_same_rows
from tillroll.plans.order_feeds import ORDER_COLUMNS
from tillroll.streaming.incremental import read_city_revenue
from tillroll.streaming.order_matching import start_matching

LINES = "OrderLine\tOrderId\tProductId\tShipDate\tBillDate\tUnitPrice\tNumUnits\tTotalPrice"


def line(order_id, price):
    return f"1\t{order_id}\t5\t2020-01-01\t2020-01-01\t1.0\t1\t{price}"


def order(order_id, city):
    return f"{order_id}\t7\t1\t2020-01-05\t{city}\tIL\t01234\tCARD\t1.0\t1\t1"


def test_matches_within_the_bound_across_restarts(spark, scratch):
    def land(kind, day, *records):
        header = LINES if kind == "lines" else "\t".join(ORDER_COLUMNS)
        rows = [(f"{kind}_{day}_000.txt", i, v) for i, v in enumerate([header, *records], 1)]
        spark.createDataFrame(rows, "file_name string, line_no long, value string").coalesce(1).write.mode("append").parquet(f"{scratch}/{kind}")

    def take():
        start_matching(spark, f"{scratch}/lines", f"{scratch}/orders", f"{scratch}/out", f"{scratch}/state").awaitTermination()

    # Made up for the test: 2 May 2020 is 122 days after 1 January, 3 May 123 and 4 May 124.
    land("lines", "20200101", line(1, 10.0), line(1, 10.0), line(2, 1.0), line(3, 5.0), line(9, 9.0))
    land("orders", "20200101", order(4, "Ulm"))
    take()
    # The lines run ahead of the orders.
    land("lines", "20200503", line(4, 2.5))
    land("lines", "20200901", line(5, 1.0))
    take()
    land("orders", "20200503", order(1, "Ulm"), order(1, "Ulm"), order(2, "Bonn"))
    take()
    land("orders", "20200504", order(3, "Late"), order(3, "Late"))
    take()
    take()
    assert_same_rows(read_city_revenue(spark, f"{scratch}/out").collect(), [("Ulm", 42.5), ("Bonn", 1.0)])
