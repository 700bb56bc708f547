"""The order table and its history: any order of loads, repeated loads and stopped loads give the same table."""

import itertools
import os

import pytest

from tests.helpers import as_multiset
from tillroll.plans import order_feeds
from tillroll.sinks import keyed_table

HEADER = "\t".join(order_feeds.ORDER_COLUMNS)


def record(order_id, city, date="2020-01-05", total="10.5"):
    return f"{order_id}\t7\t1\t{date}\t{city}\tIL\t01234\tCARD\t{total}\t1\t1"


# Made up for the test: order 1 is corrected twice and then broken, order 2 returns to its first city.
FILES = {
    "orders_20200101_000.txt": [HEADER, record(1, "Ulm"), record(2, "Ulm"), record(1, "Bonn"), "", "x\tbad"],
    "orders_20200102_000.txt": [HEADER, record(2, "Kiel"), record(3, "Ulm"), record(3, "Ulm")],
    "orders_20200103_001.txt": [HEADER, record(1, "Jena", date="2019-01-01"), record(2, "Ulm")],
    "orders_20200104_000.txt": [HEADER, record(1, "Lost", total="ten"), record(2, "Ulm")],
}


@pytest.fixture()
def drop(spark):
    def lines(*names):
        rows = [(n, i, v) for n in names for i, v in enumerate(FILES[n], 1)]
        return spark.createDataFrame(rows, "file_name string, line_no long, value string")
    return lines


def cities(df):
    return {r.OrderId: r.City for r in df.collect()}


def test_any_order_of_loads_gives_the_same_table(spark, drop, scratch):
    names = sorted(FILES)
    for i, order in enumerate([names, names[::-1], [names[2], names[0], names[2], names[3], names[1], names[0]]]):
        path = f"{scratch}/{i}"
        for name in order:
            order_feeds.load_orders(drop(name), path)
        assert cities(order_feeds.current_orders(spark, path)) == {1: "Jena", 2: "Ulm", 3: "Ulm"}
        rejected = order_feeds.rejected_lines(spark, path).select("file_name", "line_no", "reason").collect()
        assert as_multiset(rejected) == [("orders_20200101_000.txt", 6, "field_count"), ("orders_20200104_000.txt", 2, "bad_TotalPrice")]


def test_history_keeps_every_version(spark, drop, scratch):
    expected = [("1 Bonn", "2020-01-01", "2020-01-03"), ("1 Jena", "2020-01-03", None), ("2 Kiel", "2020-01-02", "2020-01-03"),
                ("2 Ulm", "2020-01-01", "2020-01-02"), ("2 Ulm", "2020-01-03", None), ("3 Ulm", "2020-01-02", None)]
    for i, order in enumerate(itertools.islice(itertools.permutations(FILES), 0, 24, 11)):
        for name in [*order, order[0]]:
            order_feeds.load_order_history(drop(name), f"{scratch}/{i}")
        rows = order_feeds.order_history(spark, f"{scratch}/{i}").selectExpr("concat(OrderId, ' ', City)", "string(valid_from)", "string(valid_to)")
        assert as_multiset(rows.collect()) == as_multiset(expected)


def test_a_stopped_load_leaves_the_last_table(spark, drop, scratch):
    order_feeds.load_orders(drop("orders_20200101_000.txt"), scratch)
    order_feeds.load_orders(drop("orders_20200103_001.txt"), scratch)
    # Without its mark, the second load looks as if it had been stopped.
    os.remove(f"{scratch}/orders/load-2/_SUCCESS")
    assert cities(order_feeds.current_orders(spark, scratch)) == {1: "Bonn", 2: "Ulm"}
    order_feeds.load_orders(drop("orders_20200102_000.txt"), scratch)
    assert cities(order_feeds.current_orders(spark, scratch)) == {1: "Bonn", 2: "Kiel", 3: "Ulm"}


def test_merged_loads_are_read_from_one_folder(spark, drop, scratch):
    for name in sorted(FILES):
        keyed_table.add_load(order_feeds.valid_orders(drop(name)), scratch, ["OrderId"], merge_every=2)
    assert keyed_table.complete_folders(spark, scratch, "merged") == [2, 4]
    table = keyed_table.current(spark, scratch, ["OrderId"])
    assert cities(table) == {1: "Jena", 2: "Ulm", 3: "Ulm"}
    assert "merged-4" in table.inputFiles()[0] and "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(FileNotFoundError):
        keyed_table.current(spark, f"{scratch}/nothing", ["OrderId"])


def test_feed_differences(spark, drop):
    old, new = drop("orders_20200101_000.txt"), drop("orders_20200102_000.txt", "orders_20200103_001.txt")
    rows = {r.OrderId: (r.difference, r.changed_columns) for r in order_feeds.feed_differences(old, new).collect()}
    assert rows == {1: ("changed", ["OrderDate", "City"]), 3: ("new_only", [])}
    back = {r.OrderId: r.difference for r in order_feeds.feed_differences(new, old).collect()}
    assert back == {1: "changed", 3: "old_only"}
