"""Parsing and validating raw tab-delimited order files."""

import datetime

from tillroll import schemas
from tillroll.plans.files import city_revenue_from_files, scan_to_table, validate_to_tables
from tillroll.sources.delimited import parse_lines, read_tsv

LINE_HEADER = "OrderLine\tOrderId\tProductId\tShipDate\tBillDate\tUnitPrice\tNumUnits\tTotalPrice"
ORDER_HEADER = "orderid\tcustomerid\tcampaignid\torderdate\tcity\tstate\tzipcode\tpaymenttype\ttotalprice\tnumorderlines\tnumunits"

# Made up for the test: raw files with deliberately corrupted fields, short and long rows,
# blank lines and a repeated header.
LINE_FILE = [
    LINE_HEADER,
    "1\t10\t100\t2020-01-15\t2020-01-16\t2.50\t3\t7.5",
    "2\t10\t101\t2020-01-15 00:00:00\t2020-01-16\t12.5\t1\t12.50",
    "3\t10\t102\t31/01/2020\t2020-02-30\t12,50\t3.0\t$4.00",
    "4\t11\t12a\t2020-01-01\t2020-01-02\t1.0\t1",
    "5\t11\t103\t2020-01-01\t2020-01-02\t1.0\t1\t1.0\textra",
    "",
    "   ",
    LINE_HEADER,
    "6\t99999999999999999999\tN/A\t2020-01-01\t\t-1.5\t-2\t-3.0",
    "1\t10\t100\t2020-01-15\t2020-01-16\t2.50\t3\t7.5",
]
ORDER_FILE = [
    ORDER_HEADER,
    '10\t5\t1\t2020-01-10\t"Quoted City"\tST\t01234\tCARD\t20.0\t3\t7',
    "11\t6\t2\t2020-01-11\t\tST\t0123\tcard \t1.0\t2\t2",
    "10\t5\t1\t2020-01-10\tSecond Row\tST\t01234\tCARD\t20.0\t3\t7",
]


def _raw(spark, name, lines):
    rows = [(name, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def test_parse_order_lines(spark):
    rows = {r["line_no"]: r for r in parse_lines(_raw(spark, "l.txt", LINE_FILE), schemas.ORDER_LINE).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 9, 10, 11]
    good = rows[2]
    assert (good.OrderLine, good.OrderId, good.ShipDate, good.UnitPrice, good.TotalPrice) == (
        1, 10, datetime.date(2020, 1, 15), 2.5, 7.5)
    assert rows[3].ShipDate == datetime.date(2020, 1, 15)
    bad = rows[4]
    assert bad.ShipDate is None and bad.BillDate is None and bad.UnitPrice is None
    assert bad.NumUnits is None and bad.TotalPrice is None and bad.OrderId == 10
    assert rows[5].ProductId is None and rows[5].TotalPrice is None
    assert rows[6].TotalPrice == 1.0
    assert all(rows[9][c] is None for c in ["OrderLine", "OrderId", "ShipDate", "TotalPrice"])
    assert rows[10].OrderId is None and rows[10].ProductId is None and rows[10].BillDate is None
    assert rows[10].NumUnits == -2 and rows[10].UnitPrice == -1.5


def test_parse_orders_keeps_strings(spark):
    rows = {r["line_no"]: r for r in parse_lines(_raw(spark, "o.txt", ORDER_FILE), schemas.ORDER_HEADER).collect()}
    assert rows[2].City == "Quoted City" and rows[2].ZipCode == "01234"
    assert rows[3].City is None and rows[3].ZipCode == "0123" and rows[3].PaymentType == "card "


def test_validation_reasons_and_split(spark, scratch):
    raw = _raw(spark, "l.txt", LINE_FILE)
    valid, quarantine = validate_to_tables(spark, raw, schemas.ORDER_LINE, f"{scratch}/v")
    reasons = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {
        4: "bad_ShipDate",
        5: "field_count",
        6: "field_count",
        9: "bad_OrderLine",
        10: "bad_OrderId",
    }
    kept = sorted(r["line_no"] for r in valid.collect())
    assert kept == [2, 3, 11]
    assert [f.name for f in valid.schema.fields][2:] == [f.name for f in schemas.ORDER_LINE.fields]


def test_empty_quoted_string_is_invalid(spark, scratch):
    lines = [ORDER_HEADER, '12\t5\t1\t2020-01-10\t""\tST\t01234\tCARD\t20.0\t3\t7']
    _, quarantine = validate_to_tables(spark, _raw(spark, "o.txt", lines), schemas.ORDER_HEADER, f"{scratch}/q")
    assert [r["reason"] for r in quarantine.collect()] == ["bad_City"]


def test_scan_writes_typed_table(spark, scratch):
    stored = scan_to_table(spark, _raw(spark, "l.txt", LINE_FILE), schemas.ORDER_LINE, f"{scratch}/scan")
    assert stored.schema["OrderId"].dataType.simpleString() == "bigint"
    assert stored.count() == 8


def test_revenue_from_files(spark):
    got = {r["City"]: r["TotalPrice"] for r in city_revenue_from_files(
        _raw(spark, "l.txt", LINE_FILE), _raw(spark, "o.txt", ORDER_FILE)).collect()}
    # Order 10 sits on two order rows, so its lines count under both cities.
    assert got == {"Quoted City": 27.5, "Second Row": 27.5, None: 1.0}


def test_read_tsv_files(spark, scratch):
    path = f"{scratch}/tsv"
    import os
    os.makedirs(path)
    with open(f"{path}/orderline.txt", "w") as fh:
        fh.write("\n".join(LINE_FILE[:3]) + "\n")
    df = read_tsv(spark, path, schemas.ORDER_LINE)
    rows = sorted(df.collect(), key=lambda r: r.OrderLine)
    assert [r.OrderLine for r in rows] == [1, 2]
    assert rows[0].TotalPrice == 7.5


def test_every_record_line_lands_once(spark, scratch, data_root):
    from tillroll.sources import tables
    for raw, schema in [(tables.order_line_text(spark, f"{data_root}/sf0.01"), schemas.ORDER_LINE),
                        (tables.order_text(spark, f"{data_root}/sf0.01"), schemas.ORDER_HEADER)]:
        valid, quarantine = validate_to_tables(spark, raw, schema, f"{scratch}/{len(schema.fields)}")
        kept = {(r[0], r[1]) for r in valid.select("file_name", "line_no").collect()}
        rejected = {(r[0], r[1]) for r in quarantine.select("file_name", "line_no").collect()}
        records = {(r[0], r[1]) for r in parse_lines(raw, schema).select("file_name", "line_no").collect()}
        assert not kept & rejected
        assert kept | rejected == records
        assert valid.count() == len(kept) and quarantine.count() == len(rejected)


def test_validation_restores_writer_setting(spark, scratch):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, "0")
    validate_to_tables(spark, _raw(spark, "l.txt", LINE_FILE), schemas.ORDER_LINE, f"{scratch}/w")
    assert spark.conf.get(key, "0") == before
