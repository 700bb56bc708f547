"""Jobs over raw tab-delimited order files.

Raw files arrive as line records ``(file_name, line_no, value)``; see
:mod:`tillroll.sources.delimited` for the parsing and validation rules.
Every job here is a per-line projection followed by a write or by the same
revenue plan as the typed tables, so raw text is parsed once, in the scan's
tasks, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.plans.revenue import city_revenue
from tillroll.session import new_work_dir
from tillroll.sinks.files import concurrent_writers, overwrite
from tillroll.sinks.warehouse import DEFAULT_DATABASE, load_order_tables
from tillroll.sources import tables
from tillroll.sources.delimited import check_lines, parse_lines

VALID = "valid"
REJECTED = "rejected"


def _duckdb_field(position: int, data_type: T.DataType) -> str:
    """DuckDB expression parsing field ``position`` (1-based) of list ``f`` by the rules above."""
    raw = f"f[{position}]"
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        sql_type = "INTEGER" if isinstance(data_type, T.IntegerType) else "BIGINT"
        return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS {sql_type}) END"
    if isinstance(data_type, T.DoubleType):
        return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({raw} AS DOUBLE) END"
    if isinstance(data_type, T.DateType):
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?)?"
        return f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN TRY_CAST(substr({raw}, 1, 10) AS DATE) END"
    unquoted = (f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
                f"THEN substr({raw}, 2, length({raw}) - 2) ELSE {raw} END")
    return f"NULLIF({unquoted}, '')"


def _duckdb_records(table: str) -> str:
    return (f"SELECT file_name, line_no, string_split(value, chr(9)) AS f FROM {table} "
            "WHERE line_no <> 1 AND NOT regexp_full_match(value, '\\s*')")


def _duckdb_scan_sql(table: str, schema: T.StructType) -> str:
    """DuckDB statement of :func:`parse_lines` over raw line table ``table``."""
    fields = ",\n       ".join(f"{_duckdb_field(i + 1, f.dataType)} AS {f.name}" for i, f in enumerate(schema.fields))
    return f"SELECT file_name, line_no,\n       {fields}\nFROM ({_duckdb_records(table)}) r"


def duckdb_valid_rows_sql(table: str, schema: T.StructType) -> str:
    """DuckDB statement of the typed valid rows produced by :func:`validate_to_tables`."""
    checks = " AND ".join(f"({_duckdb_field(i + 1, f.dataType)}) IS NOT NULL" for i, f in enumerate(schema.fields))
    fields = ", ".join(f"{_duckdb_field(i + 1, f.dataType)} AS {f.name}" for i, f in enumerate(schema.fields))
    return (f"SELECT file_name, line_no, {fields} FROM ({_duckdb_records(table)}) r "
            f"WHERE len(f) = {len(schema.fields)} AND {checks}")


def _duckdb_validation_sql(table: str, schema: T.StructType) -> str:
    """DuckDB statement of the quarantine produced by :func:`validate_to_tables`."""
    first_bad = ", ".join(
        f"CASE WHEN ({_duckdb_field(i + 1, f.dataType)}) IS NULL THEN 'bad_{f.name}' END"
        for i, f in enumerate(schema.fields)
    )
    reason = f"CASE WHEN len(f) <> {len(schema.fields)} THEN 'field_count' ELSE COALESCE({first_bad}) END"
    return (f"SELECT file_name, line_no, reason FROM (SELECT file_name, line_no, {reason} AS reason "
            f"FROM ({_duckdb_records(table)}) r) v WHERE reason IS NOT NULL")


# DuckDB statements of the raw-file jobs over tables orderline_text and order_text.
ORDERLINE_TSV_SCAN_SQL = _duckdb_scan_sql("orderline_text", schemas.ORDER_LINE)
ORDERS_TSV_SCAN_SQL = _duckdb_scan_sql("order_text", schemas.ORDER_HEADER)
ORDER_LINE_FILE_VALIDATION_SQL = _duckdb_validation_sql("orderline_text", schemas.ORDER_LINE)
ORDER_FILE_VALIDATION_SQL = _duckdb_validation_sql("order_text", schemas.ORDER_HEADER)
ORDER_LINE_FILE_VALID_ROWS_SQL = duckdb_valid_rows_sql("orderline_text", schemas.ORDER_LINE)
ORDER_FILE_VALID_ROWS_SQL = duckdb_valid_rows_sql("order_text", schemas.ORDER_HEADER)
CITY_REVENUE_FROM_FILES_SQL = f"""
SELECT h.City, CAST(ROUND(CAST(SUM(l.TotalPrice) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS TotalPrice
FROM ({ORDERLINE_TSV_SCAN_SQL}) l JOIN ({ORDERS_TSV_SCAN_SQL}) h ON l.OrderId = h.OrderId
GROUP BY h.City
"""
WAREHOUSE_TABLE_LOAD_SQL = f"""
SELECT 'order_lines' AS table_name, COUNT(*) AS row_count FROM ({ORDERLINE_TSV_SCAN_SQL}) l
UNION ALL
SELECT 'orders', COUNT(*) FROM ({ORDERS_TSV_SCAN_SQL}) h
"""


def scan_to_table(spark: SparkSession, lines: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Parse raw lines with ``schema``, store them as Parquet at ``path``, return the stored table."""
    overwrite(parse_lines(lines, schema).write).parquet(path)
    return spark.read.parquet(path)


def validate_to_tables(spark: SparkSession, lines: DataFrame, schema: T.StructType, path: str) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed valid rows and a quarantine with reasons.

    One job checks every record line once and writes a single dataset
    partitioned by outcome: ``<path>/outcome=valid`` holds typed rows and
    ``<path>/outcome=rejected`` holds the rejected lines with ``reason`` and
    the raw ``value``.  Each line lands in exactly one of the two, and both
    appear together when the job commits.  Returns ``(valid, quarantine)``.
    """
    checked = check_lines(lines, schema).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
    )
    columns = [f.name for f in schema.fields]
    stored = checked.select(
        "file_name", "line_no",
        *[F.when(F.col("outcome") == VALID, F.col(c)).alias(c) for c in columns],
        "reason",
        F.when(F.col("outcome") == REJECTED, F.col("value")).alias("value"),
        "outcome",
    )
    with concurrent_writers(spark, 2):
        overwrite(stored.write).partitionBy("outcome").parquet(path)
    dataset = spark.read.schema(stored.schema).parquet(path)
    valid = dataset.where(F.col("outcome") == VALID).select("file_name", "line_no", *columns)
    quarantine = dataset.where(F.col("outcome") == REJECTED).select("file_name", "line_no", "reason", "value")
    return valid, quarantine


def city_revenue_from_files(order_line_text: DataFrame, order_text: DataFrame) -> DataFrame:
    """City revenue computed straight from raw order-line and order files."""
    lines = parse_lines(order_line_text, schemas.ORDER_LINE, keep_position=False)
    orders = parse_lines(order_text, schemas.ORDER_HEADER, keep_position=False)
    return city_revenue(lines, orders)


def run_orderline_tsv_scan(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "order_line_scan")
    return scan_to_table(spark, tables.order_line_text(spark, root), schemas.ORDER_LINE, path)


def run_orders_tsv_scan(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "order_scan")
    return scan_to_table(spark, tables.order_text(spark, root), schemas.ORDER_HEADER, path)


def run_order_line_file_validation(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "order_line_validation")
    _, quarantine = validate_to_tables(spark, tables.order_line_text(spark, root), schemas.ORDER_LINE, path)
    return quarantine.select("file_name", "line_no", "reason")


def run_order_file_validation(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "order_validation")
    _, quarantine = validate_to_tables(spark, tables.order_text(spark, root), schemas.ORDER_HEADER, path)
    return quarantine.select("file_name", "line_no", "reason")


def run_order_line_file_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows the order-line file validation keeps."""
    path = new_work_dir(spark, "order_line_validation")
    valid, _ = validate_to_tables(spark, tables.order_line_text(spark, root), schemas.ORDER_LINE, path)
    return valid


def run_order_file_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows the order file validation keeps."""
    path = new_work_dir(spark, "order_validation")
    valid, _ = validate_to_tables(spark, tables.order_text(spark, root), schemas.ORDER_HEADER, path)
    return valid


def run_city_revenue_from_files(spark: SparkSession, root: str) -> DataFrame:
    return city_revenue_from_files(tables.order_line_text(spark, root), tables.order_text(spark, root))


def run_warehouse_table_load(spark: SparkSession, root: str) -> DataFrame:
    location = new_work_dir(spark, "warehouse")
    return load_order_tables(spark, tables.order_line_text(spark, root), tables.order_text(spark, root),
                             location, DEFAULT_DATABASE)
