"""Orders from daily files in which orders are sent again and corrected.

A record counts when its line passes the validation of order files.  Records follow
each other by file name and, within a file, by line number; the latest record of an
order replaces earlier ones whole, even when its ``OrderDate`` is older.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.files import duckdb_valid_rows_sql
from tillroll.session import new_work_dir, run_together
from tillroll.sinks.keyed_table import POSITION, add_load, current, newest
from tillroll.sources import tables
from tillroll.sources.delimited import check_lines, file_day

ORDER_COLUMNS = [field.name for field in schemas.ORDER_HEADER.fields]
LINE = ["file_name", "line_no"]

_COLUMNS = ", ".join(ORDER_COLUMNS)


def _latest_sql(table: str, keys: str) -> str:
    """DuckDB statement of the latest valid record for each value of ``keys`` in a table of raw lines."""
    return f"""
SELECT *, CAST(strptime(regexp_extract(file_name, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) AS day
FROM ({duckdb_valid_rows_sql(table, schemas.ORDER_HEADER)})
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY file_name DESC, line_no DESC) = 1
"""


ORDER_TABLE_UPSERT_SQL = f"SELECT {_COLUMNS} FROM ({_latest_sql('late_order_text', 'OrderId')})"
ORDER_HISTORY_SQL = f"""
WITH daily AS ({_latest_sql('late_order_text', 'OrderId, day')}),
versions AS (
  SELECT * FROM daily
  QUALIFY row({_COLUMNS}) IS DISTINCT FROM lag(row({_COLUMNS})) OVER (PARTITION BY OrderId ORDER BY day)
)
SELECT {_COLUMNS}, day AS valid_from, lead(day) OVER (PARTITION BY OrderId ORDER BY day) AS valid_to FROM versions
"""
ORDER_FEED_COMPARISON_SQL = f"""
WITH compared AS (
  SELECT OrderId, n.file_name IS NULL AS old_only, o.file_name IS NULL AS new_only,
         list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in ORDER_COLUMNS)}],
                     lambda c: c IS NOT NULL) AS changed_columns
  FROM ({_latest_sql('order_text', 'OrderId')}) o FULL JOIN ({_latest_sql('late_order_text', 'OrderId')}) n USING (OrderId)
)
SELECT OrderId, CASE WHEN old_only THEN 'old_only' WHEN new_only THEN 'new_only' ELSE 'changed' END AS difference,
       CASE WHEN old_only OR new_only THEN [] ELSE changed_columns END AS changed_columns
FROM compared WHERE old_only OR new_only OR len(changed_columns) > 0
"""


def _with_position(rows: DataFrame) -> DataFrame:
    return rows.withColumn(POSITION, F.struct(*LINE))


def valid_orders(lines: DataFrame) -> DataFrame:
    """Typed order records of the valid lines, each with its ``position`` in the feed."""
    valid = check_lines(lines, schemas.ORDER_HEADER).where("reason is null")
    return _with_position(valid).select(*ORDER_COLUMNS, POSITION)


def load_orders(lines: DataFrame, path: str) -> None:
    """Apply the raw lines of any files to the order table at ``path``.

    Files may come in any order and more than once.  Invalid lines go to a quarantine
    table with their reason.  A load that fails leaves the table as it was.
    """
    rejected = check_lines(lines, schemas.ORDER_HEADER).where("reason is not null")
    run_together(lines.sparkSession, [
        lambda: add_load(_with_position(rejected.select(*LINE, "reason", "value")), f"{path}/rejected", LINE),
        lambda: add_load(valid_orders(lines), f"{path}/orders", ["OrderId"]),
    ])


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    """One row per order of the table at ``path``: its latest record."""
    return current(spark, f"{path}/orders", ["OrderId"]).select(ORDER_COLUMNS)


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, reason, value`` of the invalid lines met so far."""
    return current(spark, f"{path}/rejected", LINE).drop(POSITION)


def load_order_history(lines: DataFrame, path: str) -> None:
    """Apply the raw lines of any files to the order history at ``path``: one record for each order and day."""
    day = file_day(F.col("position.file_name")).cast("date")
    add_load(valid_orders(lines).withColumn("day", day), path, ["OrderId", "day"])


def order_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each order with the days from and until which it was current.

    A record equal to the one before it starts no version.  The last version of an
    order has no ``valid_to``.
    """
    by_day = Window.partitionBy("OrderId").orderBy("day")
    record = F.struct(ORDER_COLUMNS)
    versions = (
        current(spark, path, ["OrderId", "day"])
        .withColumn("before", F.lag(record).over(by_day))
        .where(F.col("before").isNull() | (F.col("before") != record))
    )
    return versions.select(*ORDER_COLUMNS, F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"))


def _changed(column: str) -> Column:
    return F.when(~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}")), F.lit(column))


def feed_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders whose latest records in two feeds of raw lines differ.

    ``difference`` is ``old_only``, ``new_only`` or ``changed``; ``changed_columns``
    names the columns that differ, in table order.
    """
    sides = [newest(valid_orders(lines), ["OrderId"]).select("OrderId", F.struct(ORDER_COLUMNS).alias(name))
             for lines, name in ((old, "old"), (new, "new"))]
    difference = F.when(F.col("new").isNull(), "old_only").when(F.col("old").isNull(), "new_only").otherwise("changed")
    return (
        sides[0].join(sides[1], "OrderId", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("difference", difference)
        .select("OrderId", "difference", F.when(
            F.col("difference") == "changed", F.array_compact(F.array(*map(_changed, ORDER_COLUMNS)))
        ).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    )


def _in_two_loads(lines: DataFrame) -> list[DataFrame]:
    """The files of a feed in two loads, dealt by their names."""
    half = F.pmod(F.xxhash64("file_name"), F.lit(2))
    return [lines.where(half == 0), lines.where(half == 1)]


def run_order_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The order table after the late feed has been applied to it in two loads."""
    path = new_work_dir(spark, "order_table")
    for lines in _in_two_loads(tables.late_order_text(spark, root)):
        load_orders(lines, path)
    return current_orders(spark, path)


def run_order_history(spark: SparkSession, root: str) -> DataFrame:
    """The order history after the late feed has been applied to it in two loads."""
    path = new_work_dir(spark, "order_history")
    for lines in _in_two_loads(tables.late_order_text(spark, root)):
        load_order_history(lines, path)
    return order_history(spark, path)


def run_order_feed_comparison(spark: SparkSession, root: str) -> DataFrame:
    return feed_differences(tables.order_text(spark, root), tables.late_order_text(spark, root))

