"""City revenue while order lines and orders both arrive as streams of daily files.

Some orders come months after their lines.  A line therefore waits in the state of
the join until no order can match it any more: a line and an order match when their
``OrderId`` is equal and their files lie at most ``MAX_DAYS_APART`` days apart.  The
day of a file is the date in its name.  Watermarks on both streams let go of rows
that are past that bound.  The slower stream sets the pace, so either one may run
ahead of the other.

Matches are totalled per city in one small table for each micro-batch, in a folder
named after the batch, and the result is the sum over the batches (see
:mod:`tillroll.streaming.incremental`).  A batch that is replayed after a crash
replaces its own folder, so every file counts once.

The state holds one row for each waiting line and order.  For large feeds, give the
session the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``),
which keeps it on disk.  The number of shuffle partitions is fixed by the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.operators.order_totals import AMOUNT
from tillroll.sinks.files import overwrite
from tillroll.sources.delimited import file_day, parse_lines
from tillroll.streaming.incremental import MAX_FILE_AGE

MAX_DAYS_APART = 123
# A stream's files arrive in order of day; several may share one, in different batches.
DISORDER = "1 day"


def arriving_records(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """``file_name`` and the parsed fields of every record in the files that arrive in ``landing_dir``."""
    reader = spark.readStream.schema(schemas.RAW_LINES).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return parse_lines(reader.parquet(landing_dir), schema).where("OrderId is not null")


def matched_lines(lines: DataFrame, orders: DataFrame, days_apart: int = MAX_DAYS_APART) -> DataFrame:
    """``City, TotalPrice`` of every pair of a line and an order row that match.

    Both inputs are parsed records with their ``file_name``, as streams or as tables.
    """
    lines = lines.select("OrderId", "TotalPrice", file_day(F.col("file_name")).alias("line_day"))
    orders = orders.select(F.col("OrderId").alias("order_id"), "City", file_day(F.col("file_name")).alias("order_day"))
    if lines.isStreaming:
        lines, orders = lines.withWatermark("line_day", DISORDER), orders.withWatermark("order_day", DISORDER)
    bound = F.expr(f"interval {days_apart} days")
    near = (F.col("order_day") >= F.col("line_day") - bound) & (F.col("order_day") <= F.col("line_day") + bound)
    return lines.join(orders, (F.col("OrderId") == F.col("order_id")) & near).select("City", "TotalPrice")


def start_matching(spark: SparkSession, line_dir: str, order_dir: str, output_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream, or resume it from ``checkpoint_dir``.

    With ``available_now`` the query takes every file present at start and then stops;
    otherwise it keeps polling.  ``files_per_batch`` bounds what each stream adds to a
    batch, oldest files first.  Read the totals with
    :func:`tillroll.streaming.incremental.read_city_revenue`.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("City").agg(F.sum(F.col("TotalPrice").cast(AMOUNT)).cast("decimal(38,10)").alias("TotalPrice"))
        overwrite(totals.coalesce(1).write).parquet(f"{output_dir}/batch={batch_id}")

    matches = matched_lines(
        arriving_records(spark, line_dir, schemas.ORDER_LINE, files_per_batch),
        arriving_records(spark, order_dir, schemas.ORDER_HEADER, files_per_batch),
    )
    writer = matches.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
