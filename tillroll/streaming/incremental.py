"""City revenue kept current while daily order-line files arrive.

Daily order-line drops land in a folder as files of line records
``(file_name, line_no, value)``; orders are a static table parsed from the
raw order files once, beforehand.  A Structured Streaming query reads new
files as they appear, parses them with the same rules as the batch jobs,
totals them per order, joins the orders and adds one small table of city
totals per micro-batch, in a folder named after the batch.

Restart safety comes from the checkpoint folder: the file source records
which files each micro-batch took, and a restarted query resumes after the
last committed batch.  A batch replayed after a crash replaces its own folder,
so no file is lost or counted twice.  The result is the sum over the batches;
amounts are decimals, so it does not depend on how files fell into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tillroll import schemas
from tillroll.functions.rounding import round_money
from tillroll.operators.order_totals import times_rows, totals_per_order
from tillroll.sinks.files import overwrite
from tillroll.sources.delimited import parse_lines

RESULT_SCHEMA = "City string, TotalPrice double"
BATCH_SCHEMA = "City string, TotalPrice decimal(38,10), batch long"
# Longer than any file can lag behind the newest one.  By default Spark ignores files over seven days
# older.  The stream therefore remembers the name of every file it has read.
MAX_FILE_AGE = "36500d"
ORDER_ROWS = "order_rows"
DEFAULT_FILES_PER_BATCH = 100


def prepare_orders(spark: SparkSession, order_text: DataFrame, path: str, table: str,
                   buckets: int | None = None) -> DataFrame:
    """Parse raw order files once into ``OrderId, City, order_rows``, bucketed by ``OrderId``.

    Every micro-batch joins its new lines to this table.  Order rows are
    collapsed to one row per ``(OrderId, City)`` with their number of copies,
    so copied order rows never pile up in one join task; line totals are
    weighted by that count.  Bucketing by the join key into as many buckets
    as the session's shuffle partitions means a micro-batch shuffles only its
    own lines; the orders, which grow with the whole history, are read in
    place and never reshuffled.  ``table`` names the catalog table (stored at
    ``path``).
    """
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = parse_lines(order_text, schemas.ORDER_HEADER, keep_position=False)
    orders = (
        parsed.where(F.col("OrderId").isNotNull())
        .groupBy("OrderId", "City")
        .agg(F.count(F.lit(1)).alias(ORDER_ROWS))
    )
    # Hash-partitioning on OrderId into the bucket count puts each bucket in
    # one task, so every bucket is written as a single file.
    by_bucket = orders.repartition(count, "OrderId")
    overwrite(by_bucket.write).bucketBy(count, "OrderId").option("path", path).saveAsTable(table)
    return spark.table(table)


def arriving_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Parsed order lines of the files that arrive in ``landing_dir``, as a stream."""
    raw = (
        spark.readStream.schema(schemas.RAW_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_dir)
    )
    return parse_lines(raw, schemas.ORDER_LINE, keep_position=False)


def city_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``City, TotalPrice`` (exact decimals) of ``lines``, totalled per order before they meet the orders."""
    per_order = totals_per_order(lines, {"TotalPrice": F.col("TotalPrice")})
    joined = per_order.join(orders.select("OrderId", "City", ORDER_ROWS), on="OrderId", how="inner")
    return joined.groupBy("City").agg(F.sum(times_rows("TotalPrice", ORDER_ROWS)).cast("decimal(38,10)").alias("TotalPrice"))


def start_city_revenue(spark: SparkSession, landing_dir: str, orders: DataFrame, output_dir: str,
                       checkpoint_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the city revenue stream.

    With ``available_now`` the query takes every file present at start, in
    batches of ``files_per_batch``, and then stops; otherwise it polls for new
    files every ``processing_time``.

    Give the orders table (see :func:`prepare_orders`) as many buckets as the
    session has shuffle partitions.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        # One file per batch appears whole or not at all.
        overwrite(city_totals(batch, orders).coalesce(1).write).parquet(f"{output_dir}/batch={batch_id}")

    lines = arriving_lines(spark, landing_dir, files_per_batch)
    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_city_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """``City, TotalPrice`` over all batches so far; empty before the first batch."""
    try:
        batches = spark.read.schema(BATCH_SCHEMA).parquet(output_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RESULT_SCHEMA)
    return batches.groupBy("City").agg(round_money(F.sum("TotalPrice")).alias("TotalPrice"))
