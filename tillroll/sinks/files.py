"""File outputs: partitioned CSV, ORC and Parquet, always replacing the target.

A writer puts its whole output into a hidden folder beside the target and takes the
target's place only when it is complete.  Work that fails or is stopped leaves the
earlier output as it was.  The output that was replaced stays beside the target as
``.<name>-replaced-<time>``, for readers that still use it, until someone removes it.
:func:`readable` finds it if a stop came between the two renames.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

# Up to this many rows for one file are shuffled to its writer; more are staged in compact form.
SHUFFLED_ROWS = 5_000_000

COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    "partitionOverwriteMode": "static",
}


CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
# With this setting a union of single partitions is one partition again.
JOINED_UNION = "spark.sql.unionOutputPartitioning"


@contextmanager
def concurrent_writers(spark: SparkSession, writers: int) -> Iterator[None]:
    """Let each write task keep up to ``writers`` partition files open at once.

    A partitioned write otherwise sorts every task's rows by the partition
    columns first, so that it writes one file at a time.  When a task only
    ever sees a few partition values, keeping their files open avoids that
    sort.  The session's setting is restored afterwards.
    """
    previous = spark.conf.get(CONCURRENT_WRITERS, "0")
    if int(previous) >= writers:
        yield
        return
    spark.conf.set(CONCURRENT_WRITERS, str(writers))
    try:
        yield
    finally:
        spark.conf.set(CONCURRENT_WRITERS, previous)


def overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to replace its whole target when its job succeeds."""
    return writer.mode("overwrite").options(**COMMIT_OPTIONS)


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system that holds ``path``, and the path for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _beside(path: str, what: str) -> str:
    """A hidden name beside ``path``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}-{what}"


def readable(spark: SparkSession, path: str) -> str:
    """The folder that holds the last complete output written to ``path``."""
    system, target = file_system(spark, path)
    if system.exists(target):
        if system.exists(file_system(spark, f"{path.rstrip('/')}/_SUCCESS")[1]):
            return path
    else:
        # The last writer was stopped after it had set the earlier output aside.
        earlier = system.globStatus(file_system(spark, _beside(path, "replaced-*"))[1])
        if earlier:
            return max(str(status.getPath().toString()) for status in earlier)
    raise FileNotFoundError(f"{path} holds no complete output")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder to write to, which takes the place of ``path`` if all goes well and else is removed."""
    staged = _beside(path, f"new-{uuid.uuid4().hex}")
    system, new = file_system(spark, staged)
    target = file_system(spark, path)[1]
    try:
        yield staged
        if system.exists(target):
            # Nanoseconds with all digits, so that names sort by time.
            earlier = file_system(spark, _beside(path, f"replaced-{time.time_ns():020d}"))[1]
            if not system.rename(target, earlier):
                raise OSError(f"cannot move {path} aside")
        if not system.rename(new, target):
            raise OSError(f"cannot move the new output to {path}")
    except BaseException:
        system.delete(new, True)
        raise


def write_partitioned_csv(df: DataFrame, path: str, partition_by: Sequence[str],
                          sep: str = ";", header: bool = True, writers: int | None = None) -> None:
    """Write ``df`` as delimited text with a header, one folder per partition value.

    The partition columns move into folder names, so the files hold only the
    other columns.  Null and empty values both land in the default partition
    folder and read back as null.

    With ``writers``, rows are first spread over that many tasks by a hash of
    the partition columns: every value then lives in exactly one task (one
    file per folder) and the folders are created by ``writers`` tasks in
    parallel.  Without it a small aggregated input may be coalesced into a
    single task that creates every folder in turn, which is slow when there
    are many values and each file creation costs a round trip to storage.
    The hash is taken explicitly (``xxhash64``) because a plain repartition
    on the columns matches an upstream aggregation's partitioning, which
    Spark then treats as redundant and lets adaptive execution coalesce.
    """
    out = df.repartition(writers, F.xxhash64(*partition_by)) if writers else df
    with replacing(df.sparkSession, path) as folder:
        out.write.partitionBy(*partition_by).option("sep", sep).option("header", header).csv(folder)


@contextmanager
def in_files(df: DataFrame, num_files: int | None, together: Sequence[str] = ()) -> Iterator[DataFrame]:
    """The rows of ``df``, dealt evenly so that any write of them makes ``num_files`` files.

    Each file is written by one task, which has to read all of its rows.  Shuffled rows
    take about three times the space of compressed columns, so many rows are first staged
    as columns by all tasks.  Sorting them by the columns ``together`` makes them smaller.
    The staged rows are removed at the end.
    """
    if not num_files:
        yield df
        return
    if df.count() <= num_files * SHUFFLED_ROWS:
        yield df.repartition(num_files)
        return
    spark = df.sparkSession
    staged = new_work_dir(spark, "rows-by-file")
    system, folder = file_system(spark, staged)
    joined = spark.conf.get(JOINED_UNION, "true")
    try:
        dealt = df.withColumn("output_file", F.pmod(F.monotonically_increasing_id(), F.lit(num_files)))
        dealt.sortWithinPartitions("output_file", *together).write.partitionBy("output_file").option("compression", "zstd").parquet(staged)
        spark.conf.set(JOINED_UNION, "false")
        parts = [spark.read.schema(df.schema).parquet(f"{staged}/output_file={i}").coalesce(1) for i in range(num_files)]
        yield reduce(DataFrame.union, parts)
    finally:
        spark.conf.set(JOINED_UNION, joined)
        system.delete(folder, True)


def write_orc(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``df`` as ORC; with ``num_files`` the rows are rebalanced into that many files."""
    with replacing(df.sparkSession, path) as folder, in_files(df, num_files) as out:
        out.write.orc(folder)


def write_parquet(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``df`` as Parquet; with ``num_files`` the rows are rebalanced into that many files."""
    with replacing(df.sparkSession, path) as folder, in_files(df, num_files) as out:
        out.write.parquet(folder)
