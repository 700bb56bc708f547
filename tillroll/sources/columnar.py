"""Columnar datasets read by path or file-name pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_orc(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ORC files matching ``pattern`` (a folder or a glob such as ``dir/*.orc``)."""
    return spark.read.orc(pattern)


def read_parquet(spark: SparkSession, pattern: str) -> DataFrame:
    """Read Parquet files matching ``pattern``."""
    return spark.read.parquet(pattern)
