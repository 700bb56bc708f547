"""Plain text and small local collections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, column ``value``."""
    return spark.read.text(path)


def from_values(spark: SparkSession, values: Iterable, data_type: T.DataType | None = None) -> DataFrame:
    """Distribute a local list of values as a one-column table named ``value``.

    Meant for small literal inputs such as lookup lists; large data belongs
    in files that executors read directly.
    """
    rows = [(v,) for v in values]
    if data_type is None:
        first = next((v for v in (r[0] for r in rows) if v is not None), "")
        data_type = T.LongType() if isinstance(first, int) else T.StringType()
    schema = T.StructType([T.StructField("value", data_type)])
    return spark.createDataFrame(rows, schema)


def to_value_column(df: DataFrame) -> DataFrame:
    """Rename the only column of ``df`` to ``value``."""
    if len(df.columns) != 1:
        raise ValueError("expected a one-column table")
    return df.toDF("value")
