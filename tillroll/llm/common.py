"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that the whole cluster shares, and read it back.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``docs.mapInPandas(function, schema)`` with an exact ``doc_id``.

    Ids travel as text, since pandas turns whole numbers with nulls among them into
    floating-point numbers.
    """
    rows = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    mapped = rows.mapInPandas(function, schema.replace("doc_id long", "doc_id string", 1))
    return mapped.withColumn("doc_id", F.col("doc_id").cast("long"))


def utf8_crc32(text: str) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes of a text column; null counts as empty."""
    return F.crc32(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"))


def parts_for(rows: int, rows_per_part: int = 5000) -> int:
    """How many parts keep about ``rows_per_part`` rows in each."""
    return max(1, -(-rows // rows_per_part))


class Recent(dict):
    """Results of a function for the texts met lately, up to ``size`` of them."""

    def __init__(self, function: Callable[[str], bytes], size: int):
        super().__init__()
        self._function, self._half, self._older = function, size // 2, {}

    def __missing__(self, text: str) -> bytes:
        found = self._older.get(text)
        if found is None:
            found = self._function(text)
        if len(self) >= self._half:
            # What was not asked for since the last time goes.
            self._older = dict(self)
            self.clear()
        self[text] = found
        return found


def stretches(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items of up to ``most`` together; a larger item is alone."""
    first, held, stop = 0, 0, 0
    for stop, size in enumerate(sizes):
        if stop > first and held + size > most:
            yield first, stop
            first, held = stop, 0
        held += size
        stop += 1
    if stop > first:
        yield first, stop
