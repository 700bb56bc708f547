"""Typed warehouse tables loaded from raw tab-delimited order files.

Tables live in a database of their own (``retail`` by default) at a location
the caller chooses, so they never collide with session views of the same
names.  The session needs no Hive support: tables are Parquet data-source
tables in the session catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.session import run_together
from tillroll.sources.delimited import parse_lines

DEFAULT_DATABASE = "retail"

# Warehouse tables and the schema each is declared with.
WAREHOUSE_TABLES = {"order_lines": schemas.ORDER_LINE, "orders": schemas.ORDER_HEADER}


def create_table(spark: SparkSession, database: str, name: str, schema: T.StructType) -> str:
    """Create ``database.name`` with ``schema`` unless it exists; return its qualified name."""
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({schemas.ddl(schema)}) USING parquet")
    return qualified


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def load_overwrite(df: DataFrame, qualified_table: str, location: str) -> None:
    """Replace the whole contents of ``qualified_table`` with ``df`` (columns by position).

    The rows go to a folder of their own under ``location``.  Only when all are written,
    the catalog is pointed at it, so a load that fails leaves the table as it was.
    Folders of earlier loads stay until someone removes them.
    """
    spark = df.sparkSession
    fields = spark.table(qualified_table).schema.fields
    rows = df.toDF(*(f.name for f in fields)).select(*(F.col(f"`{f.name}`").cast(f.dataType) for f in fields))
    name = qualified_table.replace("`", "").rpartition(".")[2]
    folder = f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    spark.sql(f"ALTER TABLE {qualified_table} SET LOCATION '{folder}'")


def load_order_tables(spark: SparkSession, order_line_text: DataFrame, order_text: DataFrame,
                      location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Create the order tables if absent, overwrite them from raw files, report row counts.

    Returns ``table_name, row_count`` for ``order_lines`` and ``orders``, as
    read from the loaded tables.  The two loads are independent and run as
    concurrent jobs.  Loading twice leaves the same tables.
    """
    ensure_database(spark, database, location)
    sources = {"order_lines": order_line_text, "orders": order_text}
    qualified = {name: create_table(spark, database, name, schema) for name, schema in WAREHOUSE_TABLES.items()}

    def loader(name: str):
        return lambda: load_overwrite(parse_lines(sources[name], WAREHOUSE_TABLES[name], keep_position=False),
                                      qualified[name], location)

    run_together(spark, [loader(name) for name in WAREHOUSE_TABLES])
    counts = [
        spark.table(qualified[name]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in WAREHOUSE_TABLES
    ]
    return counts[0].unionByName(counts[1])
