"""Reading the retail tables stored as Parquet, one folder or file per table.

Reads are lazy; Catalyst prunes the columns a report does not use and pushes
its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines (``OrderLine, OrderId, ProductId, ShipDate, ...``)."""
    return read_table(spark, root, "order_line")


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders, one row per order with possible repeats."""
    return read_table(spark, root, "order_header")


def order_line_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw order-line files as ``(file_name, line_no, value)`` records."""
    return read_table(spark, root, "orderline_text")


def order_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw order files as ``(file_name, line_no, value)`` records."""
    return read_table(spark, root, "order_text")


def late_order_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw order files of a feed that lags behind the line files and sends some orders again."""
    return read_table(spark, root, "late_order_text")


def note_lines(spark: SparkSession, root: str) -> DataFrame:
    """Free-text note files as ``(file_name, line_no, value)`` records."""
    return read_table(spark, root, "text_lines")


def invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, unique by ``id``."""
    return read_table(spark, root, "invoice")


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines, each carrying a copy of its invoice."""
    return read_table(spark, root, "invoice_line")
