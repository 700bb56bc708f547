"""Invoice billing: line revenue and taxes, nested billing records, client totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.billing import billing_product, invoice_revenue, invoice_taxes
from tillroll.sources import tables

# DuckDB statements over tables invoice and invoice_line.  Taxes round with
# ties toward +infinity: floor, plus one when the fraction is at least 0.5.
INVOICE_BILLING_SQL = """
WITH r AS (
  SELECT billingSchema.id AS invoice_id, productId,
         CAST(quantity AS DOUBLE) * unitPrice AS revenue
  FROM invoice_line
)
SELECT invoice_id, productId, revenue,
       CASE WHEN 17.5 * revenue - FLOOR(17.5 * revenue) >= 0.5 THEN FLOOR(17.5 * revenue) + 1
            ELSE FLOOR(17.5 * revenue) END AS taxes
FROM r
"""

INVOICE_CLIENT_TAXES_SQL = f"""
SELECT i.clientName, COUNT(*) AS line_count, SUM(b.revenue) AS revenue, SUM(b.taxes) AS taxes
FROM ({INVOICE_BILLING_SQL}) b JOIN invoice i ON b.invoice_id = i.id
GROUP BY i.clientName
"""


def invoice_billing(invoice_lines: DataFrame) -> DataFrame:
    """``invoice_id, productId, revenue, taxes`` for every invoice line."""
    revenue = invoice_revenue(F.col("quantity"), F.col("unitPrice"))
    return invoice_lines.select(
        F.col("billingSchema.id").alias("invoice_id"),
        "productId",
        revenue.alias("revenue"),
        invoice_taxes(revenue).alias("taxes"),
    )


def invoice_order_records(invoice_lines: DataFrame) -> DataFrame:
    """``invoice, product_billingSchema, product``: each line as a billing order.

    The invoice appears twice: as the order's invoice and as the copy the
    line carries.  Values are passed through unchanged.
    """
    product = billing_product(F.col("billingSchema"), F.col("productId"), F.col("quantity"), F.col("unitPrice"))
    orders = invoice_lines.select(F.col("billingSchema").alias("invoice"), product.alias("product"))
    return orders.select(
        "invoice",
        F.col("product.billingSchema").alias("product_billingSchema"),
        F.struct("product.productId", "product.quantity", "product.unitPrice").alias("product"),
    )


def invoice_client_taxes(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """``clientName, line_count, revenue, taxes`` per client of the invoice table.

    Lines are totalled per invoice id first (one row per invoice), then
    joined to the invoices, then totalled per client; a client holding a
    large share of invoices only costs one partial row per task.
    """
    billed = invoice_billing(invoice_lines).where(F.col("invoice_id").isNotNull())
    per_invoice = billed.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("taxes").alias("taxes"),
    )
    joined = per_invoice.join(invoices.select("id", "clientName"), per_invoice["invoice_id"] == F.col("id"))
    return joined.groupBy("clientName").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("taxes").alias("taxes"),
    )


def run_invoice_billing(spark: SparkSession, root: str) -> DataFrame:
    return invoice_billing(tables.invoice_lines(spark, root))


def run_invoice_order_records(spark: SparkSession, root: str) -> DataFrame:
    return invoice_order_records(tables.invoice_lines(spark, root))


def run_invoice_client_taxes(spark: SparkSession, root: str) -> DataFrame:
    return invoice_client_taxes(tables.invoice_lines(spark, root), tables.invoices(spark, root))
