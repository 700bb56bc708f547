"""Declared schemas of the retail tables.

The raw order files declare every field non-nullable, which no Spark file
reader enforces; the typed schemas here are therefore nullable.  Ids are
64-bit because real id ranges outgrow 32 bits.
"""

from pyspark.sql import types as T

# Order lines, in the column order of the raw order-line files.
ORDER_LINE = T.StructType(
    [
        T.StructField("OrderLine", T.IntegerType()),
        T.StructField("OrderId", T.LongType()),
        T.StructField("ProductId", T.LongType()),
        T.StructField("ShipDate", T.DateType()),
        T.StructField("BillDate", T.DateType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("NumUnits", T.IntegerType()),
        T.StructField("TotalPrice", T.DoubleType()),
    ]
)

# Order headers, in the column order of the raw order files.
ORDER_HEADER = T.StructType(
    [
        T.StructField("OrderId", T.LongType()),
        T.StructField("CustomerId", T.LongType()),
        T.StructField("CampaignId", T.IntegerType()),
        T.StructField("OrderDate", T.DateType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("ZipCode", T.StringType()),
        T.StructField("PaymentType", T.StringType()),
        T.StructField("TotalPrice", T.DoubleType()),
        T.StructField("NumOrderLines", T.IntegerType()),
        T.StructField("NumUnits", T.IntegerType()),
    ]
)

# An invoice; its date stays text (mostly dd/MM/yyyy) and is never parsed.
INVOICE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("clientName", T.StringType()),
        T.StructField("taxes", T.DoubleType()),
    ]
)

# An invoice line carrying a copy of its invoice.
INVOICE_LINE = T.StructType(
    [
        T.StructField("billingSchema", INVOICE),
        T.StructField("productId", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unitPrice", T.DoubleType()),
    ]
)

# Raw files as line records: the file, the 1-based line number and the text.
RAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as SQL DDL, e.g. for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
