"""Tab-delimited order files: typed parsing and validation.

Raw files arrive as line records ``(file_name, line_no, value)``.  Line 1 of
each file is a header, and blank or whitespace-only lines carry nothing; every
other line is a record whose tab-separated fields bind to the declared schema
by position (the header's own names are ignored).

Field rules, applied with native expressions only:

- integers: an optional sign and ASCII digits, within the type's range;
- doubles: decimals such as ``-12.5`` (no thousands separators or currency);
- dates: ``yyyy-MM-dd``, alone or followed by a space and a time, naming a
  real day;
- strings: as written, less enclosing double quotes.

Parsing turns a missing, empty or bad field into null and leaves the other
fields alone.  Validation applies the same rules strictly: a record is valid
only with exactly as many fields as the schema and every field present and
well formed; otherwise its reason is ``field_count`` or ``bad_<column>`` for
the first failing column in file order.

Both are narrow per-row projections, so they run in the scan's tasks with no
shuffle and scale with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-field patterns; \z (not $) so a trailing line break never passes.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"
BLANK_PATTERN = r"(?U)^\s*\z"
HEADER_LINE_NO = 1


def is_record_line(line_no: Column, value: Column) -> Column:
    """True for lines that hold a record: not the header, not blank."""
    return (line_no != F.lit(HEADER_LINE_NO)) & ~value.rlike(BLANK_PATTERN)


def file_day(file_name: Column) -> Column:
    """The date in the name of a daily file such as ``orders_20200517_004.txt``; null when there is none."""
    digits = F.regexp_extract(file_name, r"(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd"))


def unquote(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    return F.when(quoted, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)


def parse_field(text: Column, data_type: T.DataType) -> Column:
    """Parse one raw field as ``data_type``; null when missing, empty or bad."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast(data_type))
    if isinstance(data_type, T.StringType):
        value = unquote(text)
        return F.when(value != F.lit(""), value)
    raise TypeError(f"unsupported field type {data_type.simpleString()}")


def _fields(value: Column) -> Column:
    return F.split(value, "\t", -1)


def parsed_columns(value: Column, schema: T.StructType) -> list[Column]:
    """One typed column per schema field, bound by position."""
    fields = _fields(value)
    return [
        parse_field(F.get(fields, F.lit(i)), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]


def parse_lines(lines: DataFrame, schema: T.StructType, keep_position: bool = True) -> DataFrame:
    """Typed rows for every record line of ``lines``.

    ``lines`` has ``file_name, line_no, value``.  Repeated headers mid-file
    give a row of nulls; a record repeated on two lines gives two rows.  With
    ``keep_position`` the output starts with ``file_name, line_no``.
    """
    records = lines.where(is_record_line(F.col("line_no"), F.col("value")))
    position = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return records.select(*position, *parsed_columns(F.col("value"), schema))


def rejection_reason(value: Column, schema: T.StructType) -> Column:
    """Null for a valid record, else ``field_count`` or ``bad_<first failing column>``."""
    fields = _fields(value)
    first_bad = F.coalesce(
        *[
            F.when(parse_field(F.get(fields, F.lit(i)), f.dataType).isNull(), F.lit(f"bad_{f.name}"))
            for i, f in enumerate(schema.fields)
        ]
    )
    return F.when(F.size(fields) != F.lit(len(schema.fields)), F.lit("field_count")).otherwise(first_bad)


def check_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Every record line with its typed fields, ``reason`` (null when valid) and raw ``value``."""
    records = lines.where(is_record_line(F.col("line_no"), F.col("value")))
    return records.select(
        "file_name",
        "line_no",
        *parsed_columns(F.col("value"), schema),
        rejection_reason(F.col("value"), schema).alias("reason"),
        "value",
    )


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE",
             date_format: str | None = None) -> DataFrame:
    """Read tab-delimited files with one header line each and a fixed schema.

    Columns bind by position and the header names are ignored.  In the
    default permissive mode a bad cell becomes null.  Without ``date_format``
    Spark's default date parsing applies, which also accepts a date followed
    by a time (``2019-01-04 00:00:00``).  This uses Spark's CSV reader; for
    the stricter field rules above, read the files as line records and use
    :func:`parse_lines`.
    """
    reader = spark.read.schema(schema).option("sep", "\t").option("header", "true").option("mode", mode)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)
