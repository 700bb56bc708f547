"""Array, map and struct expressions over order columns.

Lookups never fail a job: a missing key, an index out of range or a start
past the end give null or an empty string instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of an order's address map, in map order.
ADDRESS_KEYS = ("City", "State", "ZipCode")


def address_map() -> Column:
    """``{'City': City, 'State': State, 'ZipCode': ZipCode}``, values as stored."""
    parts: list[Column] = []
    for key in ADDRESS_KEYS:
        parts += [F.lit(key), F.col(key)]
    return F.create_map(*parts)


def lookup(mapping: Column, key: str) -> Column:
    """Value under ``key`` (exact match), null when absent."""
    return F.try_element_at(mapping, F.lit(key))


def place_lists() -> Column:
    """``{'place': [City, State], 'postal': [ZipCode]}``: a map of string lists."""
    return F.create_map(
        F.lit("place"), F.array(F.col("City"), F.col("State")),
        F.lit("postal"), F.array(F.col("ZipCode")),
    )


def flatten_values(mapping: Column) -> Column:
    """All list elements of a map of lists, in key then list order."""
    return F.flatten(F.map_values(mapping))


def suffix_from(text: Column, start: int) -> Column:
    """``text`` without its first ``start`` code points; '' when it is shorter."""
    if start < 0:
        raise ValueError("start must not be negative")
    return F.substr(text, F.lit(start + 1))


def format_label(value: Column, template: str = "%s mapped") -> Column:
    """Interpolate ``value`` into a printf template; null prints as 'null'."""
    return F.format_string(template, value)


def inclusive_range(lo: Column, hi: Column, element_type: str = "int") -> Column:
    """Integers ``lo..hi`` inclusive; empty (never descending) when ``hi < lo`` or either is null.

    ``element_type`` names the type of ``lo`` and ``hi`` (``int`` or ``bigint``).
    """
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast(f"array<{element_type}>"))
