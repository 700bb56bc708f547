"""Rounding rules used by the reports.

Two rules appear in the order data:

- Money totals round half away from zero on the value's shortest decimal
  form, so 1.005 gives 1.01 and -2.5 gives -3.  Spark's ``round`` does exactly
  this for doubles (it rounds the shortest decimal string of the double).
- Invoice taxes round to a whole number with ties toward positive infinity,
  judged on the double itself (2.5 gives 3, -2.5 gives -2).  ``floor(x + 0.5)``
  would be wrong for 0.49999999999999994, whose sum with 0.5 rounds up to 1.0
  in double arithmetic, so the fraction is compared instead; ``x - floor(x)``
  is exact for doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(col: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, as a double; null stays null."""
    return F.round(col, scale).cast("double")


def round_half_up(col: Column) -> Column:
    """Round to a whole number (as double) with ties toward positive infinity."""
    floor = F.floor(col).cast("double")
    return F.when((col - floor) >= F.lit(0.5), floor + F.lit(1.0)).otherwise(floor)
