"""Line pricing: promo tiers, promo amount, tax and the whole-unit bill.

All amounts are derived from ``t``, the line's unrounded ``TotalPrice``.

Promo tiers (the defaults below): 0 below 20; 5% strictly between 200 and
600; 7% otherwise.  The tiers are not monotonic: 20 to 200 inclusive and 600
and above share 7%, and a null price falls in the 7% tier (its amount and
bill stay null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_money

# Pricing parameters: tax rate on the undiscounted price; the price under
# which no promo applies; the open price range that gets the middle rate;
# and the three promo rates (none, middle, default).
TAX_RATE = 0.175
NO_PROMO_BELOW = 20.0
MIDDLE_RANGE = (200.0, 600.0)
NO_PROMO_RATE = 0.0
MIDDLE_RATE = 0.05
DEFAULT_RATE = 0.07


def promo_rate(
    t: Column,
    no_promo_below: float = NO_PROMO_BELOW,
    middle_range: tuple[float, float] = MIDDLE_RANGE,
    no_promo_rate: float = NO_PROMO_RATE,
    middle_rate: float = MIDDLE_RATE,
    default_rate: float = DEFAULT_RATE,
) -> Column:
    """Promo rate for price ``t``; both ends of ``middle_range`` are exclusive."""
    lo, hi = middle_range
    return (
        F.when(t < F.lit(no_promo_below), F.lit(no_promo_rate))
        .when((t > F.lit(lo)) & (t < F.lit(hi)), F.lit(middle_rate))
        .otherwise(F.lit(default_rate))
    )


def promo_amount(t: Column, rate: Column | None = None) -> Column:
    """Discount granted on ``t``: rate times price, unrounded."""
    return (promo_rate(t) if rate is None else rate) * t


def line_tax(t: Column, tax_rate: float = TAX_RATE) -> Column:
    """Tax on the price before the discount."""
    return t * F.lit(tax_rate)


def total_bill(t: Column, rate: Column | None = None, tax_rate: float = TAX_RATE) -> Column:
    """Price less discount plus tax, evaluated in that order, rounded to a whole unit."""
    return round_money(t - promo_amount(t, rate) + line_tax(t, tax_rate), 0)


def priced_line_columns(tax_rate: float = TAX_RATE) -> list[Column]:
    """The nine columns of a priced order line, in report order.

    ``Unit_price`` is the unit price (shown as "Unit price" in printed
    reports); ``TotalPrice`` is rounded to cents; ``OrderLine`` becomes text;
    ``ShipDayOfMonth`` is the day of the month of the ship date.
    """
    t = F.col("TotalPrice")
    rate = promo_rate(t)
    return [
        F.col("OrderId"),
        F.col("UnitPrice").alias("Unit_price"),
        F.col("NumUnits"),
        round_money(t, 2).alias("TotalPrice"),
        F.col("OrderLine").cast("string").alias("OrderLine"),
        F.dayofmonth(F.col("ShipDate")).alias("ShipDayOfMonth"),
        rate.alias("Promo"),
        promo_amount(t, rate).alias("PromoAmount"),
        total_bill(t, rate, tax_rate).alias("TotalBill"),
    ]


def open_range(col: Column, lo: float, hi: float) -> Column:
    """``lo < col < hi``; unlike ``between`` both ends are excluded."""
    return (col > F.lit(lo)) & (col < F.lit(hi))
