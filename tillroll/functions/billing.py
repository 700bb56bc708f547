"""Invoice billing formulas and the nested billing order record.

Revenue is quantity times unit price, unrounded.  Taxes multiply a rate by an
amount and round to a whole number with ties toward positive infinity; the
rate is a plain multiplier, so a rate of 17.5 on an amount of 10 gives 175.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_half_up

# Multiplier applied to an invoice line's revenue to get its taxes.
INVOICE_TAX_RATE = 17.5


def invoice_revenue(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price in double arithmetic; null when either is null."""
    return quantity.cast("double") * unit_price


def invoice_taxes(amount: Column, rate: float = INVOICE_TAX_RATE) -> Column:
    """``rate * amount`` rounded to a whole number, ties toward +infinity."""
    return round_half_up(F.lit(rate) * amount)


def billing_product(line_invoice: Column, product_id: Column, quantity: Column, unit_price: Column) -> Column:
    """An invoice line as a record that carries its invoice again."""
    return F.struct(
        line_invoice.alias("billingSchema"),
        product_id.alias("productId"),
        quantity.alias("quantity"),
        unit_price.alias("unitPrice"),
    )
