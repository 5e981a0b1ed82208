"""Monetary sums that do not depend on row order.

Amounts are stored as doubles, in which ``0.1 + 0.2 - 0.3`` is not zero. Integer values add
exactly, so amounts are summed in ten-thousandths, the smallest unit of any currency. Up to about
900 billion, the result matches decimal arithmetic at the speed of doubles. Larger sums and
higher-precision amounts fall back to ordinary floating point, with no risk of decimal overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, when

_UNITS_PER_WHOLE = 10_000
_UNITS_PER_CENT = 100


def to_units(amount: Column) -> Column:
    """Scale an amount to ten-thousandths; integer-valued if it has at most four decimal places."""
    scaled = amount * _UNITS_PER_WHOLE
    rounded = rint(scaled)
    return when(rounded / _UNITS_PER_WHOLE == amount, rounded).otherwise(scaled)


def units_to_cents(units: Column) -> Column:
    """Convert ten-thousandths to a two-decimal amount, rounding half away from zero."""
    return F.round(units / _UNITS_PER_CENT) / 100


def sum_money(amount: Column) -> Column:
    """Sum the amounts, returning null if all are null."""
    return F.sum(to_units(amount)) / _UNITS_PER_WHOLE


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to two decimal places; null if the denominator is zero.

    Integer arithmetic ensures that exact ties such as 41/40 round correctly.
    """
    return when(
        denominator > 0,
        call_function("div", numerator * 200 + denominator, denominator * 2) / 100,
    )
