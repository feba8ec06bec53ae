"""Exact decimal aggregates and ratios for reports. Results are rounded once, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baytally.functions.money import zero_if_null, round_to_pence

# Fits any count or monetary total, and dividing two values of this type keeps 18 decimal places.
_OPERAND_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return round_to_pence(F.sum(amount))


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return zero_if_null(F.sum(amount))


def sum_counts(counts: Column | str) -> Column:
    """Sum the counts, returning zero if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two counts or amounts, returning null if the denominator is zero."""
    return F.try_divide(
        numerator.cast(_OPERAND_TYPE), denominator.cast(_OPERAND_TYPE)
    ).cast(f"decimal(18,{scale})")


def percent(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return ratio(numerator * 100, denominator, scale)


def mean(value: Column | str, scale: int) -> Column:
    """Average the non-null values. Casting Spark's ``avg`` to ``scale`` decimal places would round twice."""
    return ratio(F.sum(value), F.count(value), scale)
