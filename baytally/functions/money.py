"""Penny-exact money arithmetic.

All amounts are decimals and every result is rounded once, half away from zero, so totals do
not depend on the order in which Spark aggregates rows.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(6,4)"
PENNY = Decimal("0.01")
STANDARD_VAT_RATE = Decimal("0.20")

# Wide enough for any single payment, but narrow enough that Spark keeps the scale when multiplying then dividing.
_SINGLE_PAYMENT_TYPE = "decimal(13,2)"


def round_to_pence(amount: Column) -> Column:
    """Round a decimal amount to pence."""
    return amount.cast(MONEY_TYPE)


def zero_if_null(amount: Column) -> Column:
    """Round an amount to pence, replacing null with zero."""
    return round_to_pence(F.coalesce(amount, F.lit(0)))


def add_vat(net: Column, vat_rate: Decimal) -> Column:
    """Convert a net amount to gross."""
    return round_to_pence(net * F.lit(1 + vat_rate))


def vat_from_net(net: Column, vat_rate: Decimal) -> Column:
    """Calculate the VAT due on a net amount."""
    return round_to_pence(net * F.lit(vat_rate))


def vat_from_gross(gross: Column, vat_rate: Decimal) -> Column:
    """Calculate the VAT included in a gross amount (one sixth at 20%)."""
    return round_to_pence(gross * F.lit(vat_rate) / F.lit(1 + vat_rate))


def net_by_division(gross: Column, vat_rate: Decimal) -> Column:
    """Calculate the net amount by rounding ``gross / (1 + vat_rate)``: 1.05 gives 0.88 at 20%."""
    return round_to_pence(gross / F.lit(1 + vat_rate))


def net_by_subtraction(gross: Column, vat_rate: Decimal) -> Column:
    """Calculate the net amount by subtracting the rounded VAT: 1.05 gives 0.87 at 20%."""
    return round_to_pence(gross - vat_from_gross(gross, vat_rate))


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Prorate a single payment's amount by ``numerator / denominator``, returning null if the denominator is zero."""
    amount, numerator, denominator = (
        value.cast(_SINGLE_PAYMENT_TYPE) for value in (amount, numerator, denominator)
    )
    return round_to_pence(F.try_divide(amount * numerator, denominator))
