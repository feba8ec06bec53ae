"""Mappings from provider-reported amounts to the monetary columns of a cleansed payment.

Providers differ in whether their prices include VAT and in which amounts they report. Each function implements
one tax basis, and each feed definition selects the one that applies.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from baytally.functions import money


class ReportedAmounts(NamedTuple):
    """Provider-reported amounts, parsed but otherwise unchanged. Unreported fields are null."""

    charge: Column
    discount: Column
    discounted: Column
    vat: Column
    paid: Column
    vat_rate: Column


def itemised_gross(reported: ReportedAmounts, vat_rate: Decimal) -> dict[str, Column]:
    """Build the monetary columns from fully itemised, VAT-inclusive amounts.

    A row with no charge is corrupt, so its other amounts are not trusted either. They are all set to null
    (unknown), since zero would mean a free stay.
    """
    amounts = {
        "gross_charge": reported.charge,
        "discount_amount": reported.discount,
        "discounted_gross": reported.discounted,
        "vat_rate": reported.vat_rate,
        "vat_amount": reported.vat,
        "net_charge": money.net_by_division(reported.charge, vat_rate),
        "net_discount_amount": money.net_by_division(reported.discount, vat_rate),
        "net_amount_paid": money.net_by_division(reported.paid, vat_rate),
        "amount_paid": reported.paid,
    }
    has_charge = reported.charge.isNotNull()
    return {name: F.when(has_charge, amount) for name, amount in amounts.items()}


def gross_with_implied_discount(
    reported: ReportedAmounts, vat_rate: Decimal
) -> dict[str, Column]:
    """Build the monetary columns from VAT-inclusive prices, deriving the discount as charge minus discounted price."""
    discount = money.round_to_pence(reported.charge - reported.discounted)
    return {
        "gross_charge": reported.charge,
        "discount_amount": discount,
        "discounted_gross": reported.discounted,
        "vat_rate": reported.vat_rate,
        "vat_amount": reported.vat,
        "net_charge": money.net_by_division(reported.charge, vat_rate),
        "net_discount_amount": money.net_by_division(discount, vat_rate),
        "net_amount_paid": money.net_by_division(reported.discounted, vat_rate),
        "amount_paid": reported.paid,
    }


def net_of_vat(reported: ReportedAmounts, vat_rate: Decimal) -> dict[str, Column]:
    """Derive all monetary columns from the VAT-exclusive prices before and after discount.

    The discount is prorated from net to gross, so the discount and amount paid always sum to the
    gross charge. The reported VAT and amount paid are ignored.
    """
    gross = money.add_vat(reported.charge, vat_rate)
    discount = money.prorate(
        gross, reported.charge - reported.discounted, reported.charge
    )
    return _derive_from_gross(gross, discount, vat_rate)


def gross_only(reported: ReportedAmounts, vat_rate: Decimal) -> dict[str, Column]:
    """Derive all monetary columns from a single VAT-inclusive charge with no discount."""
    return _derive_from_gross(
        reported.charge, money.round_to_pence(reported.charge * 0), vat_rate
    )


def _derive_from_gross(
    gross: Column, discount: Column, vat_rate: Decimal
) -> dict[str, Column]:
    paid = money.round_to_pence(gross - discount)
    return {
        "gross_charge": gross,
        "discount_amount": discount,
        "discounted_gross": paid,
        "vat_rate": F.lit(vat_rate).cast(money.RATE_TYPE),
        "vat_amount": money.vat_from_gross(paid, vat_rate),
        "net_charge": money.net_by_subtraction(gross, vat_rate),
        "net_discount_amount": money.net_by_subtraction(discount, vat_rate),
        "net_amount_paid": money.net_by_subtraction(paid, vat_rate),
        "amount_paid": paid,
    }


def single_charge(reported: ReportedAmounts, vat_rate: Decimal) -> dict[str, Column]:
    """Build the charge column for legacy layouts, which report one post-discount charge and no VAT details."""
    return {"charge_amount": reported.paid}


def single_charge_or_free(
    reported: ReportedAmounts, vat_rate: Decimal
) -> dict[str, Column]:
    """Like :func:`single_charge`, but treat a missing charge as a free stay."""
    return {"charge_amount": money.zero_if_null(reported.paid)}
