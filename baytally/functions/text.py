"""Normalisation of free-text fields in provider feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that terminals send when they cannot determine the payment method.
UNKNOWN_METHOD = "UNKNOWN"
# Placeholder for the card scheme, processor, acquirer and processor reference on cash payments.
NOT_APPLICABLE = "N/A"
CASH = "CASH"
AMEX = "AMEX"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, matching the CSV reader's behaviour."""
    return F.nullif(text, F.lit(""))


def upper_trimmed(text: Column) -> Column:
    """Trim and upper-case text, returning null if the result is empty."""
    return blank_to_null(F.upper(F.trim(text)))


def upper_snake(text: Column) -> Column:
    """Convert text to upper snake case (`` Debit Card `` becomes ``DEBIT_CARD``), or null if it is blank."""
    return F.regexp_replace(upper_trimmed(text), r"\s+", "_")


def known_method(text: Column) -> Column:
    """Trim and upper-case a payment method, then replace the ``UNKNOWN`` sentinel with null."""
    return F.nullif(upper_trimmed(text), F.lit(UNKNOWN_METHOD))


def plate(vrm: Column) -> Column:
    """Upper-case a number plate and remove spaces, so that camera reads of the same plate match."""
    return blank_to_null(F.upper(F.replace(vrm, F.lit(" "), F.lit(""))))


def discount_label(code: Column) -> Column:
    """Return the discount code unchanged, or ``NO_DISCOUNT`` if it is null or empty."""
    return F.coalesce(blank_to_null(code), F.lit("NO_DISCOUNT"))
