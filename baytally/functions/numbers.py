"""Parsers for numeric fields in provider feeds.

Spark's casts accept formats that are not valid terminal output, such as ``1e3`` or ``.5``, and fail the job on
malformed input in ANSI mode. These parsers validate the format first and return null for invalid values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baytally.functions.money import MONEY_TYPE, RATE_TYPE

_INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,9} *\z"
_NUMBER_PATTERN = r"^ *[+-]?[0-9]{1,9}(?:\.[0-9]+)? *\z"
# Characters to strip from currency text, and a pattern for text that is a valid number once they are stripped.
_NON_NUMERIC = r"[^0-9.-]"
_CURRENCY_PATTERN = rf"^{_NON_NUMERIC}*+-?(?:{_NON_NUMERIC}*+[0-9]){{1,9}}{_NON_NUMERIC}*+(?:\.{_NON_NUMERIC}*+[0-9][^.-]*+)?\z"


def _parse_number(text: Column, data_type: str) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def whole_number(text: Column) -> Column:
    """Parse an integer of up to nine digits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def plain_amount(text: Column) -> Column:
    """Parse an amount such as ``4.5`` and round it to pence."""
    return _parse_number(text, MONEY_TYPE)


def currency_amount(text: Column) -> Column:
    """Parse an amount with a currency symbol or code, such as ``GBP 1,004.50``. Refunds keep their minus sign."""
    # Validating the stripped text would strip it twice and make a feed's generated code too large to JIT-compile.
    return F.when(
        text.rlike(_CURRENCY_PATTERN),
        F.regexp_replace(text, f"{_NON_NUMERIC}+", "").try_cast(MONEY_TYPE),
    )


def fraction_rate(text: Column) -> Column:
    """Parse a rate expressed as a fraction, such as ``0.2``."""
    return _parse_number(text, RATE_TYPE)


def percent_rate(text: Column) -> Column:
    """Parse a percentage into a fractional rate: ``20`` becomes 0.2000."""
    return (_parse_number(text, "decimal(6,2)") / 100).cast(RATE_TYPE)
