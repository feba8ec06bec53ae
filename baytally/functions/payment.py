"""Derived columns and predicates for cleansed payments, shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baytally.functions.text import CASH
from baytally.functions.times import add_minutes, utc_date

SITE = "canonical_site_id"
BARRIERLESS = "barrierless"
SITE_TYPES = ("barrier_anpr", "barrier_ticket", BARRIERLESS)
LATE_AFTER_HOURS = 48


def business_date() -> Column:
    """Return the UTC payment date. Unlike entry and exit times, the payment time is recorded at every site type."""
    return utc_date(F.col("transaction_time"))


def stay_minutes() -> Column:
    """Return the measured stay duration in minutes, falling back to the paid duration."""
    return F.coalesce("duration_minutes", "paid_duration_minutes")


def arrival_time() -> Column:
    """Return the entry time, falling back to the payment time because prepaying customers pay on arrival."""
    return F.coalesce("entry_timestamp", "transaction_time")


def is_cash() -> Column:
    """Return whether the payment was made in cash."""
    return F.col("payment_method") == CASH


def is_barrierless() -> Column:
    """Return whether the site is barrierless, meaning customers prepay and no entry or exit is recorded."""
    return F.col("site_type") == BARRIERLESS


def is_late(threshold_hours: int = LATE_AFTER_HOURS) -> Column:
    """Return whether the row was ingested over ``threshold_hours`` after payment, or null without a payment time."""
    return F.col("_ingested_at") > add_minutes(
        F.col("transaction_time"), F.lit(60 * threshold_hours)
    )
