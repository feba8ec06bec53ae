"""Queries for cleansed payments: per provider, from the stored unified table, and merged incrementally."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from baytally.jobs.cleansing import build_silver
from baytally.jobs.incremental import merged_payments
from baytally.plans.payments import merge_uploads, unified_payments
from baytally.sources.feeds import CURRENT, EASYENTRY, PARKTECH, VENDPARK
from baytally.sources.inputs import Inputs
from baytally.sources.layers import scratch_layer
from baytally.sources.stored_payments import UNIFIED_TABLE


def silver_parktech(
    spark: SparkSession, data_dir: str, vat_rate: Decimal | None = None
) -> DataFrame:
    """Cleanse the gross-basis feed: deduplicate by id, derive net amounts and leave unknown charges null."""
    return unified_payments(
        Inputs(spark, data_dir, CURRENT, vat_rate), PARKTECH
    ).select(*CURRENT.payment_columns)


def silver_vendpark(
    spark: SparkSession, data_dir: str, vat_rate: Decimal | None = None
) -> DataFrame:
    """Cleanse the net-basis feed: repair exit times and durations, normalise methods and gross up amounts."""
    return unified_payments(
        Inputs(spark, data_dir, CURRENT, vat_rate), VENDPARK
    ).select(*CURRENT.payment_columns)


def silver_easyentry(
    spark: SparkSession, data_dir: str, vat_rate: Decimal | None = None
) -> DataFrame:
    """Cleanse the currency-text feed: parse amounts, repair stay durations and look up prepaid minutes."""
    return unified_payments(
        Inputs(spark, data_dir, CURRENT, vat_rate), EASYENTRY
    ).select(*CURRENT.payment_columns)


def silver_transform(
    spark: SparkSession, data_dir: str, vat_rate: Decimal | None = None
) -> DataFrame:
    """Run the cleansing job against a scratch layer and return the unified payments it wrote."""
    inputs = Inputs(spark, data_dir, CURRENT, vat_rate)
    silver = scratch_layer(spark, "silver")
    build_silver(
        inputs.raw_feeds(),
        inputs.site_map(),
        inputs.tariff_bands(),
        silver,
        vat_rate=inputs.vat_rate,
    )
    return silver.table(UNIFIED_TABLE).read().select(*CURRENT.payment_columns)


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2025, 10, 1), date(2026, 3, 1)),
) -> DataFrame:
    """Build unified payments by merging uploads in batches split at the cutoff dates, replaying the last batch."""
    inputs = Inputs(spark, data_dir)
    payments_table = scratch_layer(spark, "silver").table(UNIFIED_TABLE)
    batches = list(pairwise([None, *sorted(cutoff_dates), None]))
    for since, until in [*batches, batches[-1]]:
        merge_uploads(inputs, payments_table, since, until)
    return merged_payments(payments_table)
