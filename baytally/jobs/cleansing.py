"""Silver layer jobs: one cleansed table per provider for tracing errors, and a unified table for reporting."""

import logging
from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.functions.times import processing_timestamp
from baytally.operators import quality
from baytally.operators.conform import cleanse, enrich
from baytally.operators.rows import shared, union_all
from baytally.sources.feeds import CURRENT, LEGACY, Feed, Generation
from baytally.sources.layers import Layer
from baytally.sources.scratch import Scratch
from baytally.sources.stored_payments import (
    MONTH_COLUMN,
    UNIFIED_TABLE,
    to_storage_schema,
)
from baytally.sources.tables import StagedWrite, Load

log = logging.getLogger(__name__)

QUALITY_CHECKS = "audit_quality_checks"
COVERAGE = "audit_coverage"
CLEANSED_AT_COLUMN = "_cleansed_at"


def provider_table_name(feed: Feed) -> str:
    """Return the name of a provider's silver payments table."""
    return f"silver_{feed.name}"


def payment_table_names(generation: Generation) -> list[str]:
    """Return the names of the provider tables and the unified table."""
    return [*map(provider_table_name, generation.feeds), UNIFIED_TABLE]


def _stage_audits(
    payments: DataFrame,
    layer: Layer,
    generation: Generation,
    vat_rate: Decimal,
    run: Load | None,
) -> dict[str, StagedWrite]:
    """Stage the data quality and coverage audit tables from a single scan of the payments."""
    if generation.name == LEGACY.name:
        rules = quality.legacy_rules()
        profile_coverage = quality.legacy_coverage_profile
        breakdowns = quality.LEGACY_COVERAGE_BREAKDOWNS
    else:
        rules = quality.payment_rules(vat_rate)
        profile_coverage = quality.coverage_profile
        breakdowns = quality.COVERAGE_BREAKDOWNS
    subtotals = quality.compute_audit_subtotals(
        payments, rules, breakdowns, generation.dated_by
    )
    with shared(subtotals):
        checks = layer.draft_tables(
            {QUALITY_CHECKS: partial(quality.check, payments, rules, subtotals)}, run
        )
        return checks | layer.draft_tables(
            {COVERAGE: partial(profile_coverage, payments, subtotals=subtotals)}, run
        )


def _get_audited_counts(
    layer: Layer, staged: Mapping[str, StagedWrite], generation: Generation
) -> dict[str, int]:
    """Return each payment table's row count according to the coverage audit of the staged unified table."""
    if UNIFIED_TABLE not in staged or COVERAGE not in staged:
        return {}
    coverage_rows = (
        layer.read_with(staged, COVERAGE).filter("breakdown = 'provider'").collect()
    )
    provider_counts = {row.provider: row.row_count for row in coverage_rows}
    table_counts = {
        provider_table_name(feed): provider_counts.get(feed.provider, 0)
        for feed in generation.feeds
    }
    return table_counts | {UNIFIED_TABLE: sum(provider_counts.values())}


def _get_failed_checks(layer: Layer) -> dict[str, int]:
    results = layer.table(QUALITY_CHECKS).read().collect()
    for rule, violations, passed in results:
        log.log(
            logging.INFO if passed else logging.WARNING,
            "%s: %d rows break %s",
            UNIFIED_TABLE,
            violations,
            rule,
        )
    return {rule: violations for rule, violations, passed in results if not passed}


def cleanse_for_storage(
    raw: DataFrame,
    feed: Feed,
    site_map: DataFrame,
    tariff_bands: DataFrame | None,
    generation: Generation,
    vat_rate: Decimal,
    now: datetime | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Cleanse and enrich a feed's payments, and convert them to the storage schema.

    The result is not repartitioned, so each task writes to every month partition it has rows for.
    """
    payments = enrich(
        cleanse({feed: raw}, vat_rate, scratch), [feed], site_map, tariff_bands
    )
    return to_storage_schema(payments, generation, vat_rate).withColumn(
        CLEANSED_AT_COLUMN, processing_timestamp(now)
    )


def audit_silver(
    layer: Layer, generation: Generation, vat_rate: Decimal, run: Load | None = None
) -> dict[str, int]:
    """Run data quality checks on the stored payments and return the violation count for each failed rule.

    Check results are logged and written to ``audit_quality_checks`` in the same layer, and row counts by provider
    and acquirer are written to ``audit_coverage``. Failed checks do not drop rows or fail the job.
    """
    layer.commit(
        _stage_audits(
            layer.table(UNIFIED_TABLE).read(), layer, generation, vat_rate, run
        ),
        run,
    )
    return _get_failed_checks(layer)


def build_silver(
    raw_feeds: Mapping[Feed, DataFrame],
    site_map: DataFrame,
    tariff_bands: DataFrame | None,
    layer: Layer,
    *,
    generation: Generation = CURRENT,
    vat_rate: Decimal = STANDARD_VAT_RATE,
    run: Load | None = None,
    now: datetime | None = None,
) -> dict[str, int]:
    """Overwrite the silver tables, partitioned by ``month_label``, and audit them as in :func:`audit_silver`.

    The unified table is built from the staged provider tables. The audit reads the staged unified table, and its
    row counts are also used to verify the writes.
    """

    def cleanse_feed(feed: Feed, scratch: Scratch) -> DataFrame:
        return cleanse_for_storage(
            raw_feeds[feed],
            feed,
            site_map,
            tariff_bands,
            generation,
            vat_rate,
            now,
            scratch,
        )

    with Scratch(layer.spark, "cleansing", within=layer.path) as scratch:
        builders = {
            provider_table_name(feed): partial(cleanse_feed, feed, scratch)
            for feed in generation.feeds
        }
        staged = layer.draft_tables(builders, run, MONTH_COLUMN, count_back=False)
    unified = union_all(layer.read_with(staged, name) for name in builders)
    staged |= layer.draft_tables(
        {UNIFIED_TABLE: lambda: unified}, run, MONTH_COLUMN, count_back=False
    )
    audits = _stage_audits(
        layer.read_with(staged, UNIFIED_TABLE), layer, generation, vat_rate, run
    )
    layer.verify(staged, _get_audited_counts(layer, staged | audits, generation))
    layer.commit(staged | audits, run)
    return _get_failed_checks(layer)
