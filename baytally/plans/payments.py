"""Shared inputs for named queries: stored payments and reports when available, otherwise built from the raw feeds.

When building from raw feeds, each query uses the minimum enrichment it needs and reads no other tables.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.jobs.incremental import merge_load
from baytally.jobs.reporting import REPORTS
from baytally.operators.conform import cleanse, enrich
from baytally.operators.sites import with_sites
from baytally.sources.feeds import Feed
from baytally.sources.inputs import Inputs
from baytally.sources.stored_payments import Provider
from baytally.sources.tables import Load, Table

_LOOKUP_COLUMN_TYPES = {
    **dict.fromkeys(("canonical_site_id", "site_name", "city", "site_type"), "string"),
    **dict.fromkeys(("capacity", "paid_duration_minutes"), "int"),
}


def _read_stored_payments(
    inputs: Inputs, feeds: Sequence[Feed | Provider]
) -> DataFrame:
    payments = inputs.stored_payments
    return (
        payments.filter(F.col("provider").isin([feed.provider for feed in feeds]))
        if feeds
        else payments
    )


def feed_payments(inputs: Inputs, *feeds: Feed | Provider) -> DataFrame:
    """Return cleansed payments for the given providers (all by default). Lookup columns may be absent."""
    if inputs.stored_payments is not None:
        return _read_stored_payments(inputs, feeds)
    return cleanse(inputs.raw_feeds(feeds), inputs.vat_rate)


def site_payments(inputs: Inputs, *feeds: Feed | Provider) -> DataFrame:
    """Return :func:`feed_payments` enriched with site attributes."""
    if inputs.stored_payments is not None:
        return _read_stored_payments(inputs, feeds)
    return with_sites(
        feed_payments(inputs, *feeds), inputs.site_map(), feeds or inputs.providers
    )


def unified_payments(inputs: Inputs, *feeds: Feed | Provider) -> DataFrame:
    """Return :func:`site_payments` enriched with the prepaid duration in minutes."""
    if inputs.stored_payments is not None:
        return _read_stored_payments(inputs, feeds)
    payments, feeds = feed_payments(inputs, *feeds), feeds or inputs.providers
    tariff_bands = (
        inputs.tariff_bands() if any(feed.sells_prepaid for feed in feeds) else None
    )
    return enrich(payments, feeds, inputs.site_map(), tariff_bands)


def _add_missing_lookup_columns(payments: DataFrame) -> DataFrame:
    existing_columns = payments.columns
    return payments.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in _LOOKUP_COLUMN_TYPES.items()
            if name not in existing_columns
        }
    )


def get_or_build_report(
    inputs: Inputs,
    name: str,
    load_payments: Callable[[Inputs], DataFrame] = unified_payments,
) -> DataFrame:
    """Return the named report from storage, or build it from ``load_payments`` if it is not stored.

    Missing lookup columns are added as nulls, so callers that do not use them can skip the lookup joins.
    """
    stored_report = inputs.stored(name)
    if stored_report is not None:
        return stored_report
    builders = {
        report.table_name: report.build for report in REPORTS[inputs.generation.name]
    }
    return builders[name](_add_missing_lookup_columns(load_payments(inputs)))


def merge_uploads(
    inputs: Inputs, payments_table: Table, since: date | None, until: date | None
) -> None:
    """Merge the uploads in ``[since, until)`` into a table as a single load. ``None`` leaves that end unbounded."""
    load = Load(f"uploads from {since or 'the first'} until {until or 'the last'}")
    lookups = inputs.site_map(), inputs.tariff_bands()
    merge_load(
        payments_table,
        load,
        inputs.received(since, until),
        *lookups,
        vat_rate=inputs.vat_rate,
    )
