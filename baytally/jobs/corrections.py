"""Corrections to an existing warehouse: new providers, redelivered or withdrawn files, and site map updates.

Bronze tables are partitioned by source file and silver tables by month. Only affected partitions are rewritten,
using the VAT rate and tariffs stored in the warehouse. Rerun an interrupted correction to complete it.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.jobs.cleansing import (
    audit_silver,
    cleanse_for_storage,
    provider_table_name,
)
from baytally.jobs.landing import SOURCE_FILE_COLUMN, store_lookups, store_raw_rows
from baytally.jobs.reporting import refresh_gold
from baytally.operators.conform import enrich, read_field
from baytally.operators.rows import build_key_filter, union_all
from baytally.session import run_all, run_concurrently
from baytally.sources.feeds import CURRENT, Feed, Generation
from baytally.sources.layers import Warehouse
from baytally.sources.scratch import Scratch
from baytally.sources.stored_payments import (
    MONTH_COLUMN,
    UNIFIED_TABLE,
    CleansingSettings,
    with_cleansing_metadata,
)
from baytally.sources.tables import NULL_PARTITION, Load

_PAYMENTS_VERSION_LABEL = "payments version"


class Redelivery(NamedTuple):
    """Raw rows with lineage columns that replace stored deliveries of the same name, plus file names to withdraw."""

    rows: DataFrame | None = None
    withdrawn: Collection[str] = ()


class _Revision(NamedTuple):
    """The affected month partitions of a provider table and the transformation to apply to their rows."""

    months: set[str]
    apply: Callable[[DataFrame], DataFrame]


def _collect_months(payments: DataFrame) -> set[str]:
    return set(
        payments.agg(
            F.collect_set(F.coalesce(MONTH_COLUMN, F.lit(NULL_PARTITION)))
        ).first()[0]
    )


def _load_cleansing_settings(
    warehouse: Warehouse, generation: Generation
) -> CleansingSettings:
    """Load the stored cleansing settings. Raise LookupError if a stored provider has no feed in ``generation``."""
    settings = CleansingSettings.of(
        warehouse.silver.table(UNIFIED_TABLE).read(partitions=())
    )
    if unknown := {stored.provider for stored in settings.providers} - {
        feed.provider for feed in generation.feeds
    }:
        raise LookupError(
            f"{warehouse.silver.path} holds {', '.join(sorted(unknown))}, whose feeds were not given"
        )
    return settings


def _read_tariff_bands(warehouse: Warehouse) -> DataFrame | None:
    table = warehouse.bronze.table("tariff_bands")
    return table.read() if table.latest() else None


def _cleanse(
    warehouse: Warehouse, generation: Generation, feed: Feed, raw: DataFrame
) -> DataFrame:
    site_map = warehouse.bronze.table(generation.site_map.raw_table).read()
    vat_rate = _load_cleansing_settings(warehouse, generation).vat_rate
    return cleanse_for_storage(
        raw, feed, site_map, _read_tariff_bands(warehouse), generation, vat_rate
    )


def _refresh_reports(warehouse: Warehouse, generation: Generation) -> None:
    """Refresh date-based reports for the changed months, and fully recompute the audits and all-time reports."""
    unified = warehouse.silver.table(UNIFIED_TABLE)
    audit_load = Load(_PAYMENTS_VERSION_LABEL, unified.latest().number)
    audit = partial(
        audit_silver,
        warehouse.silver,
        generation,
        _load_cleansing_settings(warehouse, generation).vat_rate,
        audit_load,
    )
    run_all(
        unified.spark,
        [audit, partial(refresh_gold, unified, warehouse.gold, generation)],
    )


def _apply_revisions(
    warehouse: Warehouse,
    generation: Generation,
    planners: Mapping[Feed, Callable[[], _Revision]],
    load: Load | None,
) -> None:
    """Stage and commit the affected month partitions.

    The unified table is committed first because revisions are planned from the provider tables.
    """
    silver = warehouse.silver
    table_names = [provider_table_name(feed) for feed in generation.feeds]
    futures = zip(
        map(provider_table_name, planners),
        run_concurrently(silver.spark, planners.values()),
    )
    revisions = {
        name: future.result() for name, future in futures if future.result().months
    }
    if not revisions:
        return
    months = set().union(*(revision.months for revision in revisions.values()))

    def apply_revision(name: str) -> DataFrame:
        return revisions[name].apply(
            silver.table(name).read(partitions=revisions[name].months)
        )

    staged = silver.draft_tables(
        {name: partial(apply_revision, name) for name in revisions},
        partition_by=MONTH_COLUMN,
    )
    reused_months = dict.fromkeys(table_names, months) | {
        name: months - revisions[name].months for name in revisions
    }
    unchanged = (
        silver.table(name).read(partitions=partitions)
        for name, partitions in reused_months.items()
    )
    payments = union_all(
        [*unchanged, *(silver.read_with(staged, name) for name in staged)]
    )
    vat_rate = _load_cleansing_settings(warehouse, generation).vat_rate
    silver.table(UNIFIED_TABLE).rewrite(
        months,
        with_cleansing_metadata(payments, generation, vat_rate),
        MONTH_COLUMN,
        load,
    )
    for name, staged_write in staged.items():
        silver.table(name).commit(staged_write, revisions[name].months, load)


def add_provider(
    warehouse: Warehouse,
    generation: Generation,
    feed: Feed,
    raw: DataFrame,
    site_map: DataFrame,
) -> None:
    """Add a new feed's raw rows and payments without rewriting the tables of the providers in ``generation``.

    ``site_map`` is the stored site map with the new feed's join key column added.
    """
    extended_generation = generation.with_feed(feed)
    load = Load(f"provider {feed.provider}")
    bronze, silver, _ = warehouse
    store_raw_rows(bronze, {feed: raw}, load)
    store_lookups(bronze, {extended_generation.site_map.raw_table: site_map}, load)
    cleanse_feed = partial(
        _cleanse,
        warehouse,
        extended_generation,
        feed,
        bronze.table(feed.raw_table).read(),
    )
    silver.replace_tables({provider_table_name(feed): cleanse_feed}, load, MONTH_COLUMN)
    if feed.provider not in {
        stored.provider
        for stored in _load_cleansing_settings(warehouse, extended_generation).providers
    }:
        silver.table(UNIFIED_TABLE).append(
            silver.table(provider_table_name(feed)).read(), MONTH_COLUMN
        )
    _refresh_reports(warehouse, extended_generation)


def _prepare_delivery_revision(
    warehouse: Warehouse,
    generation: Generation,
    feed: Feed,
    change: Redelivery,
    load: Load,
    scratch: Scratch,
) -> _Revision:
    """Commit the redelivery to the bronze table and reprocess every row whose payment it could affect."""
    raw_table = warehouse.bronze.table(feed.raw_table)
    existing = warehouse.silver.table(provider_table_name(feed)).read()
    staged = raw_table.draft(
        raw_table.read(partitions=()) if change.rows is None else change.rows,
        SOURCE_FILE_COLUMN,
    )
    source_files = sorted({*staged.folders, *change.withdrawn})
    if not raw_table.holds(load):
        raw_table.commit(staged, source_files, load)

    raw = raw_table.read(partitions=source_files)
    in_changed_files = F.col(SOURCE_FILE_COLUMN).isin(source_files)
    if feed.unique_ids:
        # Deduplication spans deliveries, so also reprocess rows in other files that share these transaction IDs.
        raw_id = read_field(feed, "transaction_id")
        id_filter = build_key_filter(
            existing.filter(in_changed_files)
            .select("transaction_id")
            .union(raw.select(raw_id)),
            scratch,
        )
        raw = id_filter(raw_table.read(), raw_id, "semi")
        stale = id_filter(existing, F.col("transaction_id"), "semi")
        drop_stale = partial(id_filter, key=F.col("transaction_id"), how="anti")
    else:
        stale, drop_stale = existing.filter(in_changed_files), lambda df: df.filter(
            ~in_changed_files
        )

    updates = scratch.materialise(_cleanse(warehouse, generation, feed, raw))
    return _Revision(
        _collect_months(stale.unionByName(updates)),
        lambda df: drop_stale(df).unionByName(updates),
    )


def correct_deliveries(
    warehouse: Warehouse,
    changes: Mapping[Feed, Redelivery],
    correction_id: str,
    generation: Generation = CURRENT,
) -> None:
    """Replace or withdraw deliveries, so that every table matches a full rebuild from the corrected deliveries.

    Deduplication is reapplied: withdrawing a row can restore its dropped duplicate, and a new row can supersede one
    from another delivery. Corrections are idempotent for a given ``correction_id``.
    """
    _load_cleansing_settings(warehouse, generation)
    load = Load(f"correction {correction_id}")
    with Scratch(warehouse.silver.spark, "correction") as scratch:
        planners = {
            feed: partial(
                _prepare_delivery_revision,
                warehouse,
                generation,
                feed,
                change,
                load,
                scratch,
            )
            for feed, change in changes.items()
            if not warehouse.silver.table(provider_table_name(feed)).holds(load)
        }
        _apply_revisions(warehouse, generation, planners, load)
    _refresh_reports(warehouse, generation)


def remap_sites(
    payments: DataFrame,
    site_map: DataFrame,
    tariff_bands: DataFrame | None,
    generation: Generation = CURRENT,
) -> DataFrame:
    """Re-enrich stored payments with a new site map, keeping the previous site ID in ``old_site_id``.

    ``changed`` flags rows where a payment column differs. ``outdated`` also flags rows where only site hours differ.
    """
    lookup_cols = [
        name
        for name in (*generation.site_columns, "paid_duration_minutes")
        if name in payments.columns
    ]
    payment_struct = F.struct(
        *(name for name in lookup_cols if name in generation.payment_columns)
    )
    snapshot = payments.withColumns(
        {"_shown": payment_struct, "_all": F.struct(*lookup_cols)}
    ).drop(*lookup_cols)
    return enrich(snapshot, generation.feeds, site_map, tariff_bands).select(
        *payments.columns,
        F.col("_shown.canonical_site_id").alias("old_site_id"),
        (payment_struct != F.col("_shown")).alias("changed"),
        (F.struct(*lookup_cols) != F.col("_all")).alias("outdated"),
    )


def correct_site_map(
    warehouse: Warehouse, site_map: DataFrame, generation: Generation = CURRENT
) -> None:
    """Replace the site map and redo the site lookup for all stored payments, without rereading feeds or repricing.

    Applying the current site map is a no-op.
    """
    _load_cleansing_settings(warehouse, generation)
    site_map_table = warehouse.bronze.table(generation.site_map.raw_table)
    columns = generation.site_map.columns
    old = site_map_table.read().select(*columns)
    new = site_map.select(*columns)
    if not old.exceptAll(new).union(new.exceptAll(old)).isEmpty():
        site_map_table.replace(site_map)
    remap_args = site_map_table.read(), _read_tariff_bands(warehouse), generation

    def plan_revision(feed: Feed) -> _Revision:
        outdated = remap_sites(
            warehouse.silver.table(provider_table_name(feed)).read(), *remap_args
        ).filter("outdated")
        return _Revision(
            _collect_months(outdated),
            lambda df: remap_sites(df, *remap_args).select(*df.columns),
        )

    _apply_revisions(
        warehouse,
        generation,
        {feed: partial(plan_revision, feed) for feed in generation.feeds},
        None,
    )
    _refresh_reports(warehouse, generation)
