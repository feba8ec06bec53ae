"""Incremental table updates that avoid cleansing or rewriting the full history."""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.functions.payment import business_date
from baytally.functions.times import month_label
from baytally.jobs.id_index import IdIndex, open_id_index, payment_key
from baytally.operators import reports
from baytally.operators.conform import conform, enrich
from baytally.operators.duplicates import deduplicate, precedence
from baytally.operators.feed_audits import LOAD_KEYS, summarise_loads
from baytally.operators.legacy_reports import build_revenue_history
from baytally.operators.rows import build_key_filter, union_all
from baytally.session import run_concurrently
from baytally.sources.feeds import CURRENT, Feed, Generation
from baytally.sources.scratch import Scratch
from baytally.sources.stored_payments import CleansingSettings, to_storage_schema
from baytally.sources.tables import UNPARTITIONED, Load, Table, month_partition

_PAYMENTS_VERSION_LABEL = "payments version"
_DAYS_PER_PARTITION = 4


def _payment_partition(generation: Generation) -> Column:
    """Build the partition key from provider, month and, for upserted feeds, the first day of a multi-day bucket."""
    day = F.dayofmonth(business_date())
    has_unique_ids = F.col("provider").isin(
        [feed.provider for feed in generation.feeds if feed.unique_ids]
    )
    first_day = F.coalesce(
        F.when(has_unique_ids, day - (day - 1) % _DAYS_PER_PARTITION), F.lit(1)
    )
    return F.concat_ws(
        "_", "provider", month_partition(month_label(business_date())), first_day
    )


def _parse_partition_month(partition: str) -> str:
    return partition.split("_")[-2]


def resolve_key_conflicts(
    index: IdIndex, incoming: DataFrame, scratch: Scratch
) -> tuple[DataFrame | None, list[str]]:
    """Resolve ``payment_key`` conflicts between stored and incoming payments.

    Conflicts are detected from the keys alone, so the wide ``precedence`` column is computed and shuffled only for
    conflicting rows.

    Returns:
        The conflicting keys with a flag for whether the stored payment is ``superseded`` (None if there are no
        conflicts), and the partitions that contain superseded payments.
    """
    existing = index.matching(incoming.select("payment_key")).select(
        "payment_key", "partition"
    )
    conflicts, conflict_partitions = scratch.materialise_measuring(
        existing, F.collect_set("partition")
    )
    if not conflict_partitions:
        return None, []
    candidates = build_key_filter(conflicts.select("payment_key"), scratch)(
        incoming, F.col("payment_key"), "semi"
    )
    matches = index.matching(
        candidates.select("payment_key", F.col("precedence").alias("claim"))
    )
    superseded = F.min("claim") < F.min("precedence")
    partition = F.min_by("partition", "precedence")
    by_key = matches.filter(F.col("partition").isin(conflict_partitions)).groupBy(
        "payment_key"
    )
    resolved = by_key.agg(superseded.alias("superseded"), partition.alias("partition"))
    return scratch.materialise_measuring(
        resolved, F.collect_set(F.when(F.col("superseded"), F.col("partition")))
    )


def _exclude_keys(payments: DataFrame, keys: DataFrame, scratch: Scratch) -> DataFrame:
    return build_key_filter(keys.select("payment_key"), scratch)(
        payments, payment_key(), "anti"
    )


def merge_load(
    table: Table,
    load: Load,
    raw_feeds: Mapping[Feed, DataFrame],
    site_map: DataFrame,
    tariff_bands: DataFrame,
    *,
    generation: Generation = CURRENT,
    vat_rate: Decimal = STANDARD_VAT_RATE,
    id_buckets: int | None = None,
) -> None:
    """Cleanse a load and upsert it into the unified table, skipping loads that are already committed.

    The result equals a full rebuild from all loads so far, regardless of how they were split or ordered: for feeds
    with unique ids, an incoming row replaces a stored one it takes precedence over, even in another month. Only the
    load is shuffled, and only partitions with superseded payments are rewritten. A load must return the same rows
    on every read, including retries after a failure.

    Args:
        id_buckets: Number of buckets in the id index, set by the first load. Defaults to one per core.
    """
    if table.holds(load):
        return
    if (
        table.latest()
        and CleansingSettings.of(table.read(partitions=())).vat_rate != vat_rate
    ):
        raise ValueError(
            f"the payments in {table.path} were cleansed at another VAT rate than {vat_rate}"
        )
    partition = _payment_partition(generation)
    stage_write = partial(table.draft, partition_by=partition, regroup=False)

    def prepare_for_storage(payments: list[DataFrame]) -> DataFrame:
        return to_storage_schema(
            enrich(union_all(payments), list(raw_feeds), site_map, tariff_bands),
            generation,
            vat_rate,
        )

    def prepare_upserts(feed: Feed, scratch: Scratch) -> DataFrame:
        deduped = deduplicate(raw_feeds[feed], feed, scratch).withColumn(
            "precedence", precedence(feed)
        )
        return conform(deduped, feed, vat_rate).withColumns(
            {"payment_key": payment_key(), "partition": partition}
        )

    append_only = [
        conform(raw, feed, vat_rate)
        for feed, raw in raw_feeds.items()
        if not feed.unique_ids
    ]
    if len(append_only) == len(raw_feeds):
        table.commit(stage_write(prepare_for_storage(append_only)), (), load)
        return

    num_buckets = id_buckets or table.spark.sparkContext.defaultParallelism
    with Scratch(table.spark, "merge") as scratch, open_id_index(
        table, num_buckets
    ) as index:
        incoming = union_all(
            prepare_upserts(feed, scratch) for feed in raw_feeds if feed.unique_ids
        )
        conflicts, stale_partitions = (
            resolve_key_conflicts(index, incoming, scratch)
            if table.latest()
            else (None, [])
        )
        upserts = (
            incoming
            if conflicts is None
            else _exclude_keys(incoming, conflicts.filter("NOT superseded"), scratch)
        )
        df = prepare_for_storage(
            [*append_only, upserts.drop("payment_key", "partition", "precedence")]
        )
        if stale_partitions:
            df = df.unionByName(
                _exclude_keys(
                    table.read(partitions=stale_partitions),
                    conflicts.filter("superseded"),
                    scratch,
                )
            )
        futures = run_concurrently(
            table.spark, [partial(stage_write, df), partial(index.add, upserts, load)]
        )
        staged_write, _ = (future.result() for future in futures)
        table.commit(staged_write, stale_partitions, load)


def merged_payments(table: Table, generation: Generation = CURRENT) -> DataFrame:
    """Read the payment columns of a table maintained by :func:`merge_load`."""
    return table.read().select(*generation.payment_columns)


def refresh_monthly_summary(payments: Table, summary: Table) -> set[str]:
    """Incrementally refresh the monthly summary from the merged payments and return the rebuilt months.

    The summary records which payments version it was built from. Comparing that version's file listing with the
    latest identifies the months with inserted, updated or deleted payments without reading any data.
    """
    payments_version = payments.latest()
    summary_version = summary.latest()
    current_folders = payments.folders(payments_version)
    if (
        payments_version is None
        or payments_version.partition_column
        or UNPARTITIONED in current_folders
    ):
        raise LookupError(f"no load has been merged into {payments.path}")
    if summary_version and _PAYMENTS_VERSION_LABEL in summary_version.loads:
        previous_folders, stale_partitions = (
            payments.folders(
                payments.version(summary_version.loads[_PAYMENTS_VERSION_LABEL])
            ),
            set(),
        )
    else:
        previous_folders, stale_partitions = {}, summary.partitions()
    months = {
        _parse_partition_month(name)
        for name in previous_folders.keys() | current_folders.keys()
        if previous_folders.get(name) != current_folders.get(name)
    }
    affected_payments = payments.read(
        payments_version.number,
        [name for name in current_folders if _parse_partition_month(name) in months],
    )
    by_month = month_partition(F.col("month_label"))
    summary.rewrite(
        months | stale_partitions,
        reports.monthly_summary(affected_payments),
        by_month,
        Load(_PAYMENTS_VERSION_LABEL, payments_version.number),
    )
    return months


def record_loads(audit: Table, raw_feeds: Mapping[Feed, DataFrame]) -> None:
    """Append an audit row for each upload in the raw feeds that is not already recorded."""
    loads = summarise_loads(raw_feeds)
    audit.append(
        loads.join(audit.read(), list(LOAD_KEYS), "left_anti")
        if audit.latest()
        else loads
    )


def backfill_history(
    history: Table, legacy_payments: DataFrame, current_payments: DataFrame
) -> None:
    """Idempotently backfill revenue per site across both generations, partitioned by month."""
    history.replace(
        build_revenue_history(legacy_payments, current_payments),
        month_partition(F.col("month_label")),
    )
