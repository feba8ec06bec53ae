"""Streaming hourly revenue per site. Re-sent rows are deduplicated and very late rows are quarantined."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baytally.functions.measures import total
from baytally.functions.money import STANDARD_VAT_RATE
from baytally.functions.payment import SITE, is_late
from baytally.functions.times import DAY, hour_start, period_number
from baytally.operators.conform import conform
from baytally.operators.duplicates import fingerprint
from baytally.operators.rows import disable_broadcast, union_all
from baytally.operators.sites import with_sites
from baytally.session import run_concurrently
from baytally.sources.feeds import CURRENT, Feed
from baytally.sources.scratch import Scratch
from baytally.sources.tables import Load, Table
from baytally.streaming.runner import TriggerConfig, held, read_uploads, start
from baytally.streaming.totals import add_to_totals

_DAYS_PER_PARTITION = 7
_REVENUE_COLUMNS = (
    "provider",
    "site_key",
    "transaction_time",
    "amount_paid",
    "vat_amount",
)
_TRACE_COLUMNS = ("transaction_id", "_source_file", "_ingested_at")


def _payment_week() -> Column:
    return period_number(F.col("transaction_time"), _DAYS_PER_PARTITION * DAY).cast(
        "string"
    )


def _deduplicate_new_payments(
    on_time_df: DataFrame, counted_table: Table, scratch: Scratch
) -> DataFrame:
    """Return the distinct payments that are not yet in ``counted_table``.

    Duplicates share a transaction time, so only the matching weekly partitions are read.
    """
    distinct_df = on_time_df.select(*_REVENUE_COLUMNS, "fingerprint").distinct()
    payments_df, weeks = scratch.materialise_measuring(
        distinct_df, F.collect_set(_payment_week())
    )
    if counted_table.partitions().isdisjoint(weeks):
        return payments_df
    counted_df = disable_broadcast(counted_table.read(partitions=weeks))
    return scratch.materialise(payments_df.join(counted_df, "fingerprint", "left_anti"))


def _aggregate_hourly_revenue(payments_df: DataFrame) -> DataFrame:
    return payments_df.groupBy(
        hour_start(F.col("transaction_time")).alias("hour_start"), SITE
    ).agg(
        F.count("*").alias("payments"),
        total("amount_paid").alias("total_amount_paid"),
        total("vat_amount").alias("total_vat"),
    )


def start_hourly_revenue(
    inbox_dir: str,
    revenue_table: Table,
    quarantine_table: Table,
    counted_table: Table,
    site_map: DataFrame,
    *,
    feeds: Sequence[Feed] = CURRENT.feeds,
    vat_rate: Decimal = STANDARD_VAT_RATE,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain hourly revenue per site in ``revenue_table`` and write late or undated rows to ``quarantine_table``.

    ``counted_table`` stores a fingerprint of every payment included in the totals. The query itself is stateless and
    has no watermark, so files may arrive in any order and a provider may be idle indefinitely.
    """
    is_on_time = F.coalesce(~is_late(), F.lit(False))

    def process_batch(batch: DataFrame, load: Load) -> None:
        if counted_table.holds(load):
            return
        with held(batch), Scratch(batch.sparkSession, "revenue") as scratch:
            new_payments_df = _deduplicate_new_payments(
                batch.filter(is_on_time), counted_table, scratch
            )
            quarantine_df = with_sites(
                batch.filter(~is_on_time), site_map, feeds
            ).select(*_REVENUE_COLUMNS, SITE, *_TRACE_COLUMNS)
            hourly_df = _aggregate_hourly_revenue(
                with_sites(new_payments_df, site_map, feeds)
            )
            writes = [
                partial(
                    counted_table.draft,
                    new_payments_df.select("fingerprint", "transaction_time"),
                    _payment_week(),
                ),
                partial(quarantine_table.append, quarantine_df, load=load),
                partial(
                    add_to_totals, revenue_table, hourly_df, "hour_start", SITE, load
                ),
            ]
            staged_fingerprints, *_ = (
                future.result()
                for future in run_concurrently(batch.sparkSession, writes)
            )
            # Commit the fingerprints last, so a batch replayed after a restart treats the same payments as new.
            counted_table.commit(staged_fingerprints, (), load)

    def read_payments(feed: Feed) -> DataFrame:
        raw_df = read_uploads(revenue_table.spark, inbox_dir, feed, pace).withColumn(
            "fingerprint", fingerprint(feed)
        )
        return conform(raw_df, feed, vat_rate).select(
            *_REVENUE_COLUMNS, *_TRACE_COLUMNS, "fingerprint"
        )

    return start(
        union_all(map(read_payments, feeds)),
        "uploads",
        revenue_table,
        process_batch,
        pace,
    )
