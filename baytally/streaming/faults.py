"""Data quality fault counts per provider over a sliding 24-hour window, to detect failing equipment during ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baytally.functions.text import UNKNOWN_METHOD
from baytally.operators.conform import conform
from baytally.operators.rows import union_all
from baytally.operators.sites import with_sites
from baytally.sources.feeds import CURRENT, Feed
from baytally.sources.tables import Load, Table
from baytally.streaming.runner import TriggerConfig, read_uploads, start
from baytally.streaming.totals import add_to_totals


def count_faults_by_window(
    payments: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count rows and faults per provider in sliding windows over ingestion time.

    Rows are pre-aggregated per upload, so only those few aggregates are replicated across overlapping windows.
    """
    fault_checks = {
        "unknown_charges": F.col("gross_charge").isNull(),
        "unknown_methods": F.coalesce("payment_method", F.lit(UNKNOWN_METHOD))
        == UNKNOWN_METHOD,
        "unmapped_sites": F.col("canonical_site_id").isNull(),
        "undated_rows": F.col("transaction_time").isNull(),
    }
    upload_counts = payments.groupBy("_ingested_at", "provider").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(check).alias(name) for name, check in fault_checks.items())
    )
    windowed_counts = upload_counts.withColumn(
        "window", F.window("_ingested_at", window_duration, slide_duration)
    )
    return windowed_counts.groupBy(
        F.col("window.start").alias("window_start"), "provider"
    ).agg(*(F.sum(name).alias(name) for name in ("row_count", *fault_checks)))


def start_quality_monitor(
    input_dir: str,
    target: Table,
    site_map: DataFrame,
    *,
    feeds: Sequence[Feed] = CURRENT.feeds,
    pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Stream :func:`count_faults_by_window` totals into ``target``. Windows never close, so late data is counted."""
    payments = union_all(
        conform(read_uploads(target.spark, input_dir, feed, pace), feed)
        for feed in feeds
    )
    monitored_df = payments.select(
        "provider",
        "site_key",
        "gross_charge",
        "payment_method",
        "transaction_time",
        "_ingested_at",
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        add_to_totals(
            target,
            count_faults_by_window(with_sites(batch_df, site_map, feeds)),
            "window_start",
            "provider",
            load,
        )

    return start(monitored_df, "uploads", target, process_batch, pace)
