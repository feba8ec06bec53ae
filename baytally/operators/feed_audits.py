"""Data quality profiling of provider feeds: faults, unparseable values, uploads, upload delays and samples."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import percent, total_or_zero
from baytally.functions.payment import is_late
from baytally.functions.text import UNKNOWN_METHOD, upper_trimmed
from baytally.functions.times import HOUR, seconds_between
from baytally.operators.conform import raw_field, parsed_fields, read_field
from baytally.operators.rows import union_all
from baytally.sources.feeds import Feed

# Known faults of each provider's equipment. Unlisted providers are checked for all faults.
KNOWN_FAULTS = {
    "PARKTECH": ("missing_charge", "unknown_method", "repeated_id"),
    "VENDPARK": ("mixed_case_method", "exit_before_entry", "missing_duration"),
    "EASYENTRY": ("missing_exit", "negative_duration"),
}
LOAD_KEYS = ("provider", "source_file", "received_at")
# Delays after a payment, in hours, at which feed completeness is measured.
DELAY_BUCKET_HOURS = (2, 24, 48, 7 * 24, 30 * 24)

_REPEATED_ID = "repeated_id"


def _row_fault_conditions(feed: Feed) -> dict[str, Column]:
    """Return the predicate for each row-level fault, keyed by fault name."""
    read = partial(read_field, feed)
    method = raw_field(feed, "payment_method")
    entry_time = read("entry_timestamp")
    exit_time = read("exit_timestamp")
    minutes = read("duration_minutes")
    return {
        "missing_charge": read("feed_charge").isNull(),
        "unknown_method": upper_trimmed(method) == UNKNOWN_METHOD,
        "mixed_case_method": method != F.upper(method),
        "exit_before_entry": exit_time < entry_time,
        "missing_duration": minutes.isNull(),
        "missing_exit": entry_time.isNotNull() & exit_time.isNull(),
        "negative_duration": minutes < 0,
    }


def _count_faults_by_file(raw: DataFrame, feed: Feed) -> DataFrame:
    checks = _row_fault_conditions(feed)
    faults = KNOWN_FAULTS.get(feed.provider, (*checks, _REPEATED_ID))
    counts = {"file_rows": F.count("*")} | {
        name: F.count_if(checks[name]) for name in faults if name in checks
    }
    agg_exprs = [count.alias(name) for name, count in counts.items()]
    if _REPEATED_ID in faults:
        # Pre-aggregate to one row per id and file, so a frequent id does not skew the window.
        ids = raw.groupBy(
            "_source_file", read_field(feed, "transaction_id").alias("_id")
        ).agg(*agg_exprs)
        is_duplicate = F.col("_id").isNotNull() & (
            F.sum("file_rows").over(Window.partitionBy("_id")) > 1
        )
        file_counts = (
            ids.withColumn(
                _REPEATED_ID, F.when(is_duplicate, F.col("file_rows")).otherwise(0)
            )
            .groupBy("_source_file")
            .agg(*(F.sum(name).alias(name) for name in (*counts, _REPEATED_ID)))
        )
    else:
        file_counts = raw.groupBy("_source_file").agg(*agg_exprs)
    by_fault = file_counts.unpivot(
        ["_source_file", "file_rows"], list(faults), "fault", "fault_rows"
    )
    return by_fault.withColumn("provider", F.lit(feed.provider))


def profile_faults(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows in each source file that have each of its provider's known faults."""
    return union_all(
        _count_faults_by_file(raw, feed) for feed, raw in raw_feeds.items()
    ).select(
        "provider",
        F.col("_source_file").alias("source_file"),
        "fault",
        "fault_rows",
        "file_rows",
        percent(F.col("fault_rows"), F.col("file_rows"), 2).alias("fault_pct"),
    )


def profile_unparseable_values(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarise timestamps and numbers that parse to null, by column and ``shape`` (every digit masked as 9).

    A provider's format change appears here as a new shape, whereas the reports would only show lower revenue.
    """

    def find_parse_failures(feed: Feed, raw: DataFrame) -> DataFrame:
        def failure_struct(field: str) -> Column:
            text = raw_field(feed, field)
            details = F.struct(
                F.lit(feed.column_for(field)).alias("column_name"), text.alias("text")
            )
            return F.when((text != "") & read_field(feed, field).isNull(), details)

        failures = F.inline(F.array(*map(failure_struct, parsed_fields(feed))))
        return raw.select(
            F.lit(feed.provider).alias("provider"), "_ingested_at", failures
        ).dropna(subset="text")

    return (
        union_all(find_parse_failures(feed, raw) for feed, raw in raw_feeds.items())
        .groupBy(
            "provider",
            "column_name",
            F.regexp_replace("text", "[0-9]", "9").alias("shape"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("text").alias("example"),
            F.min("_ingested_at").alias("first_received"),
            F.max("_ingested_at").alias("last_received"),
        )
    )


def profile_upload_delays(payments: DataFrame) -> DataFrame:
    """Measure each provider's revenue completeness by upload delay, to show when an accounting period can be closed.

    Each row covers delays above the previous bucket and up to ``within_hours``; null is the overflow bucket.
    """
    delay = seconds_between(F.col("transaction_time"), F.col("_ingested_at"))
    bucket = F.coalesce(
        *(F.when(delay <= hours * HOUR, hours) for hours in DELAY_BUCKET_HOURS)
    )
    totals = (
        payments.filter(delay.isNotNull())
        .groupBy("provider", bucket.alias("within_hours"))
        .agg(
            F.count("*").alias("payments"),
            total_or_zero("amount_paid").alias("amount_paid"),
        )
    )
    by_provider = Window.partitionBy("provider")
    running_total = F.sum("amount_paid").over(
        by_provider.orderBy(F.asc_nulls_last("within_hours"))
    )
    return totals.withColumn(
        "amount_complete_pct",
        percent(running_total, F.sum("amount_paid").over(by_provider), 2),
    )


def summarise_loads(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row count, payment time range, and undated and late row counts for each file upload."""
    rows = union_all(
        raw.select(
            F.lit(feed.provider).alias("provider"),
            "_source_file",
            "_ingested_at",
            read_field(feed, "transaction_time").alias("transaction_time"),
        )
        for feed, raw in raw_feeds.items()
    )
    loads = rows.groupBy("provider", "_source_file", "_ingested_at").agg(
        F.count("*").alias("row_count"),
        F.min("transaction_time").alias("earliest_payment"),
        F.max("transaction_time").alias("latest_payment"),
        F.count_if(F.col("transaction_time").isNull()).alias("undated_rows"),
        F.count_if(is_late()).alias("late_rows"),
    )
    return loads.withColumnsRenamed(
        {"_source_file": "source_file", "_ingested_at": "received_at"}
    )


def preview(raw: DataFrame, feed: Feed, name: str, num_rows: int = 5) -> DataFrame:
    """Return a numbered sample of raw rows labelled ``name``, with the fault-prone columns left unparsed."""
    preview_fields = {
        "transaction_id": "transaction_id",
        "entry_text": "entry_timestamp",
        "method_text": "payment_method",
        "charge_text": "feed_charge",
        "paid_text": "feed_paid",
    }
    row = F.struct(
        *(
            raw_field(feed, field).alias(column)
            for column, field in preview_fields.items()
        )
    )
    sample = (
        raw.select(row.alias("row"))
        .limit(num_rows)
        .agg(F.collect_list("row").alias("rows"))
    )
    return sample.select(F.posexplode("rows").alias("position", "row")).select(
        F.lit(name).alias("preview"), (F.col("position") + 1).alias("row_no"), "row.*"
    )
