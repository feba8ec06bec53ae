"""Audit the effect of cleansing on provider rows and revenue: dropped rows, retained duplicates and conversions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import total_or_zero
from baytally.functions.money import STANDARD_VAT_RATE, round_to_pence
from baytally.functions.payment import business_date
from baytally.functions.text import blank_to_null
from baytally.functions.times import month_label
from baytally.operators.conform import cleanse, conform, enrich, raw_field, read_field
from baytally.operators.duplicates import fingerprint, precedence
from baytally.operators.rows import (
    build_key_filter,
    null_safe_join,
    repeat_rows,
    salt,
    union_all,
)
from baytally.sources.feeds import Feed
from baytally.sources.scratch import Scratch


def find_duplicate_id_rows(raw: DataFrame, feed: Feed, scratch: Scratch) -> DataFrame:
    """Find duplicate ids from the id column alone and materialise the few matching raw rows in ``scratch``."""
    transaction_id = read_field(feed, "transaction_id")
    duplicate_ids = (
        raw.groupBy(transaction_id).count().filter("count > 1").drop("count")
    )
    return scratch.materialise(
        build_key_filter(duplicate_ids, scratch)(raw, transaction_id, "semi")
    )


def dropped_duplicates(
    raw: DataFrame, feed: Feed, vat_rate: Decimal = STANDARD_VAT_RATE
) -> DataFrame:
    """Return the rows dropped by deduplication. Revenue is lost unless a row repeats the retained one (``is_repeat``).

    Identical rows are pre-aggregated to counts and the rest are salted, so a skewed id cannot overload one task.
    """
    identity_cols = ("entry_text", "fingerprint", "_source_file", "_ingested_at")
    audit_cols = {
        "entry_text": blank_to_null(raw_field(feed, "entry_timestamp")),
        "fingerprint": fingerprint(feed),
        "place": precedence(feed),
    }
    salted = conform(raw.withColumns(audit_cols), feed, vat_rate).withColumn(
        "salt", salt(*identity_cols)
    )
    duplicate_groups = (
        salted.groupBy("transaction_id")
        .agg(
            F.min_by(F.struct(*identity_cols), "place").alias("kept"),
            F.count("*").alias("rivals"),
            F.collect_set("salt").alias("salts"),
        )
        .filter(F.col("rivals") > 1)
        .select("transaction_id", "kept", F.explode("salts").alias("salt"))
    )
    row_counts = salted.groupBy(
        "transaction_id", "salt", "site_key", "amount_paid", *identity_cols
    ).count()
    dropped = null_safe_join(
        row_counts, duplicate_groups, ["transaction_id", "salt"]
    ).select(
        "transaction_id",
        F.col("site_key").alias(feed.column_for("site_key")),
        "entry_text",
        F.col("kept.entry_text").alias("kept_entry_text"),
        (F.col("fingerprint") == F.col("kept.fingerprint")).alias("is_repeat"),
        "amount_paid",
        F.col("_source_file").alias("source_file"),
        F.col("_ingested_at").alias("received_at"),
        (
            F.col("count") - (F.struct(*identity_cols) == F.col("kept")).cast("long")
        ).alias("copies"),
    )
    return repeat_rows(dropped, "copies").drop("copy")


def conversion_drift(payments: DataFrame) -> DataFrame:
    """Compare a net feed's VAT and paid amounts with the derived values, per distinct combination of amounts."""
    feed_amount_cols = (
        F.col("feed_charge").alias("feed_net"),
        F.col("feed_discounted").alias("feed_discounted_net"),
        "feed_vat",
        "feed_paid",
    )
    row_count = F.count("*")
    return payments.groupBy(
        *feed_amount_cols, "gross_charge", "vat_amount", "amount_paid"
    ).agg(
        row_count.alias("row_count"),
        round_to_pence(row_count * (F.col("vat_amount") - F.col("feed_vat"))).alias(
            "vat_drift"
        ),
        round_to_pence(row_count * (F.col("amount_paid") - F.col("feed_paid"))).alias(
            "paid_drift"
        ),
    )


def audit_parsed_prices(
    raw: DataFrame,
    feed: Feed,
    site_map: DataFrame,
    tariff_bands: DataFrame,
    vat_rate: Decimal = STANDARD_VAT_RATE,
) -> DataFrame:
    """Return each combination of raw price strings in a feed with its cleansed amounts and prepaid minutes."""
    price_fields = {
        "charge_text": "feed_charge",
        "discounted_text": "feed_discounted",
        "vat_rate_text": "feed_vat_rate",
        "paid_text": "feed_paid",
    }
    with_raw_prices = raw.withColumns(
        {
            name: blank_to_null(raw_field(feed, field))
            for name, field in price_fields.items()
        }
    )
    cleansed_cols = (
        "gross_charge",
        "discount_amount",
        "vat_rate",
        "net_amount_paid",
        "amount_paid",
    )
    return (
        enrich(conform(with_raw_prices, feed, vat_rate), [feed], site_map, tariff_bands)
        .groupBy(*price_fields, *cleansed_cols, "site_type", "paid_duration_minutes")
        .agg(F.count("*").alias("row_count"))
    )


def revenue_bridge(
    raw_feeds: Mapping[Feed, DataFrame], vat_rate: Decimal = STANDARD_VAT_RATE
) -> DataFrame:
    """Reconcile the provider's stated revenue to the reported revenue for each source file.

    ``reported_paid`` equals ``stated_paid``, minus ``dropped`` (duplicate ids), minus ``distrusted``
    (rows without a usable charge), plus ``converted`` (adjustments from recalculated amounts).
    """
    stated = union_all(conform(raw, feed) for feed, raw in raw_feeds.items()).select(
        "provider", "_source_file", F.col("feed_paid").alias("stated")
    )
    cleansed = cleanse(raw_feeds, vat_rate).select(
        "provider", "_source_file", "feed_paid", "amount_paid"
    )
    stated_total, deduplicated_total, reported_total = map(
        total_or_zero, ("stated", "feed_paid", "amount_paid")
    )
    invalid_total = total_or_zero(
        F.when(F.col("amount_paid").isNull(), F.col("feed_paid"))
    )
    return (
        stated.unionByName(cleansed, allowMissingColumns=True)
        .groupBy("provider", F.col("_source_file").alias("source_file"))
        .agg(
            stated_total.alias("stated_paid"),
            round_to_pence(stated_total - deduplicated_total).alias("dropped"),
            invalid_total.alias("distrusted"),
            round_to_pence(reported_total - deduplicated_total + invalid_total).alias(
                "converted"
            ),
            reported_total.alias("reported_paid"),
        )
    )


def resent_payments(
    raw_feeds: Mapping[Feed, DataFrame], vat_rate: Decimal = STANDARD_VAT_RATE
) -> DataFrame:
    """Compute the monthly revenue overstatement caused by duplicate rows in feeds that are not deduplicated."""
    payments = union_all(
        conform(raw.withColumn("_fingerprint", fingerprint(feed)), feed, vat_rate)
        for feed, raw in raw_feeds.items()
        if not feed.unique_ids
    )
    duplicate_count = F.col("count") - 1
    return (
        payments.groupBy(
            "provider", "_fingerprint", business_date().alias("day"), "amount_paid"
        )
        .count()
        .filter(duplicate_count > 0)
        .groupBy("provider", month_label(F.col("day")).alias("month_label"))
        .agg(
            F.count("*").alias("resent_payments"),
            F.sum(duplicate_count).alias("extra_rows"),
            total_or_zero(duplicate_count * F.col("amount_paid")).alias(
                "overstated_paid"
            ),
        )
    )
