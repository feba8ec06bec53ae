"""Map provider-specific site keys to canonical car park sites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import total
from baytally.functions.numbers import whole_number
from baytally.functions.payment import SITE_TYPES, is_barrierless
from baytally.functions.text import blank_to_null
from baytally.operators.rows import explode_by_conditions
from baytally.sources.feeds import CURRENT, Feed
from baytally.sources.stored_payments import Provider

_NUMERIC_COLUMNS = ("capacity", "open_hour", "close_hour")


def prepare_sites(site_map: DataFrame) -> DataFrame:
    """Cast the raw site map's numeric columns and replace blank or unparseable values with null."""
    parsers = {
        name: whole_number if name in _NUMERIC_COLUMNS else blank_to_null
        for name in site_map.columns
        if not name.startswith("_")
    }
    return site_map.select(
        *(parse(F.col(name)).alias(name) for name, parse in parsers.items())
    )


def build_site_lookup(
    site_map: DataFrame, feeds: Sequence[Feed | Provider]
) -> DataFrame:
    """Unpivot the site map to one row per site, ``provider`` and ``site_key``, with the site's attributes."""
    provider_keys = (
        F.struct(
            F.lit(feed.provider).alias("provider"),
            F.col(feed.site_map_column).alias("site_key"),
        )
        for feed in feeds
    )
    site_columns = [name for name in CURRENT.site_columns if name in site_map.columns]
    return (
        prepare_sites(site_map)
        .select(F.inline(F.array(*provider_keys)), *site_columns)
        .filter("site_key IS NOT NULL")
    )


def with_sites(
    payments: DataFrame, site_map: DataFrame, feeds: Sequence[Feed | Provider]
) -> DataFrame:
    """Enrich payments with site attributes, which are null for unmapped site keys.

    A key mapped to several sites resolves to the lowest site id, so the join never duplicates revenue.
    """
    site_keys = build_site_lookup(site_map, feeds)
    site_columns = [
        name for name in site_keys.columns if name not in ("provider", "site_key")
    ]
    lookup = site_keys.groupBy("provider", "site_key").agg(
        F.min(F.struct(*site_columns)).alias("site")
    )
    return payments.join(
        lookup.select("provider", "site_key", "site.*"),
        ["provider", "site_key"],
        "left",
    )


def validate_site_map(
    site_map: DataFrame, tariff_bands: DataFrame, feeds: Sequence[Feed | Provider]
) -> DataFrame:
    """Return site map problems that would leave payments without the correct site, a capacity or a tariff."""

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    open_hour = F.col("open_hour")
    close_hour = F.col("close_hour")
    site_checks = {
        "no_provider_key": F.coalesce(
            *(feed.site_map_column for feed in feeds)
        ).isNull(),
        "bad_capacity": is_false_or_null(F.col("capacity") > 0),
        "bad_site_type": is_false_or_null(F.col("site_type").isin(*SITE_TYPES)),
        "bad_hours": is_barrierless()
        & is_false_or_null(
            (open_hour >= 0) & (open_hour < close_hour) & (close_hour <= 24)
        ),
    }
    band_counts = tariff_bands.groupBy("site_key").agg(F.count("*").alias("bands"))
    site_keys = (
        build_site_lookup(site_map, feeds)
        .withColumn(
            "sites", F.count("*").over(Window.partitionBy("provider", "site_key"))
        )
        .join(band_counts, "site_key", "left")
    )
    key_checks = {
        "repeated_key": F.col("sites") > 1,
        "no_tariff": F.col("bands").isNull(),
    }
    site_problems = explode_by_conditions(
        prepare_sites(site_map), site_checks, "problem"
    )
    key_problems = explode_by_conditions(site_keys, key_checks, "problem")
    return site_problems.select("canonical_site_id", "problem").unionByName(
        key_problems.select("canonical_site_id", "problem", "provider", "site_key"),
        allowMissingColumns=True,
    )


def find_unmapped_site_keys(
    payments: DataFrame, site_map: DataFrame, feeds: Sequence[Feed | Provider]
) -> DataFrame:
    """Return unmapped site keys with their revenue and the site they match after trimming and upper-casing."""
    site_lookup = build_site_lookup(site_map, feeds)
    unmapped = (
        payments.filter(F.col("canonical_site_id").isNull())
        .groupBy("provider", "site_key")
        .agg(
            F.count("*").alias("row_count"),
            total("amount_paid").alias("total_amount_paid"),
            F.min("transaction_time").alias("first_seen"),
            F.max("transaction_time").alias("last_seen"),
        )
    )
    normalised_key = F.upper(F.trim("site_key")).alias("loose_key")
    candidates = site_lookup.groupBy("provider", normalised_key).agg(
        F.min("canonical_site_id").alias("likely_site_id")
    )
    return (
        unmapped.select("*", normalised_key)
        .join(candidates, ["provider", "loose_key"], "left")
        .drop("loose_key")
    )
