"""Tariff lookups: price by stay duration, and stay duration by prepaid price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import percent, total
from baytally.functions.money import zero_if_null, round_to_pence
from baytally.functions.payment import BARRIERLESS, is_barrierless, stay_minutes
from baytally.functions.times import add_minutes
from baytally.sources.feeds import Feed

# Stay duration covered by a "2hr_free" scheme.
FREE_MINUTES = 120
# Fallback stay duration when a prepaid price matches no band.
DEFAULT_PREPAID_MINUTES = 90

_NO_LIMIT = 2**62


def _bands_by_price(tariff_bands: DataFrame) -> DataFrame:
    """Build a duration lookup by site key and price, using the longest band when prices tie."""
    return tariff_bands.groupBy(
        "site_key", round_to_pence(F.col("price")).alias("gross_charge")
    ).agg(
        F.max("max_minutes").alias("paid_duration_minutes"),
        F.max_by("typical_minutes", "max_minutes").alias("typical_minutes"),
    )


def with_paid_minutes(
    payments: DataFrame, tariff_bands: DataFrame | None, feeds: Sequence[Feed]
) -> DataFrame:
    """Add ``paid_duration_minutes``, the duration purchased at a barrierless site.

    The lookup uses the pre-discount price, because a voucher changes the amount paid but not the duration.
    """
    prepaid_providers = [feed.provider for feed in feeds if feed.sells_prepaid]
    if not prepaid_providers:
        return payments.withColumn("paid_duration_minutes", F.lit(None).cast("int"))
    if tariff_bands is None:
        raise ValueError(
            f"tariff bands are needed to find the minutes prepaid with {', '.join(prepaid_providers)}"
        )
    duration_lookup = _bands_by_price(tariff_bands).select(
        F.explode(F.lit(prepaid_providers)).alias("provider"),
        F.lit(BARRIERLESS).alias("site_type"),
        "site_key",
        "gross_charge",
        "paid_duration_minutes",
    )
    return payments.join(
        duration_lookup, ["provider", "site_type", "site_key", "gross_charge"], "left"
    )


def estimate_prepaid_stays(
    payments: DataFrame,
    tariff_bands: DataFrame,
    default_minutes: int = DEFAULT_PREPAID_MINUTES,
) -> DataFrame:
    """Estimate each barrierless payment's stay duration and exit time from its band's typical duration."""
    estimated_minutes = F.coalesce("typical_minutes", F.lit(default_minutes))
    prepaid = payments.filter(is_barrierless()).drop("paid_duration_minutes")
    return prepaid.join(
        _bands_by_price(tariff_bands), ["site_key", "gross_charge"], "left"
    ).select(
        "transaction_id",
        "canonical_site_id",
        "transaction_time",
        "gross_charge",
        "paid_duration_minutes",
        estimated_minutes.alias("estimated_minutes"),
        F.col("typical_minutes").isNull().alias("is_default"),
        add_minutes(F.col("transaction_time"), estimated_minutes).alias(
            "estimated_exit"
        ),
    )


def with_band(stays: DataFrame, tariff_bands: DataFrame, minutes: Column) -> DataFrame:
    """Range-join stays to tariff bands, adding ``band_max_minutes``, ``tariff_price`` and ``free_hours_price``.

    A stay matches the shortest band that covers it, or the longest band if none does. All three columns are
    null when the stay has no duration or no tariff.
    """
    site_window = Window.partitionBy("site_key")
    band_window = site_window.orderBy("max_minutes")
    has_next_band = F.lead("max_minutes").over(band_window).isNotNull()
    band_ranges = tariff_bands.withColumns(
        {
            "_above": F.coalesce(
                F.lag("max_minutes").over(band_window), F.lit(-_NO_LIMIT)
            ),
            "_up_to": F.when(has_next_band, F.col("max_minutes")).otherwise(_NO_LIMIT),
        }
    )

    def is_in_band(duration: Column) -> Column:
        return (duration > F.col("_above")) & (duration <= F.col("_up_to"))

    price = round_to_pence(F.col("price"))
    bands = band_ranges.select(
        F.col("site_key").alias("_tariff"),
        "_above",
        "_up_to",
        F.col("max_minutes").alias("band_max_minutes"),
        price.alias("tariff_price"),
        F.max(F.when(is_in_band(F.lit(FREE_MINUTES)), price))
        .over(site_window)
        .alias("free_hours_price"),
    )
    join_condition = (F.col("site_key") == F.col("_tariff")) & is_in_band(minutes)
    return stays.join(bands, join_condition, "left").drop("_tariff", "_above", "_up_to")


def with_nearest_price(payments: DataFrame, tariff_bands: DataFrame) -> DataFrame:
    """Add ``nearest_price``, the site's tariff price closest to the gross charge. Ties use the lower price.

    The column is null when the charge or the tariff is missing.
    """
    prices = tariff_bands.groupBy("site_key").agg(
        F.collect_set(round_to_pence(F.col("price"))).alias("_prices")
    )
    charge = F.col("gross_charge")
    price_distances = F.transform(
        "_prices", lambda price: F.struct(F.abs(price - charge), price.alias("price"))
    )
    nearest_price = F.when(charge.isNotNull(), F.array_min(price_distances)["price"])
    return (
        payments.join(prices, "site_key", "left")
        .withColumn("nearest_price", nearest_price)
        .drop("_prices")
    )


def summarise_band_usage(payments: DataFrame, tariff_bands: DataFrame) -> DataFrame:
    """Summarise stay counts and revenue by tariff band, including unused bands."""
    band_usage = (
        with_band(payments, tariff_bands, stay_minutes())
        .groupBy("site_key", F.col("band_max_minutes").alias("max_minutes"))
        .agg(
            F.count("*").alias("stays"),
            F.count_if(stay_minutes() > F.col("band_max_minutes")).alias(
                "capped_stays"
            ),
            total("gross_charge").alias("total_gross_charge"),
            total("amount_paid").alias("total_amount_paid"),
        )
    )
    stay_count = F.coalesce("stays", F.lit(0))
    return tariff_bands.join(band_usage, ["site_key", "max_minutes"], "left").select(
        "site_key",
        "max_minutes",
        round_to_pence(F.col("price")).alias("price"),
        stay_count.alias("stays"),
        F.coalesce("capped_stays", F.lit(0)).alias("capped_stays"),
        zero_if_null(F.col("total_gross_charge")).alias("total_gross_charge"),
        zero_if_null(F.col("total_amount_paid")).alias("total_amount_paid"),
        percent(
            stay_count, F.sum(stay_count).over(Window.partitionBy("site_key"))
        ).alias("pct_of_site_stays"),
    )
