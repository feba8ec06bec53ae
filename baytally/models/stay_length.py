"""Impute the duration of stays with a missing exit, using only the site and entry hour."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.payment import SITE
from baytally.functions.times import midnight, utc_hour
from baytally.operators.rows import aggregate_at_grains
from baytally.operators.tariffs import DEFAULT_PREPAID_MINUTES

INPUT_COLUMNS = (
    "provider",
    "transaction_id",
    "canonical_site_id",
    "entry_timestamp",
    "duration_minutes",
)

# Prior strength: the number of stays at which a group's median weighs as much as its parent group's estimate.
_PRIOR_STAYS = 5


def _prepare_entries(payments: DataFrame) -> DataFrame:
    return payments.dropna(subset=[SITE, "entry_timestamp"]).withColumn(
        "hour", utc_hour(F.col("entry_timestamp"))
    )


def fit(payments: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute the count and median duration of stays starting before the cutoff, per site-hour, per site and overall.

    Medians minimise absolute error and are robust to outliers, such as cars parked for weeks. They are exact,
    and are computed from a frequency table of durations.
    """
    training_stays = _prepare_entries(payments).filter(
        (F.col("entry_timestamp") < midnight(cutoff_date))
        & (F.col("duration_minutes") > 0)
    )
    return aggregate_at_grains(
        training_stays.groupBy(SITE, "hour", "duration_minutes").count(),
        {"site_hour": (SITE, "hour"), "site": (SITE,), "all": ()},
        "grain",
        F.sum("count").alias("stays"),
        F.percentile("duration_minutes", 0.5, F.col("count")).alias("median"),
    )


def _blend_with_group_median(prior: Column, grain: str) -> Column:
    """Interpolate geometrically between ``prior`` and a group's median, giving larger groups more weight."""
    weight = F.col(f"{grain}.stays") / (F.col(f"{grain}.stays") + _PRIOR_STAYS)
    return F.coalesce(prior * F.pow(F.col(f"{grain}.median") / prior, weight), prior)


def estimate(payments: DataFrame, model: DataFrame, holdout_start: date) -> DataFrame:
    """Predict the duration for stays without one (``missing``) and for the evaluation set (``holdout``)."""

    def get_medians(grain: str, *keys: str) -> DataFrame:
        return model.filter(F.col("grain") == grain).select(
            *keys, F.struct("stays", "median").alias(grain)
        )

    duration = F.col("duration_minutes")
    is_holdout = (F.col("entry_timestamp") >= midnight(holdout_start)) & (duration > 0)
    global_median = F.coalesce(
        get_medians("all").select("all.median").scalar(),
        F.lit(float(DEFAULT_PREPAID_MINUTES)),
    )
    return (
        _prepare_entries(payments)
        .filter(duration.isNull() | is_holdout)
        .join(get_medians("site", SITE), SITE, "left")
        .join(get_medians("site_hour", SITE, "hour"), [SITE, "hour"], "left")
        .withColumn("overall", global_median)
        .select(
            F.when(duration.isNull(), "missing").otherwise("holdout").alias("row_set"),
            "provider",
            "transaction_id",
            SITE,
            "entry_timestamp",
            duration,
            _blend_with_group_median(
                _blend_with_group_median(F.col("overall"), "site"), "site_hour"
            ).alias("predicted_minutes"),
        )
    )
