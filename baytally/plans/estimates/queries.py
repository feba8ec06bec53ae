"""Queries that fit models to the payments and return their predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from baytally.models import (
    anomalies,
    demand,
    payment_method,
    site_profiles,
    stay_length,
)
from baytally.plans.payments import site_payments, unified_payments
from baytally.sources.inputs import Inputs
from baytally.sources.scratch import Scratch

# Models are trained on payments before this date and evaluated on payments from this date onwards.
HOLDOUT_FROM = date(2026, 3, 1)


def site_usage_profiles(
    spark: SparkSession, data_dir: str, num_profiles: int = 5
) -> DataFrame:
    """Cluster sites into usage profiles by their hourly and day-of-week arrival patterns."""
    patterns = site_profiles.arrival_patterns(site_payments(Inputs(spark, data_dir)))
    return site_profiles.cluster_usage_profiles(
        Scratch(spark, "profiles").materialise(patterns), num_profiles
    )


def site_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = HOLDOUT_FROM,
    horizon_days: int = 31,
) -> DataFrame:
    """Forecast each site's daily payment count, for a month by default, and return it alongside the actuals."""
    return demand.forecast_demand(
        site_payments(Inputs(spark, data_dir)), start_date, horizon_days
    )


def missing_stay_length_estimates(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Estimate the duration of stays with a missing exit time, and of holdout stays for evaluation."""
    scratch = Scratch(spark, "stay_length")
    payments = scratch.materialise(
        site_payments(Inputs(spark, data_dir)).select(*stay_length.INPUT_COLUMNS)
    )
    model = scratch.materialise(stay_length.fit(payments, holdout_from))
    return stay_length.estimate(payments, model, holdout_from)


def unknown_method_estimates(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict the method of card payments reported as unknown, and of holdout payments for evaluation."""
    scratch = Scratch(spark, "payment_method")
    payments = scratch.materialise(
        site_payments(Inputs(spark, data_dir)).select(*payment_method.INPUT_COLUMNS)
    )
    model = scratch.materialise(payment_method.fit(payments, holdout_from))
    return payment_method.estimate(payments, model, holdout_from)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each payment by how anomalous its price, discount, timing and tender are for its site."""
    inputs = Inputs(spark, data_dir)
    return anomalies.score_payments(
        unified_payments(inputs), inputs.tariff_bands(), Scratch(spark, "anomalies")
    )
