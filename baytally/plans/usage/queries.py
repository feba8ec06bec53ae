"""Hourly, daily and monthly queries on site occupancy, demand and revenue."""

from pyspark.sql import DataFrame, SparkSession

from baytally.operators import occupancy, trends
from baytally.plans.payments import site_payments, unified_payments
from baytally.sources.inputs import Inputs


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's occupancy at the start of every hour from entries and exits."""
    return occupancy.hourly_occupancy(unified_payments(Inputs(spark, data_dir)))


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily peak occupancy and the time it occurred."""
    return occupancy.compute_daily_peak_occupancy(
        unified_payments(Inputs(spark, data_dir))
    )


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals, stay duration and revenue by site, weekday and hour."""
    return trends.compute_demand_by_weekday_hour(
        unified_payments(Inputs(spark, data_dir))
    )


def rolling_site_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue for each site, with rolling 7-day and month-to-date totals."""
    return trends.compute_rolling_revenue(site_payments(Inputs(spark, data_dir)))


def month_on_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-on-month change in gross charges by site, by city and overall."""
    return trends.compute_month_on_month_change(site_payments(Inputs(spark, data_dir)))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a site's payment count is unusually high or low for that weekday."""
    return trends.detect_volume_anomalies(site_payments(Inputs(spark, data_dir)))


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of stay duration per site, for setting tariff bands."""
    return trends.compute_stay_percentiles(unified_payments(Inputs(spark, data_dir)))
