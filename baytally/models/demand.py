"""Forecast daily payment counts per site."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from baytally.functions.payment import SITE
from baytally.operators.trends import fill_missing_dates, aggregate_by_site_day

_DAYS_IN_YEAR = 365.25
# Bandwidth of the Gaussian kernel that weights days around the target's time of year.
_SEASON_WIDTH_DAYS = 45
# Weight floor, so that a site with a short history can still be forecast from off-season days.
_OFF_SEASON_WEIGHT = 0.02
# Pseudo-count, in payments, that shrinks the weekday factors of low-volume sites toward 1.
_WEEKDAY_PRIOR = 20


def _seasonal_weight(day: Column, target_date: date) -> Column:
    """Return a weight near 1 for days close to the target's time of year in any year, including recent weeks."""
    offset_days = F.pmod(F.datediff(F.lit(target_date), day), F.lit(_DAYS_IN_YEAR))
    distance = F.least(offset_days, _DAYS_IN_YEAR - offset_days) / _SEASON_WIDTH_DAYS
    return F.exp(-distance * distance / 2) + _OFF_SEASON_WEIGHT


def forecast_demand(
    payments: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days for each site with history, alongside its daily mean baseline and actuals.

    The forecast is the site's seasonal level multiplied by its weekday factor. Both are fitted only on days
    before ``start_date``, including days with no payments.
    """
    end_date = start_date + timedelta(days=horizon_days)
    day = F.col("transaction_date")
    count = F.col("payments")
    daily_counts = aggregate_by_site_day(
        payments, F.count("*").alias("payments")
    ).filter(day < F.lit(end_date))
    site_window = Window.partitionBy(SITE)
    weekday_window = Window.partitionBy(SITE, F.weekday(day))

    def sum_history(value: Column, window: WindowSpec) -> Column:
        return F.sum(F.when(day < F.lit(start_date), value)).over(window)

    baseline = F.col("baseline_payments")
    weekday_factor = F.col("weekday_factor")
    weight = _seasonal_weight(day, start_date + timedelta(days=horizon_days // 2))
    return (
        fill_missing_dates(daily_counts, "payments", until=end_date)
        .withColumn(
            "baseline_payments",
            sum_history(count, site_window) / sum_history(F.lit(1), site_window),
        )
        .withColumn(
            "weekday_factor",
            (sum_history(count, weekday_window) + _WEEKDAY_PRIOR)
            / (sum_history(baseline, weekday_window) + _WEEKDAY_PRIOR),
        )
        .withColumn(
            "level",
            sum_history(weight * count, site_window)
            / sum_history(weight * weekday_factor, site_window),
        )
        .filter((day >= F.lit(start_date)) & baseline.isNotNull())
        .select(
            SITE,
            day.alias("forecast_date"),
            count.alias("actual_payments"),
            baseline,
            (F.col("level") * weekday_factor).alias("forecast_payments"),
        )
    )
