"""Demand and revenue trends. Payments are aggregated before window functions are applied."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import mean, percent, ratio, total, total_or_zero
from baytally.functions.money import round_to_pence
from baytally.functions.payment import SITE, arrival_time, business_date, stay_minutes
from baytally.functions.times import (
    day_of_week,
    midnight,
    month_label,
    utc_date,
    utc_hour,
)
from baytally.operators.rows import aggregate_at_grains

_DATE = "transaction_date"


def aggregate_by_site_day(payments: DataFrame, measure: Column) -> DataFrame:
    """Aggregate payments by site and ``transaction_date``, excluding rows where either is null."""
    dated_payments = payments.withColumn(_DATE, business_date()).dropna(
        subset=[SITE, _DATE]
    )
    return dated_payments.groupBy(SITE, _DATE).agg(measure)


def fill_missing_dates(
    daily_df: DataFrame, measure: str, until: date | None = None
) -> DataFrame:
    """Zero-fill missing dates from each site's first date to its last, or to the day before ``until``."""
    txn_date = F.col(_DATE)
    next_date = F.coalesce(
        F.lead(txn_date).over(Window.partitionBy(SITE).orderBy(txn_date)), F.lit(until)
    )
    gap_days = F.datediff(next_date, txn_date) - 1
    offset = F.col("_offset")
    return (
        daily_df.withColumn("_empty_after", F.coalesce(gap_days, F.lit(0)))
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_empty_after")))
        .select(
            SITE,
            F.date_add(txn_date, offset).alias(_DATE),
            F.when(offset == 0, F.col(measure)).otherwise(0).alias(measure),
        )
    )


def compute_demand_by_weekday_hour(payments: DataFrame) -> DataFrame:
    """Compute arrivals, revenue and average stay duration by site, day of week and hour."""
    arrival = F.col("arrived")
    hourly_demand = (
        payments.withColumn("arrived", arrival_time())
        .dropna(subset=[SITE, "arrived"])
        .groupBy(
            SITE,
            day_of_week(utc_date(arrival)).alias("day_of_week"),
            utc_hour(arrival).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("arrivals"),
            total("amount_paid").alias("total_amount_paid"),
            mean(stay_minutes(), 1).alias("avg_duration_minutes"),
        )
    )
    site_arrivals = F.sum("arrivals").over(Window.partitionBy(SITE))
    return hourly_demand.withColumn(
        "pct_of_site_arrivals", percent(F.col("arrivals"), site_arrivals, 2)
    )


def compute_stay_percentiles(
    payments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of stay duration by site. Each result is an observed duration.

    Durations are whole minutes, so a histogram is about as compact as a quantile sketch. It is also exact,
    and merging is distributed across all tasks instead of one task per site.
    """
    site_window = Window.partitionBy(SITE)
    minutes = F.col("minutes")
    histogram = (
        payments.groupBy(SITE, stay_minutes().alias("minutes"))
        .count()
        .filter(minutes > 0)
    )
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(site_window.orderBy(minutes)),
            "stays": F.sum("count").over(site_window),
        }
    )

    def get_percentile_minutes(percentile: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percentile * F.col("stays"), minutes)
        )

    return cumulative_counts.groupBy(SITE, "stays").agg(
        *(
            get_percentile_minutes(percentile).alias(f"p{percentile}_minutes")
            for percentile in percentiles
        ),
        F.max(minutes).alias("max_minutes"),
    )


def compute_rolling_revenue(payments: DataFrame) -> DataFrame:
    """Compute zero-filled daily revenue by site, with 7-day and month-to-date totals and week-on-week change."""
    daily_df = fill_missing_dates(
        aggregate_by_site_day(payments, total_or_zero("amount_paid").alias("revenue")),
        "revenue",
    )
    date_window = Window.partitionBy(SITE).orderBy(_DATE)
    month_window = Window.partitionBy(SITE, F.trunc(_DATE, "month")).orderBy(_DATE)
    return daily_df.withColumns(
        {
            "revenue_7d": round_to_pence(
                F.sum("revenue").over(date_window.rowsBetween(-6, 0))
            ),
            "revenue_month_to_date": round_to_pence(
                F.sum("revenue").over(month_window)
            ),
            "change_on_week": round_to_pence(
                F.col("revenue") - F.lag("revenue", 7).over(date_window)
            ),
        }
    )


def compute_month_on_month_change(payments: DataFrame) -> DataFrame:
    """Compare gross charges with the previous calendar month at site, city and estate grain."""
    month, gross = F.col("month"), F.col("gross")
    site_month_totals = (
        payments.groupBy(F.trunc(business_date(), "month").alias("month"), "city", SITE)
        .agg(
            F.count("transaction_id").alias("transactions"),
            total("gross_charge").alias("gross"),
        )
        .filter(month.isNotNull())
    )
    rollups = aggregate_at_grains(
        site_month_totals,
        {
            "site": ("month", "city", SITE),
            "city": ("month", "city"),
            "estate": ("month",),
        },
        "grain",
        F.sum("transactions").alias("transactions"),
        total(gross).alias("gross"),
    )
    window = Window.partitionBy("grain", "city", SITE).orderBy(month)
    previous_gross = F.when(
        F.lag(month).over(window) == F.add_months(month, -1), F.lag(gross).over(window)
    )
    delta = round_to_pence(gross - F.col("previous_gross"))
    return rollups.withColumn("previous_gross", previous_gross).select(
        "grain",
        "city",
        SITE,
        month_label(month).alias("month_label"),
        "transactions",
        gross,
        "previous_gross",
        delta.alias("gross_delta"),
        percent(delta, F.col("previous_gross")).alias("gross_change_pct"),
    )


def detect_volume_anomalies(
    payments: DataFrame, lookback_weeks: int = 8, num_stddevs: int = 3
) -> DataFrame:
    """Flag daily site payment counts that deviate from the median for the same weekday in the preceding weeks.

    The standard deviation of an arrival count is roughly its square root, so the median serves as the variance.
    One is added to it so that a normally empty site is not flagged for a payment or two.
    """
    daily_df = fill_missing_dates(
        aggregate_by_site_day(payments, F.count("*").alias("payments")), "payments"
    )
    weekday_window = (
        Window.partitionBy(SITE, F.weekday(_DATE))
        .orderBy(_DATE)
        .rowsBetween(-lookback_weeks, -1)
    )
    history = F.col("_before")
    count = F.col("payments")
    baseline = F.col("usual_payments")
    median = ratio(
        F.get(history, (lookback_weeks - 1) // 2) + F.get(history, lookback_weeks // 2),
        F.lit(2),
        1,
    )
    return (
        daily_df.withColumn(
            "_before", F.sort_array(F.collect_list(count).over(weekday_window))
        )
        .filter(F.size(history) == lookback_weeks)
        .withColumn("usual_payments", median)
        .filter(
            (count - baseline) * (count - baseline) >= num_stddevs**2 * (baseline + 1)
        )
        .select(
            SITE,
            _DATE,
            count,
            baseline,
            F.when(count > baseline, "HIGH").otherwise("LOW").alias("direction"),
        )
    )


def find_revenue_restatements(
    before: DataFrame, after: DataFrame, published_until: date
) -> DataFrame:
    """Find site days before ``published_until`` whose transaction count or revenue differs between two snapshots."""

    def tag_snapshot(payments: DataFrame, is_after: bool) -> DataFrame:
        published = payments.filter(
            F.col("transaction_time") < midnight(published_until)
        )
        return published.select(
            business_date().alias(_DATE),
            SITE,
            "transaction_id",
            "amount_paid",
            F.lit(is_after).alias("is_after"),
        )

    snapshot_filters = {"before": ~F.col("is_after"), "after": F.col("is_after")}
    has_id = F.col("transaction_id").isNotNull()
    amount_paid = F.col("amount_paid")
    return (
        tag_snapshot(before, False)
        .unionByName(tag_snapshot(after, True))
        .groupBy(_DATE, SITE)
        .agg(
            *(
                F.count_if(cond & has_id).alias(f"transactions_{name}")
                for name, cond in snapshot_filters.items()
            ),
            *(
                total_or_zero(F.when(cond, amount_paid)).alias(f"paid_{name}")
                for name, cond in snapshot_filters.items()
            ),
        )
        .withColumn(
            "paid_change", round_to_pence(F.col("paid_after") - F.col("paid_before"))
        )
        .filter(
            (F.col("paid_change") != 0)
            | (F.col("transactions_before") != F.col("transactions_after"))
        )
    )
