"""Reconcile cash payments against cash collected from the machines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import sum_counts, total, total_or_zero
from baytally.functions.money import round_to_pence
from baytally.functions.payment import SITE, is_cash
from baytally.functions.times import DAY, period_number


def _build_cash_events(payments: DataFrame, collections: DataFrame) -> DataFrame:
    """Aggregate cash payments and collected bags by site and timestamp."""
    payment_events = payments.filter(
        is_cash() & F.col(SITE).isNotNull() & F.col("transaction_time").isNotNull()
    ).select(
        SITE,
        F.col("transaction_time").alias("at"),
        "amount_paid",
        F.lit(False).alias("is_bag"),
    )
    collection_events = collections.select(
        SITE,
        F.col("collected_at").alias("at"),
        "counted_amount",
        F.lit(True).alias("is_bag"),
    )
    is_bag = F.col("is_bag")
    return (
        payment_events.unionByName(collection_events, allowMissingColumns=True)
        .groupBy(SITE, "at")
        .agg(
            F.count_if(is_bag).alias("bags"),
            F.count("counted_amount").alias("counted_bags"),
            F.count_if(~is_bag).alias("cash_payments"),
            total("amount_paid").alias("expected_amount"),
            total("counted_amount").alias("counted_amount"),
        )
    )


def _aggregate_cash_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(
            sum_counts(name).alias(name)
            for name in ("bags", "counted_bags", "cash_payments")
        ),
        total_or_zero("expected_amount").alias("expected_amount"),
        total("counted_amount").alias("counted_amount"),
    )


def reconcile_cash(payments: DataFrame, collections: DataFrame) -> DataFrame:
    """Compare the cash counted at each collection with the cash paid in since the previous collection.

    Payments with no subsequent collection are aggregated into one row per site, with a null ``collected_at``.

    This is a forward as-of join, done in two stages so that no task sorts all of a site's rows. Payments are first
    matched within their day. The remainder, aggregated to one row per day, match the next collection on a later day.
    """
    collected_at = F.col("collected_at")
    site_day_window = Window.partitionBy(SITE, "day")
    rest_of_day_window = site_day_window.orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    intraday_matches = (
        _build_cash_events(payments, collections)
        .withColumn("day", period_number(F.col("at"), DAY))
        .withColumn(
            "collected_at",
            F.min(F.when(F.col("bags") > 0, F.col("at"))).over(rest_of_day_window),
        )
    )
    # Only a day's first collection can include cash from earlier days, so the others stay in a per-day partition.
    daily_totals = _aggregate_cash_totals(
        intraday_matches, SITE, "day", "collected_at"
    ).withColumn(
        "closed_day",
        F.when(collected_at > F.min(collected_at).over(site_day_window), F.col("day")),
    )
    cross_day_window = Window.partitionBy(SITE, "closed_day").orderBy(F.desc("day"))
    next_collected_at = F.min(collected_at).over(
        cross_day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    collection_totals = _aggregate_cash_totals(
        daily_totals.withColumn(
            "collected_at", F.coalesce(collected_at, next_collected_at)
        ),
        SITE,
        "collected_at",
    )

    counted_amount = F.when(
        F.col("counted_bags") == F.col("bags"), F.col("counted_amount")
    )
    difference = round_to_pence(counted_amount - F.col("expected_amount"))
    status = (
        F.when(F.col("bags") == 0, "UNCOLLECTED")
        .when(counted_amount.isNull(), "UNCOUNTED")
        .when(difference < 0, "SHORT")
        .when(difference > 0, "OVER")
        .otherwise("BALANCED")
    )
    return collection_totals.select(
        SITE,
        collected_at,
        "bags",
        "cash_payments",
        "expected_amount",
        counted_amount.alias("counted_amount"),
        difference.alias("difference"),
        status.alias("status"),
    )
