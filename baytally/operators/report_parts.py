"""Helpers shared by the current and legacy reports. Window functions run only on aggregated rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import percent, ratio, total
from baytally.functions.money import round_to_pence
from baytally.functions.payment import SITE, is_cash
from baytally.functions.text import AMEX
from baytally.functions.times import month_label


def transaction_count() -> Column:
    """Count payments with a non-null transaction ID, including those with unknown amounts."""
    return F.count("transaction_id").alias("transaction_count")


def sum_amounts(**amounts: str) -> list[Column]:
    """Return an aliased monetary sum for each ``name=column`` argument."""
    return [total(column).alias(name) for name, column in amounts.items()]


def payment_category_counts(paid: str) -> list[Column]:
    """Return counts of free, discounted and cash payments."""
    return [
        F.count_if(F.col(paid) == 0).alias("free_transactions"),
        F.count("discount_code").alias("discounted_transactions"),
        F.count_if(is_cash()).alias("cash_transactions"),
    ]


def payments_per_space() -> Column:
    """Return the daily payment count as a percentage of site capacity. Spaces are reused, so it can exceed 100."""
    return percent(F.count("transaction_id"), F.col("capacity")).alias(
        "occupancy_rate_pct"
    )


def payment_method_shares() -> dict[str, Column]:
    """Return the condition for each monthly scorecard percentage.

    AMEX is matched on the acquirer, so its share is 0 for providers that never route to it.
    """
    return {
        "cash_pct": is_cash(),
        "amex_pct": F.col("acquirer") == AMEX,
        "discounted_pct": F.col("discount_code").isNotNull(),
    }


def with_share_of_site(counts: DataFrame) -> DataFrame:
    """Add each row's percentage of its site's transactions, or null if the site is unmapped."""
    site_total = F.sum("transaction_count").over(Window.partitionBy(SITE))
    share = F.when(
        F.col(SITE).isNotNull(), percent(F.col("transaction_count"), site_total)
    )
    return counts.withColumn("pct_of_site_transactions", share)


def _with_site_daily_totals(days: DataFrame) -> DataFrame:
    """Add site-wide daily revenue and transaction totals to rows at the day, site and provider grain.

    Only the first provider's row for each site and day gets the totals, to avoid double counting.
    """
    month_window = Window.partitionBy("month_label", SITE)
    day_window = month_window.orderBy("_date").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_first = (
        (F.col("provider") == F.min("provider").over(day_window))
        & F.col(SITE).isNotNull()
        & F.col("_date").isNotNull()
    )
    return days.withColumns(
        {
            "_day_revenue": F.when(is_first, F.sum("_paid").over(day_window)),
            "_day_transactions": F.when(
                is_first, F.sum("_transactions").over(day_window)
            ),
        }
    )


def _daily_profile() -> list[Column]:
    """Return a site's daily peaks and averages, aggregated per provider and month, then windowed across providers."""
    month_window = Window.partitionBy("month_label", SITE)

    def peak(column: str) -> Column:
        return F.max(F.max(column)).over(month_window)

    def average(column: str, scale: int) -> Column:
        return ratio(
            F.sum(F.sum(column)).over(month_window),
            F.sum(F.count(column)).over(month_window),
            scale,
        )

    return [
        round_to_pence(peak("_day_revenue")).alias("peak_daily_revenue"),
        peak("_day_transactions").alias("peak_daily_transactions"),
        average("_day_revenue", 2).alias("avg_daily_revenue"),
        average("_day_transactions", 1).alias("avg_daily_transactions"),
    ]


def daily_aggregates(
    paid: str,
    sums: Mapping[str, str],
    means: Mapping[str, tuple[Column, int]],
    shares: Mapping[str, Column],
) -> list[Column]:
    """Return the daily aggregates that :func:`build_monthly_scorecard` needs, aliased with a leading underscore."""
    return [
        F.count("transaction_id").alias("_transactions"),
        *sum_amounts(
            _paid=paid, **{f"_{name}": column for name, column in sums.items()}
        ),
        *(F.sum(value).alias(f"_{name}") for name, (value, _) in means.items()),
        *(F.count(value).alias(f"_{name}_rows") for name, (value, _) in means.items()),
        *(
            F.count_if(condition).alias(f"_{name}")
            for name, condition in shares.items()
        ),
    ]


def build_monthly_scorecard(
    payments: DataFrame,
    *,
    keys: Sequence[str],
    date: Column,
    paid: str,
    sums: Mapping[str, str],
    means: Mapping[str, tuple[Column, int]],
    shares: Mapping[str, Column],
    label: str | None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Build one row per month, site and provider with totals, means, shares and the site's daily profile.

    Payments are scanned once and aggregated by day. Both monthly and daily metrics derive from those aggregates.

    Args:
        sums: The column to sum for each monetary total.
        means: The expression to average and the number of decimal places for each mean.
        shares: The condition to count for each percentage of the month's transactions.
        label: If set, treat all payments as one period with this name instead of grouping by calendar month.
        days: Optional precomputed :func:`daily_aggregates` of the payments, grouped by ``_date`` and ``keys``.
    """
    if days is None:
        days = payments.groupBy(date.alias("_date"), *keys).agg(
            *daily_aggregates(paid, sums, means, shares)
        )
    period = month_label(F.col("_date")) if label is None else F.lit(label)
    total_transactions = F.sum("_transactions")
    scorecard = (
        _with_site_daily_totals(days.withColumn("month_label", period))
        .groupBy("month_label", *keys)
        .agg(
            total_transactions.alias("total_transactions"),
            *(total(f"_{name}").alias(name) for name in sums),
            *(
                ratio(F.sum(f"_{name}"), F.sum(f"_{name}_rows"), scale).alias(name)
                for name, (_, scale) in means.items()
            ),
            *(
                percent(F.sum(f"_{name}"), total_transactions).alias(name)
                for name in shares
            ),
            F.count("_date").alias("active_days"),
            *_daily_profile(),
        )
    )
    return scorecard.select(*scorecard.columns[1:], "month_label")


def get_top_n_per_month(scorecard: DataFrame, measure: str, n: int) -> DataFrame:
    """Return the top ``n`` scorecard rows per month by ``measure``, with their rank in ``site_rank``."""
    rank_window = Window.partitionBy("month_label").orderBy(
        F.desc_nulls_last(measure), F.asc_nulls_last(SITE), "provider"
    )
    return (
        scorecard.filter(F.col("month_label").isNotNull())
        .withColumn("site_rank", F.row_number().over(rank_window))
        .filter(F.col("site_rank") <= n)
        .orderBy("month_label", "site_rank")
    )
