"""Analyses derived from the aggregated business reports rather than from individual payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import total
from baytally.functions.money import round_to_pence
from baytally.functions.times import month_label
from baytally.operators import report_parts as parts


def top_sites(monthly_summary: DataFrame, places: int = 5) -> DataFrame:
    """Return the sites with the highest charges before discount in each month."""
    return parts.get_top_n_per_month(
        monthly_summary, "total_gross_charge", places
    ).select(
        "month_label",
        "site_rank",
        "canonical_site_id",
        "site_name",
        "site_type",
        "provider",
        "total_transactions",
        "total_gross_charge",
        "total_discounts",
        "total_vat",
        "total_net_paid",
        "avg_gross_charge",
        "vrm_capture_pct",
    )


def monthly_settlement(revenue_by_acquirer: DataFrame) -> DataFrame:
    """Return the monthly amount owed by each acquirer, by payment processor."""
    return (
        revenue_by_acquirer.groupBy(
            month_label(F.col("transaction_date")).alias("month_label"),
            "acquirer",
            "psp",
        )
        .agg(
            *parts.sum_amounts(
                monthly_gross="total_gross_charge",
                monthly_vat="total_vat",
                monthly_net="total_net_paid",
                monthly_gross_paid="total_amount_paid",
            ),
            F.sum("transaction_count").alias("monthly_transactions"),
        )
        .orderBy("month_label", F.desc("monthly_gross_paid"), "acquirer", "psp")
    )


def payment_mix(payment_method_breakdown: DataFrame) -> DataFrame:
    """Aggregate transaction counts and revenue by payment method across all sites."""
    return (
        payment_method_breakdown.groupBy("payment_method")
        .agg(
            F.sum("transaction_count").alias("total_transactions"),
            *parts.sum_amounts(
                total_gross_paid="total_amount_paid", total_net_paid="total_net_paid"
            ),
        )
        .orderBy(F.desc("total_transactions"), "payment_method")
    )


def compare_periods(monthly_summary: DataFrame, earlier: str, later: str) -> DataFrame:
    """Compare gross and net revenue between two months (``yyyy-MM``) for the sites active in both.

    Columns are suffixed with the year, as in ``gross_2025``, or with year and month if the years are the same.
    """
    if earlier == later:
        raise ValueError(f"both periods are {earlier}")
    same_year = earlier[:4] == later[:4]
    earlier_suffix, later_suffix = (
        month.replace("-", "_") if same_year else month[:4]
        for month in (earlier, later)
    )

    def sum_for_month(month: str, column: str) -> Column:
        return total(F.when(F.col("month_label") == month, F.col(column)))

    gross_before = sum_for_month(earlier, "total_gross_charge")
    gross_after = sum_for_month(later, "total_gross_charge")
    return (
        monthly_summary.filter(
            F.col("month_label").isin(earlier, later)
            & F.col("canonical_site_id").isNotNull()
        )
        .groupBy("canonical_site_id", "site_name")
        .agg(
            gross_before.alias(f"gross_{earlier_suffix}"),
            gross_after.alias(f"gross_{later_suffix}"),
            round_to_pence(gross_after - gross_before).alias("gross_delta"),
            sum_for_month(earlier, "total_net_paid").alias(f"net_{earlier_suffix}"),
            sum_for_month(later, "total_net_paid").alias(f"net_{later_suffix}"),
            (
                F.bool_or(F.col("month_label") == earlier)
                & F.bool_or(F.col("month_label") == later)
            ).alias("_in_both"),
        )
        .filter("_in_both")
        .drop("_in_both")
    )


def compare_gross_and_net(financial_summary: DataFrame) -> DataFrame:
    """Return the finance team's view of the financial summary, with gross and net figures side by side."""
    return financial_summary.drop("total_discounted_gross").orderBy("provider", "psp")


def summarise_discount_impact(discount_analysis: DataFrame) -> DataFrame:
    """Reduce a legacy or current discount analysis to the columns needed to evaluate a scheme."""
    impact = discount_analysis.drop(
        "total_discounted_gross", "avg_amount_paid", "avg_charge"
    )
    return impact.orderBy(F.desc("transaction_count"), "discount_label", "product_id")


def build_period_overview(monthly_summary: DataFrame) -> DataFrame:
    """Select the headline metrics of a legacy or current monthly summary, ordered by site and month."""
    detail_cols = (
        "city",
        "capacity",
        "avg_gross_charge",
        "avg_charge_per_transaction",
        "avg_duration_minutes",
        "active_days",
        "peak_daily_transactions",
        "avg_daily_transactions",
    )
    headline_cols = [
        column
        for column in monthly_summary.columns
        if column not in ("month_label", *detail_cols)
    ]
    return monthly_summary.select("month_label", *headline_cols).orderBy(
        "canonical_site_id", "month_label", "provider"
    )
