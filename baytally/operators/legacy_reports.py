"""Reports over legacy payments, which have one charge, no VAT and no payment time, and so use the entry date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import mean, total
from baytally.functions.payment import business_date
from baytally.functions.text import discount_label
from baytally.functions.times import month_label, utc_date
from baytally.operators import report_parts as parts

_SITE_AND_PROVIDER = ("canonical_site_id", "site_name", "city", "capacity", "provider")


def _entry_date() -> Column:
    return utc_date(F.col("entry_timestamp"))


def _revenue_aggregates(revenue_alias: str = "total_revenue") -> list[Column]:
    return [
        parts.transaction_count(),
        total("charge_amount").alias(revenue_alias),
        mean("charge_amount", 2).alias("avg_charge"),
    ]


def revenue_by_site(payments: DataFrame) -> DataFrame:
    """Aggregate daily revenue and usage metrics by site."""
    return payments.groupBy(
        _entry_date().alias("transaction_date"), *_SITE_AND_PROVIDER
    ).agg(
        *_revenue_aggregates(),
        mean("duration_minutes", 1).alias("avg_duration_minutes"),
        *parts.payment_category_counts("charge_amount"),
        parts.payments_per_space(),
    )


def revenue_by_acquirer(payments: DataFrame) -> DataFrame:
    """Aggregate daily revenue by payment processor and acquirer."""
    return payments.groupBy(
        _entry_date().alias("transaction_date"), "psp", "acquirer"
    ).agg(
        *_revenue_aggregates(),
        F.count_distinct("canonical_site_id").alias("sites_count"),
    )


def payment_breakdown(payments: DataFrame) -> DataFrame:
    """Break down each site's transactions and revenue by payment method."""
    methods = payments.groupBy(
        "canonical_site_id", "site_name", "provider", "payment_method"
    ).agg(*_revenue_aggregates())
    return parts.with_share_of_site(methods)


def discount_analysis(payments: DataFrame) -> DataFrame:
    """Aggregate revenue and stay duration by discount scheme."""
    return payments.groupBy(
        discount_label(F.col("discount_code")).alias("discount_label"), "product_id"
    ).agg(
        *_revenue_aggregates("revenue_collected"),
        mean("duration_minutes", 1).alias("avg_duration_minutes"),
        F.count_distinct("canonical_site_id").alias("sites_used_at"),
    )


def monthly_summary(payments: DataFrame, label: str | None = None) -> DataFrame:
    """Build a scorecard per site and calendar month. With ``label``, the whole input is treated as one period."""
    return parts.build_monthly_scorecard(
        payments,
        keys=_SITE_AND_PROVIDER,
        date=_entry_date(),
        paid="charge_amount",
        sums={"total_revenue": "charge_amount"},
        means={
            "avg_charge_per_transaction": (F.col("charge_amount"), 2),
            "avg_duration_minutes": (F.col("duration_minutes"), 1),
        },
        shares=parts.payment_method_shares(),
        label=label,
    )


def top_sites(summary: DataFrame, places: int = 5) -> DataFrame:
    """Return the sites with the highest revenue in each month of a :func:`monthly_summary`."""
    return parts.get_top_n_per_month(summary, "total_revenue", places).select(
        "month_label",
        "site_rank",
        "canonical_site_id",
        "site_name",
        "provider",
        "total_transactions",
        "total_revenue",
        "avg_charge_per_transaction",
        "avg_duration_minutes",
    )


def monthly_settlement(daily_revenue: DataFrame) -> DataFrame:
    """What each acquirer owes for each month of a :func:`revenue_by_acquirer` report."""
    return (
        daily_revenue.groupBy(
            month_label(F.col("transaction_date")).alias("month_label"),
            "acquirer",
            "psp",
        )
        .agg(
            total("total_revenue").alias("monthly_revenue"),
            F.sum("transaction_count").alias("monthly_transactions"),
        )
        .orderBy("month_label", F.desc("monthly_revenue"), "acquirer", "psp")
    )


def payment_mix(breakdown: DataFrame) -> DataFrame:
    """Aggregate a :func:`payment_breakdown` across all sites."""
    return (
        breakdown.groupBy("payment_method")
        .agg(
            F.sum("transaction_count").alias("total_transactions"),
            total("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("total_transactions"), "payment_method")
    )


def build_revenue_history(
    legacy_payments: DataFrame, current_payments: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by site across the legacy and current schemas, using each one's date and amount."""

    def align_schema(
        payments: DataFrame, date: Column, amount_col: str, is_legacy: bool
    ) -> DataFrame:
        return payments.select(
            F.trunc(date, "month").alias("month"),
            "canonical_site_id",
            F.col("transaction_id").isNotNull().alias("has_id"),
            F.col(amount_col).alias("paid"),
            F.lit(is_legacy).alias("is_legacy"),
        )

    monthly_totals = (
        align_schema(legacy_payments, _entry_date(), "charge_amount", True)
        .unionByName(
            align_schema(current_payments, business_date(), "amount_paid", False)
        )
        .groupBy("month", "canonical_site_id")
        .agg(
            F.count_if(F.col("has_id") & F.col("is_legacy")).alias(
                "legacy_transactions"
            ),
            F.count_if(F.col("has_id") & ~F.col("is_legacy")).alias(
                "current_transactions"
            ),
            total("paid").alias("revenue"),
            F.count_if(F.col("paid").isNull()).alias("unknown_amounts"),
        )
    )
    return monthly_totals.select(
        month_label(F.col("month")).alias("month_label"), *monthly_totals.columns[1:]
    )
