"""The six business reports built from unified payments.

Payments with no site, date or method form their own groups and are never dropped, so all six
reports reconcile to the same transaction count and total amount. Output is unordered, because
sorting is only worth the cost at display time.

Reports built together can roll up shared, pre-aggregated ``subtotals`` instead of re-aggregating the payments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import sum_counts, mean, percent, ratio, total
from baytally.functions.payment import business_date, stay_minutes
from baytally.functions.text import discount_label
from baytally.operators import report_parts as parts
from baytally.operators.rows import null_safe_join

_SITE_AND_PROVIDER = (
    "canonical_site_id",
    "site_name",
    "city",
    "capacity",
    "site_type",
    "provider",
)
_AMOUNT_COLUMNS = (
    *("gross_charge", "discount_amount", "discounted_gross", "amount_paid"),
    *("vat_amount", "net_charge", "net_amount_paid"),
)

# All payment columns read by the six reports.
INPUT_COLUMNS = (
    *_SITE_AND_PROVIDER,
    *(
        "transaction_id",
        "transaction_time",
        "vrm",
        "duration_minutes",
        "paid_duration_minutes",
    ),
    *("payment_method", "psp", "acquirer", "discount_code", "product_id"),
    *_AMOUNT_COLUMNS,
)


def _revenue_aggregates() -> list[Column]:
    return [
        parts.transaction_count(),
        *parts.sum_amounts(
            total_gross_charge="gross_charge",
            total_discounts="discount_amount",
            total_discounted_gross="discounted_gross",
            total_vat="vat_amount",
            total_net_paid="net_amount_paid",
            total_amount_paid="amount_paid",
        ),
        mean("gross_charge", 2).alias("avg_gross_charge"),
        mean(stay_minutes(), 1).alias("avg_duration_minutes"),
        *parts.payment_category_counts("amount_paid"),
    ]


def _scorecard_measures() -> dict:
    return {
        "paid": "amount_paid",
        "sums": {
            "total_gross_charge": "gross_charge",
            "total_discounts": "discount_amount",
            "total_vat": "vat_amount",
            "total_net_paid": "net_amount_paid",
            "total_amount_paid": "amount_paid",
        },
        "means": {
            "avg_gross_charge": (F.col("gross_charge"), 2),
            "avg_duration_minutes": (stay_minutes(), 1),
        },
        "shares": parts.payment_method_shares()
        | {"vrm_capture_pct": F.col("vrm").isNotNull()},
    }


def site_days(payments: DataFrame) -> DataFrame:
    """Build ``subtotals`` by day, site and provider for :func:`revenue_by_site` and :func:`monthly_summary`."""
    grouped = payments.groupBy(business_date().alias("_date"), *_SITE_AND_PROVIDER)
    return grouped.agg(
        *_revenue_aggregates(),
        parts.payments_per_space(),
        *parts.daily_aggregates(**_scorecard_measures()),
    )


def kinds_of_sale(payments: DataFrame) -> DataFrame:
    """Build ``subtotals`` by site, provider, payment method, PSP and discount for the three all-time reports."""
    keys = (
        "canonical_site_id",
        "site_name",
        "site_type",
        "provider",
        "payment_method",
        "psp",
    )
    return payments.groupBy(*keys, "discount_code", "product_id").agg(
        parts.transaction_count(),
        F.count("amount_paid").alias("known_amounts"),
        *(F.sum(column).alias(column) for column in _AMOUNT_COLUMNS),
    )


def _resolve_aggregation_inputs(
    payments: DataFrame, subtotals: DataFrame | None
) -> tuple[DataFrame, Column, Column]:
    """Return an all-time report's source DataFrame and its transaction count and mean payment expressions."""
    if subtotals is None:
        return payments, parts.transaction_count(), mean("amount_paid", 2)
    transaction_count = sum_counts("transaction_count").alias("transaction_count")
    return (
        subtotals,
        transaction_count,
        ratio(F.sum("amount_paid"), F.sum("known_amounts"), 2),
    )


def revenue_by_site(
    payments: DataFrame, subtotals: DataFrame | None = None
) -> DataFrame:
    """Aggregate daily revenue and usage by site and provider.

    Aggregating alongside a distinct count shuffles every other measure once per plate. With ``subtotals``,
    distinct plates are counted separately and the payments are scanned only for that count.
    """
    keys = ["transaction_date", *_SITE_AND_PROVIDER]
    grouped = payments.groupBy(
        business_date().alias("transaction_date"), *_SITE_AND_PROVIDER
    )
    unique_vrms = F.count_distinct("vrm").alias("unique_vrms")
    if subtotals is None:
        return grouped.agg(
            *_revenue_aggregates(), unique_vrms, parts.payments_per_space()
        )
    daily_revenue = subtotals.withColumnRenamed("_date", "transaction_date")
    *leading_cols, last_col = (
        name for name in daily_revenue.columns if not name.startswith("_")
    )
    return null_safe_join(daily_revenue, grouped.agg(unique_vrms), keys).select(
        *leading_cols, "unique_vrms", last_col
    )


def revenue_by_acquirer(payments: DataFrame) -> DataFrame:
    """Aggregate daily revenue by PSP and acquirer. Cash payments are grouped under ``N/A``."""
    return payments.groupBy(
        business_date().alias("transaction_date"), "psp", "acquirer"
    ).agg(
        parts.transaction_count(),
        *parts.sum_amounts(
            total_gross_charge="gross_charge",
            total_vat="vat_amount",
            total_net_paid="net_amount_paid",
            total_amount_paid="amount_paid",
        ),
        mean("amount_paid", 2).alias("avg_amount_paid"),
        F.count_distinct("canonical_site_id").alias("sites_count"),
    )


def payment_method_breakdown(
    payments: DataFrame, subtotals: DataFrame | None = None
) -> DataFrame:
    """Aggregate transactions and revenue by site, provider and payment method."""
    source_df, transaction_count, mean_paid = _resolve_aggregation_inputs(
        payments, subtotals
    )
    method_totals = source_df.groupBy(
        "canonical_site_id", "site_name", "site_type", "provider", "payment_method"
    ).agg(
        transaction_count,
        *parts.sum_amounts(
            total_amount_paid="amount_paid", total_net_paid="net_amount_paid"
        ),
        mean_paid.alias("avg_amount_paid"),
    )
    return parts.with_share_of_site(method_totals)


def discount_analysis(
    payments: DataFrame, subtotals: DataFrame | None = None
) -> DataFrame:
    """Aggregate discounts granted and revenue collected by discount scheme."""
    source_df, transaction_count, mean_paid = _resolve_aggregation_inputs(
        payments, subtotals
    )
    return source_df.groupBy(
        discount_label(F.col("discount_code")).alias("discount_label"), "product_id"
    ).agg(
        transaction_count,
        *parts.sum_amounts(
            gross_value_before_discount="gross_charge",
            total_discount_gross="discount_amount",
            total_discounted_gross="discounted_gross",
            vat_collected="vat_amount",
            net_revenue_collected="net_amount_paid",
            gross_revenue_collected="amount_paid",
        ),
        mean_paid.alias("avg_amount_paid"),
        F.count_distinct("canonical_site_id").alias("sites_used_at"),
        percent(total("discount_amount"), total("gross_charge")).alias(
            "discount_pct_of_gross"
        ),
    )


def financial_summary(
    payments: DataFrame, subtotals: DataFrame | None = None
) -> DataFrame:
    """Aggregate gross, net and VAT by provider and PSP. The effective rate shows whether the VAT bases agree."""
    source_df, transaction_count, _ = _resolve_aggregation_inputs(payments, subtotals)
    return source_df.groupBy("provider", "psp").agg(
        transaction_count,
        *parts.sum_amounts(
            total_gross_charge="gross_charge",
            total_net_charge="net_charge",
            total_discount_gross="discount_amount",
            total_discounted_gross="discounted_gross",
            total_vat_collected="vat_amount",
            total_net_paid="net_amount_paid",
            total_gross_paid="amount_paid",
        ),
        percent(total("vat_amount"), total("net_amount_paid"), 2).alias(
            "effective_vat_rate_pct"
        ),
    )


def monthly_summary(
    payments: DataFrame, label: str | None = None, subtotals: DataFrame | None = None
) -> DataFrame:
    """Build a scorecard per site, provider and calendar month. With ``label``, the whole input is one period."""
    return parts.build_monthly_scorecard(
        payments,
        keys=_SITE_AND_PROVIDER,
        date=business_date(),
        label=label,
        days=subtotals,
        **_scorecard_measures(),
    )
