"""Cleansing and reporting jobs, reports and audits for the legacy feed layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baytally.jobs.cleansing import build_silver
from baytally.jobs.incremental import backfill_history
from baytally.jobs.reporting import build_gold, report_totals
from baytally.operators import insights, legacy_reports, pricing, quality
from baytally.plans.payments import feed_payments, get_or_build_report, site_payments
from baytally.sources.feeds import LEGACY
from baytally.sources.inputs import Inputs
from baytally.sources.layers import scratch_layer
from baytally.sources.scratch import Scratch
from baytally.sources.stored_payments import UNIFIED_TABLE


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_payments(Inputs(spark, data_dir, LEGACY))


def legacy_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the legacy feeds into a scratch silver layer and return the unified payments."""
    inputs = Inputs(spark, data_dir, LEGACY)
    silver = scratch_layer(spark, "legacy_silver")
    build_silver(inputs.raw_feeds(), inputs.site_map(), None, silver, generation=LEGACY)
    return silver.table(UNIFIED_TABLE).read().select(*LEGACY.payment_columns)


def legacy_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy reports in a scratch gold layer and return each report's totals."""
    payments = _payments(spark, data_dir)
    gold = scratch_layer(spark, "legacy_gold")
    with Scratch(spark, "payments") as scratch:
        build_gold(
            scratch.materialise(payments.select(*LEGACY.payment_columns)), gold, LEGACY
        )
    return report_totals(gold, LEGACY).withColumnRenamed("amount_paid", "revenue")


def legacy_revenue_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and usage by site and entry date."""
    report = get_or_build_report(
        Inputs(spark, data_dir, LEGACY), "legacy_revenue_by_site"
    )
    return report.orderBy("transaction_date", "canonical_site_id", "provider")


def legacy_revenue_by_acquirer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment volume by processor and acquirer."""
    report = get_or_build_report(
        Inputs(spark, data_dir, LEGACY), "legacy_revenue_by_acquirer"
    )
    return report.orderBy("transaction_date", "psp", "acquirer")


def legacy_payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method breakdown for each site."""
    report = get_or_build_report(
        Inputs(spark, data_dir, LEGACY), "legacy_payment_breakdown"
    )
    return report.orderBy(
        "canonical_site_id", "transaction_count", "provider", "payment_method"
    )


def legacy_discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and stay duration by discount scheme."""
    report = get_or_build_report(
        Inputs(spark, data_dir, LEGACY), "legacy_discount_analysis"
    )
    return report.orderBy(F.desc("transaction_count"), "discount_label", "product_id")


def legacy_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly summary metrics for each site."""
    report = get_or_build_report(
        Inputs(spark, data_dir, LEGACY), "legacy_monthly_summary"
    )
    return report.orderBy("month_label", "canonical_site_id", "provider")


def legacy_top_sites(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top sites by revenue for each month."""
    return legacy_reports.top_sites(legacy_monthly_summary(spark, data_dir), places)


def legacy_monthly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly settlement amount due from each acquirer."""
    report = get_or_build_report(
        Inputs(spark, data_dir, LEGACY), "legacy_revenue_by_acquirer", feed_payments
    )
    return legacy_reports.monthly_settlement(report)


def legacy_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and revenue by payment method across all sites."""
    report = get_or_build_report(
        Inputs(spark, data_dir, LEGACY), "legacy_payment_breakdown", feed_payments
    )
    return legacy_reports.payment_mix(report)


def legacy_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-discount revenue by discount scheme, most used first."""
    return insights.summarise_discount_impact(legacy_discount_analysis(spark, data_dir))


def legacy_period_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's key metrics in month order."""
    return insights.build_period_overview(legacy_monthly_summary(spark, data_dir))


def legacy_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the five legacy data quality rules."""
    return quality.check(_payments(spark, data_dir), quality.legacy_rules())


def legacy_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and date ranges overall, by provider and by acquirer."""
    return quality.legacy_coverage_profile(
        feed_payments(Inputs(spark, data_dir, LEGACY))
    )


def legacy_concession_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stay's charge with its price under the tariffs, discount schemes and disabled-badge concession."""
    inputs = Inputs(spark, data_dir, LEGACY)
    return pricing.audit_concessions(
        feed_payments(inputs), inputs.tariff_bands(), inputs.discount_schemes()
    )


def legacy_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly site revenue from the legacy and current feeds into one history table and return it."""
    history = scratch_layer(spark, "gold").table("site_revenue_history")
    backfill_history(
        history, _payments(spark, data_dir), site_payments(Inputs(spark, data_dir))
    )
    return history.read()
