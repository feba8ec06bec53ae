"""Queries that build, store and analyse the business reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baytally.jobs.incremental import refresh_monthly_summary
from baytally.jobs.reporting import MONTHLY_SUMMARY, build_gold, report_totals
from baytally.operators import insights, reports, trends
from baytally.operators.conform import cleanse, enrich
from baytally.plans.payments import (
    feed_payments,
    merge_uploads,
    get_or_build_report,
    site_payments,
    unified_payments,
)
from baytally.sources.feeds import CURRENT
from baytally.sources.inputs import Inputs
from baytally.sources.layers import scratch_layer
from baytally.sources.scratch import Scratch
from baytally.sources.stored_payments import UNIFIED_TABLE

# Date of the last accounting close. Uploads on or after this date are treated as new.
LAST_CLOSE = date(2026, 3, 1)


def gold_revenue_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and usage for each site."""
    report = get_or_build_report(Inputs(spark, data_dir), "gold_revenue_by_site")
    return report.orderBy("transaction_date", "canonical_site_id", "provider")


def gold_revenue_by_acquirer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment volume by processor and acquirer."""
    report = get_or_build_report(
        Inputs(spark, data_dir), "gold_revenue_by_acquirer", site_payments
    )
    return report.orderBy("transaction_date", "acquirer", "psp")


def gold_payment_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and revenue by site and payment method, with each method's share."""
    report = get_or_build_report(
        Inputs(spark, data_dir), "gold_payment_method_breakdown", site_payments
    )
    return report.orderBy(
        "canonical_site_id", "transaction_count", "provider", "payment_method"
    )


def gold_discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each discount scheme."""
    report = get_or_build_report(
        Inputs(spark, data_dir), "gold_discount_analysis", site_payments
    )
    return report.orderBy(F.desc("transaction_count"), "discount_label", "product_id")


def gold_financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, net, VAT and discount totals by provider and processor, with the effective VAT rate."""
    report = get_or_build_report(
        Inputs(spark, data_dir), "gold_financial_summary", feed_payments
    )
    return report.orderBy("provider", "psp")


def gold_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly summary metrics for each site."""
    report = get_or_build_report(Inputs(spark, data_dir), MONTHLY_SUMMARY)
    return report.orderBy("month_label", "canonical_site_id", "provider")


def whole_period_summary(
    spark: SparkSession, data_dir: str, label: str = "all"
) -> DataFrame:
    """Return summary metrics for each site, treating all loaded data as a single period."""
    report = reports.monthly_summary(unified_payments(Inputs(spark, data_dir)), label)
    return report.orderBy("canonical_site_id", "provider")


def top_sites(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top sites by gross charges for each month."""
    return insights.top_sites(
        get_or_build_report(Inputs(spark, data_dir), MONTHLY_SUMMARY, site_payments),
        places,
    )


def monthly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly settlement amount due from each acquirer."""
    return insights.monthly_settlement(
        get_or_build_report(
            Inputs(spark, data_dir), "gold_revenue_by_acquirer", feed_payments
        )
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and revenue by payment method across all sites."""
    return insights.payment_mix(
        get_or_build_report(
            Inputs(spark, data_dir), "gold_payment_method_breakdown", feed_payments
        )
    )


def period_comparison(
    spark: SparkSession, data_dir: str, earlier: str = "2025-03", later: str = "2026-03"
) -> DataFrame:
    """Compare each site's gross and net revenue between two months."""
    return insights.compare_periods(
        get_or_build_report(Inputs(spark, data_dir), MONTHLY_SUMMARY, site_payments),
        earlier,
        later,
    )


def gross_versus_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's gross amounts with the net amounts used for accounting."""
    return insights.compare_gross_and_net(gold_financial_summary(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and post-discount revenue of each discount scheme, most used first."""
    return insights.summarise_discount_impact(gold_discount_analysis(spark, data_dir))


def period_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's key metrics in month order."""
    return insights.build_period_overview(gold_monthly_summary(spark, data_dir))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports in a scratch gold layer and return their totals, which must match across reports."""
    payments = unified_payments(Inputs(spark, data_dir))
    gold = scratch_layer(spark, "gold")
    with Scratch(spark, "payments") as scratch:
        build_gold(scratch.materialise(payments.select(*reports.INPUT_COLUMNS)), gold)
    return report_totals(gold)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, closing_date: date = LAST_CLOSE
) -> DataFrame:
    """Build the monthly summary as of the closing date, refresh it incrementally with later uploads and return it."""
    inputs = Inputs(spark, data_dir)
    payments_table = scratch_layer(spark, "silver").table(UNIFIED_TABLE)
    summary_table = scratch_layer(spark, "gold").table(MONTHLY_SUMMARY)
    for since, until in ((None, closing_date), (closing_date, None)):
        merge_uploads(inputs, payments_table, since, until)
        refresh_monthly_summary(payments_table, summary_table)
    return summary_table.read()


def revenue_restatement(
    spark: SparkSession, data_dir: str, closing_date: date = LAST_CLOSE
) -> DataFrame:
    """Find daily site revenue figures that were published at the closing date and restated by later uploads."""
    inputs = Inputs(spark, data_dir)
    payments_table = scratch_layer(spark, "silver").table(UNIFIED_TABLE)
    site_map = inputs.site_map()
    tariff_bands = inputs.tariff_bands()
    for until in (closing_date, None):
        snapshot = enrich(
            cleanse(inputs.received(None, until), inputs.vat_rate),
            CURRENT.feeds,
            site_map,
            tariff_bands,
        )
        payments_table.replace(snapshot.select(*CURRENT.payment_columns))
    return trends.find_revenue_restatements(
        payments_table.read(version=0), payments_table.read(version=1), closing_date
    )
