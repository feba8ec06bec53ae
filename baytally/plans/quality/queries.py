"""Data quality checks for the cleansed payments, the raw feeds and the site map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baytally.functions.text import blank_to_null
from baytally.jobs.incremental import record_loads
from baytally.operators import cleansing_audits, feed_audits, gaps, quality, sites
from baytally.operators.rows import union_all
from baytally.plans.payments import feed_payments, site_payments, unified_payments
from baytally.sources.feeds import EASYENTRY, PARKTECH, VENDPARK
from baytally.sources.inputs import Inputs
from baytally.sources.layers import scratch_layer
from baytally.sources.scratch import Scratch


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the nine data quality rules."""
    inputs = Inputs(spark, data_dir)
    return quality.check(
        unified_payments(inputs), quality.payment_rules(inputs.vat_rate)
    )


def silver_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that violate each data quality rule, with their source file."""
    inputs = Inputs(spark, data_dir)
    return quality.violations(
        unified_payments(inputs), quality.payment_rules(inputs.vat_rate)
    )


def discount_residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the residual between the gross charge and the sum of discount and discounted price."""
    return quality.profile_discount_residuals(feed_payments(Inputs(spark, data_dir)))


def discount_residual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments where discount plus discounted price differs from the gross charge by more than a penny."""
    return quality.find_discount_mismatches(site_payments(Inputs(spark, data_dir)))


def provider_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's control totals and whether its VAT matches the applicable rate."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_provider_totals(feed_payments(inputs), inputs.vat_rate)


def silver_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and date ranges overall and by site type, payment type, provider and acquirer."""
    return quality.coverage_profile(site_payments(Inputs(spark, data_dir)))


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication, distinguishing true duplicates from ID collisions."""
    raw_df = Inputs(spark, data_dir).raw(PARKTECH)
    duplicate_id_rows = cleansing_audits.find_duplicate_id_rows(
        raw_df, PARKTECH, Scratch(spark, "rivals")
    )
    return cleansing_audits.dropped_duplicates(duplicate_id_rows, PARKTECH)


def vendpark_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net-priced feed's reported and derived VAT and paid amounts, with the drift between them."""
    return cleansing_audits.conversion_drift(
        feed_payments(Inputs(spark, data_dir), VENDPARK)
    )


def easyentry_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's raw currency strings with the parsed amounts and derived prepaid minutes."""
    inputs = Inputs(spark, data_dir)
    lookups = inputs.site_map(), inputs.tariff_bands()
    return cleansing_audits.audit_parsed_prices(
        inputs.raw(EASYENTRY), EASYENTRY, *lookups, inputs.vat_rate
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between provider-stated revenue and report revenue for each source file."""
    inputs = Inputs(spark, data_dir)
    return cleansing_audits.revenue_bridge(inputs.raw_feeds(), inputs.vat_rate)


def resent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue double-counted in the reports because a provider resent the same row."""
    inputs = Inputs(spark, data_dir)
    return cleansing_audits.resent_payments(inputs.raw_feeds(), inputs.vat_rate)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unparseable timestamp and number formats, with their frequency and first occurrence."""
    return feed_audits.profile_unparseable_values(Inputs(spark, data_dir).raw_feeds())


def upload_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each provider's revenue is uploaded within hours, days and weeks of payment."""
    return feed_audits.profile_upload_delays(feed_payments(Inputs(spark, data_dir)))


def raw_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's known data quality issues per source file."""
    return feed_audits.profile_faults(Inputs(spark, data_dir).raw_feeds())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return an audit table with each upload's payment time range and total, undated and late row counts."""
    audit_table = scratch_layer(spark, "bronze").table("audit_loads")
    record_loads(audit_table, Inputs(spark, data_dir).raw_feeds())
    return audit_table.read()


def raw_feed_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return a sample of raw rows from each feed variant, with data quality issues left intact."""
    raw_feeds = Inputs(spark, data_dir).raw_feeds()
    variants = {
        "parktech": (PARKTECH, F.lit(True)),
        "vendpark": (VENDPARK, F.lit(True)),
        "easyentry_ticket": (EASYENTRY, F.col("ticket_number") != ""),
        "easyentry_barrierless": (
            EASYENTRY,
            blank_to_null(F.col("entry_time")).isNull(),
        ),
    }
    return union_all(
        feed_audits.preview(raw_feeds[feed].filter(condition), feed, name, num_rows)
        for name, (feed, condition) in variants.items()
    )


def site_map_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site map errors that would misattribute revenue or leave payments without a capacity or tariff."""
    inputs = Inputs(spark, data_dir)
    return sites.validate_site_map(
        inputs.site_map(), inputs.tariff_bands(), inputs.providers
    )


def unmapped_site_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed site keys missing from the site map, with their unattributed revenue."""
    inputs = Inputs(spark, data_dir)
    return sites.find_unmapped_site_keys(
        site_payments(inputs), inputs.site_map(), inputs.providers
    )


def site_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a site reported no payments."""
    return gaps.find_reporting_gaps(site_payments(Inputs(spark, data_dir)))
