"""Queries that compare actual payments with those expected under the tariff, discount, routing and VAT rules."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.operators import leakage, pricing, tariffs, vat
from baytally.plans.payments import feed_payments, site_payments, unified_payments
from baytally.sources.feeds import Feed
from baytally.sources.inputs import Inputs
from baytally.sources.stored_payments import Provider


def _get_gross_priced_payments(inputs: Inputs) -> DataFrame:
    return unified_payments(
        inputs, *(provider for provider in inputs.providers if not provider.prices_net)
    )


def _get_net_pricing_providers(inputs: Inputs) -> list[Feed | Provider]:
    return [provider for provider in inputs.providers if provider.prices_net]


def _get_pricing_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame, Decimal]:
    return inputs.tariff_bands(), inputs.discount_schemes(), inputs.vat_rate


def rate_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each stay with a measured duration using its site's tariff, and compare with the gross charge."""
    inputs = Inputs(spark, data_dir)
    return pricing.rate_stays(feed_payments(inputs), inputs.tariff_bands())


def price_gross_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected discount, VAT and amount due with actual payments for VAT-inclusive providers."""
    inputs = Inputs(spark, data_dir)
    return pricing.price_gross(
        _get_gross_priced_payments(inputs), *_get_pricing_inputs(inputs)
    )


def price_net_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected discount, VAT and amount due with reported payments for VAT-exclusive providers."""
    inputs = Inputs(spark, data_dir)
    return pricing.price_net(
        feed_payments(inputs, *_get_net_pricing_providers(inputs)),
        *_get_pricing_inputs(inputs)
    )


def pricing_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly under- and overcharges against list prices by site, on each provider's gross or net basis."""
    inputs = Inputs(spark, data_dir)
    gross_priced = pricing.with_gross_price(
        _get_gross_priced_payments(inputs), *_get_pricing_inputs(inputs)
    )
    net_priced = pricing.with_net_price(
        site_payments(inputs, *_get_net_pricing_providers(inputs)),
        *_get_pricing_inputs(inputs)
    )
    return leakage.summarise_monthly_mispricing(
        [gross_priced, net_priced], inputs.tariff_bands()
    )


def discount_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unused schemes and discounts with an unknown code, a mismatched product or no code."""
    inputs = Inputs(spark, data_dir)
    return leakage.audit_discount_codes(
        feed_payments(inputs), inputs.discount_schemes()
    )


def grace_period_cost(
    spark: SparkSession, data_dir: str, grace_minutes: int = 10
) -> DataFrame:
    """Compute the revenue each site would lose if every tariff band were extended by a grace period."""
    inputs = Inputs(spark, data_dir)
    return leakage.compute_grace_period_cost(
        site_payments(inputs), inputs.tariff_bands(), grace_minutes
    )


def payment_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payments by actual and expected processor and acquirer."""
    inputs = Inputs(spark, data_dir)
    return pricing.audit_routing(feed_payments(inputs), inputs.payment_routes())


def prepaid_stay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duration of each prepaid stay from the tariff band purchased."""
    inputs = Inputs(spark, data_dir)
    prepaid_providers = (
        provider for provider in inputs.providers if provider.sells_prepaid
    )
    return tariffs.estimate_prepaid_stays(
        site_payments(inputs, *prepaid_providers), inputs.tariff_bands()
    )


def payment_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments not made shortly before exit, or made outside a barrierless site's opening hours."""
    return pricing.audit_payment_times(site_payments(Inputs(spark, data_dir)))


def tariff_band_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stay counts and revenue by tariff band."""
    inputs = Inputs(spark, data_dir)
    return tariffs.summarise_band_usage(unified_payments(inputs), inputs.tariff_bands())


def vat_rate_change(
    spark: SparkSession,
    data_dir: str,
    vat_rates: Sequence[Decimal] = (STANDARD_VAT_RATE, Decimal("0.175")),
) -> DataFrame:
    """Compute provider totals at each of the given VAT rates."""
    return vat.compute_totals_by_vat_rate(
        Inputs(spark, data_dir).raw_feeds(), vat_rates
    )


def vat_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly VAT liability and the number of payments with unknown VAT."""
    inputs = Inputs(spark, data_dir)
    return vat.compute_quarterly_liability(feed_payments(inputs), inputs.vat_rate)
