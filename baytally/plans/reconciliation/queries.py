"""Queries that reconcile payments with settlements and cash collections, and find double or missing charges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from baytally.operators import cash, gaps, settlement, vehicles
from baytally.plans.payments import feed_payments, site_payments
from baytally.sources.inputs import Inputs


def settlement_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily card revenue with the acquirers' settlement files."""
    inputs = Inputs(spark, data_dir)
    return settlement.reconcile_days(feed_payments(inputs), inputs.settlement_lines())


def settlement_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to settlement lines by processor reference and classify each reconciliation break."""
    inputs = Inputs(spark, data_dir)
    return settlement.match_references(feed_payments(inputs), inputs.settlement_lines())


def unsettled_ageing(
    spark: SparkSession, data_dir: str, closing_date: date = date(2026, 3, 31)
) -> DataFrame:
    """Return unsettled card amounts as of the closing date, by acquirer and age."""
    inputs = Inputs(spark, data_dir)
    return settlement.age_unsettled(
        feed_payments(inputs), inputs.settlement_lines(), closing_date
    )


def acquirer_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payouts, fees and settlement delay by acquirer and merchant account."""
    return settlement.summarise_payouts(Inputs(spark, data_dir).settlement_lines())


def site_card_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of card fees, refunds and chargebacks for each site."""
    inputs = Inputs(spark, data_dir)
    return settlement.compute_card_costs_by_site(
        site_payments(inputs), inputs.settlement_lines()
    )


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cash payments with the amount counted at each collection."""
    inputs = Inputs(spark, data_dir)
    return cash.reconcile_cash(site_payments(inputs), inputs.cash_collections())


def double_charged_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that were paid for more than once under different IDs."""
    return vehicles.find_double_charged_stays(site_payments(Inputs(spark, data_dir)))


def ticket_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in barrier ticket numbers, which indicate issued tickets with no matching payment."""
    inputs = Inputs(spark, data_dir)
    ticket_providers = (
        provider for provider in inputs.providers if provider.issues_tickets
    )
    return gaps.find_ticket_gaps(site_payments(inputs, *ticket_providers))
