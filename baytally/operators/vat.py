"""VAT liability and the impact of VAT rate changes on reported totals."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import total
from baytally.functions.money import (
    RATE_TYPE,
    STANDARD_VAT_RATE,
    round_to_pence,
    vat_from_gross,
)
from baytally.functions.payment import business_date
from baytally.operators.conform import cleanse, reported_amounts
from baytally.operators.report_parts import sum_amounts
from baytally.sources.feeds import Feed

_COMPARED_TOTALS = {
    "total_gross": "gross_charge",
    "total_net_charge": "net_charge",
    "total_discounts": "discount_amount",
    "total_vat": "vat_amount",
    "total_net_paid": "net_amount_paid",
    "total_paid": "amount_paid",
}


def compute_quarterly_liability(
    payments: DataFrame, vat_rate: Decimal = STANDARD_VAT_RATE
) -> DataFrame:
    """Sum per-payment VAT by quarter and compare it with VAT calculated on the quarter's total paid."""
    vat_on_total = vat_from_gross(total("amount_paid"), vat_rate)
    return payments.groupBy(
        F.trunc(business_date(), "quarter").alias("quarter_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("vat_amount").isNull()).alias("unknown_vat_rows"),
        *sum_amounts(
            gross_paid="amount_paid", net_paid="net_amount_paid", vat_due="vat_amount"
        ),
        vat_on_total.alias("vat_on_total"),
        round_to_pence(total("vat_amount") - vat_on_total).alias("difference"),
    )


def compute_totals_by_vat_rate(
    raw_feeds: Mapping[Feed, DataFrame], vat_rates: Sequence[Decimal]
) -> DataFrame:
    """Compute each provider's cleansed totals under each VAT rate.

    The feeds are read once. Tariffs have few prices, so rates are applied only to distinct combinations of amounts.
    """
    amount_columns = reported_amounts()

    def derive_amounts(feed: Feed, vat_rate: Decimal) -> Column:
        derived = feed.basis(amount_columns, vat_rate)
        return F.struct(
            F.lit(vat_rate).cast(RATE_TYPE).alias("applied_rate"),
            *(derived[column].alias(column) for column in _COMPARED_TOTALS.values()),
        )

    unique_rates = dict.fromkeys(vat_rates)
    provider_scenarios = (
        F.when(
            F.col("provider") == feed.provider,
            F.array(*(derive_amounts(feed, rate) for rate in unique_rates)),
        )
        for feed in raw_feeds
    )
    return (
        cleanse(raw_feeds)
        .groupBy("provider", *amount_columns)
        .count()
        .select("provider", "count", F.inline(F.coalesce(*provider_scenarios)))
        .groupBy("applied_rate", "provider")
        .agg(
            *(
                total(F.col(column) * F.col("count")).alias(name)
                for name, column in _COMPARED_TOTALS.items()
            )
        )
    )
