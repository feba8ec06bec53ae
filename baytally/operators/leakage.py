"""Revenue leakage analysis: undercharging and overcharging relative to the operator's tariffs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import percent, total_or_zero
from baytally.functions.money import PENNY, zero_if_null
from baytally.functions.payment import business_date, is_barrierless
from baytally.functions.times import month_label
from baytally.operators.rows import union_all
from baytally.operators.tariffs import with_band, with_nearest_price

_MISPRICING_INPUT_COLUMNS = (
    "site_key",
    "site_type",
    "duration_minutes",
    "gross_charge",
    "amount_paid",
    "expected_paid",
    "difference",
)


def summarise_monthly_mispricing(
    priced_dfs: Iterable[DataFrame], tariff_bands: DataFrame
) -> DataFrame:
    """Classify payments against the tariff and aggregate counts and amounts by site and month.

    ``priced_dfs`` hold payments with their gross or net price. Each payment gets the first matching category:

    - ``refund``: the charge or payment is negative; the amount is what was refunded.
    - ``unknown``: the charge or payment is missing; the amount is the expected price, if there is one.
    - ``off_tariff``: a prepaid sale at a price not in its tariff; shortfall and excess are against the nearest price.
    - ``unpriceable``: there is no tariff, or the duration is missing or negative; the amount is what was paid.
    - ``undercharged`` or ``overcharged``: the difference exceeds a penny; the amount is that difference.
    - ``correct``: all remaining payments.
    """
    charge = F.col("gross_charge")
    paid = F.col("amount_paid")
    difference = F.col("difference")
    month = F.trunc(business_date(), "month").alias("month")
    stays = union_all(
        df.select(month, "canonical_site_id", *_MISPRICING_INPUT_COLUMNS)
        for df in priced_dfs
    )
    expected = F.when(F.zeroifnull("duration_minutes") >= 0, F.col("expected_paid"))
    nearest_price_diff = charge - F.col("nearest_price")
    rules = {
        "refund": (paid < 0) | (charge < 0),
        "unknown": charge.isNull()
        | F.when(expected.isNull(), paid.isNull()).otherwise(difference.isNull()),
        "off_tariff": is_barrierless() & expected.isNull() & (nearest_price_diff != 0),
        "unpriceable": expected.isNull(),
        "undercharged": difference < F.lit(-PENNY),
        "overcharged": difference > F.lit(PENNY),
        "correct": F.lit(True),
    }
    amounts = {
        "refund_amount": ("refund", F.abs(paid)),
        "unknown_amount": ("unknown", expected),
        "off_tariff_shortfall": (
            "off_tariff",
            F.greatest(-nearest_price_diff, F.lit(0)),
        ),
        "off_tariff_excess": ("off_tariff", F.greatest(nearest_price_diff, F.lit(0))),
        "unpriceable_amount": ("unpriceable", paid),
        "undercharged_amount": ("undercharged", -difference),
        "overcharged_amount": ("overcharged", difference),
    }
    category = F.col("kind")
    first_match = F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    classified = with_nearest_price(stays, tariff_bands).withColumn("kind", first_match)
    monthly_totals = classified.groupBy("month", "canonical_site_id").agg(
        F.count("*").alias("payments"),
        total_or_zero(F.when(category != "refund", expected)).alias("expected_paid"),
        *(F.count_if(category == name).alias(f"{name}_payments") for name in rules),
        *(
            total_or_zero(F.when(category == name, amount)).alias(column)
            for column, (name, amount) in amounts.items()
        ),
    )
    return monthly_totals.select(
        month_label(F.col("month")).alias("month_label"), *monthly_totals.columns[1:]
    )


def audit_discount_codes(payments: DataFrame, schemes: DataFrame) -> DataFrame:
    """Aggregate discounts by code and product, validate them against the schemes, and flag unused schemes."""
    code = F.col("discount_code")
    usage = (
        payments.filter(code.isNotNull() | (F.col("discount_amount") != 0))
        .groupBy(code, "product_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("discount_amount").alias("total_discount"),
        )
    )
    status = (
        F.when(F.col("payments").isNull(), "UNUSED")
        .when(code.isNull(), "NO_CODE")
        .when(F.col("scheme_product_id").isNull(), "UNKNOWN_CODE")
        .when(F.equal_null("product_id", "scheme_product_id"), "VALID")
        .otherwise("WRONG_PRODUCT")
    )
    scheme_products = schemes.select(
        code, F.col("product_id").alias("scheme_product_id")
    )
    return usage.join(scheme_products, "discount_code", "full").select(
        code,
        "product_id",
        "scheme_product_id",
        status.alias("status"),
        F.zeroifnull("payments").alias("payments"),
        zero_if_null(F.col("total_discount")).alias("total_discount"),
    )


def compute_grace_period_cost(
    payments: DataFrame, tariff_bands: DataFrame, grace_minutes: int
) -> DataFrame:
    """Compute the revenue each site would lose, at tariff prices, with a grace period before the next band applies."""
    minutes = F.col("duration_minutes")
    baseline = with_band(payments, tariff_bands, minutes).select(
        "canonical_site_id",
        "site_key",
        minutes,
        F.col("tariff_price").alias("price_now"),
    )
    saving = F.col("price_now") - F.col("tariff_price")
    return (
        with_band(
            baseline.filter(F.col("price_now").isNotNull()),
            tariff_bands,
            minutes - grace_minutes,
        )
        .groupBy("canonical_site_id")
        .agg(
            F.count("*").alias("priced_stays"),
            F.count_if(saving > 0).alias("cheaper_stays"),
            total_or_zero("price_now").alias("tariff_value"),
            total_or_zero(saving).alias("cost"),
            percent(total_or_zero(saving), total_or_zero("price_now"), 2).alias(
                "cost_pct"
            ),
        )
    )
