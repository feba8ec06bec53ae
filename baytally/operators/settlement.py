"""Reconcile card payments against acquirer settlement lines.

A large share of rows on both sides can contain error text instead of a processor reference. Both sides are
therefore aggregated before matching, so a skewed reference cannot cause join fan-out or overload one task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import sum_counts, percent, total, total_or_zero
from baytally.functions.money import PENNY, round_to_pence
from baytally.functions.payment import business_date
from baytally.functions.text import NOT_APPLICABLE
from baytally.functions.times import month_label
from baytally.operators.rows import null_safe_join, disable_broadcast

# Number of days an acquirer has to settle a payment.
SETTLEMENT_TERM_DAYS = 7
# Inclusive upper bounds, in days, of the ageing report bands. The last band is open-ended.
AGE_BAND_LIMITS = (7, 30, 90)

CARD_PAYMENT_KEY = ("provider", "psp_reference", "transaction_time", "amount_paid")


def _is_sale() -> Column:
    return F.col("line_type").eqNullSafe("SALE")


def _has_acquirer() -> Column:
    """Match all non-cash payments. A payment with an unknown acquirer is still expected to settle."""
    return ~F.col("acquirer").eqNullSafe(NOT_APPLICABLE)


def _has_reference() -> Column:
    return ~F.col("psp_reference").isin("", NOT_APPLICABLE)


def reconcile_days(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile card payments against settlement lines by transaction date, processor and acquirer."""
    group_keys = ("transaction_date", "psp", "acquirer")
    card_payments = payments.filter(_has_acquirer()).select(
        business_date().alias("transaction_date"),
        "psp",
        "acquirer",
        "provider",
        "transaction_id",
        "amount_paid",
    )
    combined = card_payments.unionByName(
        lines.select(*group_keys, "amount", "fee"), allowMissingColumns=True
    )
    payment_count = F.count("provider")
    line_count = F.count("*") - payment_count
    difference = round_to_pence(total_or_zero("amount") - total_or_zero("amount_paid"))
    status = (
        F.when(line_count == 0, "NOT_SETTLED")
        .when(payment_count == 0, "NOT_EXPECTED")
        .when(difference == 0, "BALANCED")
        .otherwise("DIFFERS")
    )
    return combined.groupBy(*group_keys).agg(
        F.count("transaction_id").alias("expected_transactions"),
        total_or_zero("amount_paid").alias("expected_amount"),
        line_count.alias("settled_lines"),
        total_or_zero("amount").alias("settled_amount"),
        total_or_zero("fee").alias("fees"),
        difference.alias("difference"),
        status.alias("status"),
    )


def match_references(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare paid and settled amounts for each processor reference and assign a reconciliation status."""
    combined = payments.select(
        "psp_reference", "amount_paid", F.lit(True).alias("_is_payment")
    ).unionByName(
        lines.select("psp_reference", "amount", "settlement_date"),
        allowMissingColumns=True,
    )
    reference_totals = (
        combined.filter(_has_reference())
        .groupBy("psp_reference")
        .agg(
            F.count("_is_payment").alias("payments"),
            total("amount_paid").alias("paid_amount"),
            (F.count("*") - F.count("_is_payment")).alias("settled_lines"),
            total("amount").alias("settled_amount"),
            round_to_pence(total("amount") - total("amount_paid")).alias("difference"),
            F.max("settlement_date").alias("last_settlement_date"),
        )
    )
    paid_amount = F.col("paid_amount")
    is_unsettled = F.col("settled_lines") == 0
    status = (
        F.when(F.col("payments") == 0, "NO_PAYMENT")
        .when(paid_amount.isNull(), "AMOUNT_UNKNOWN")
        .when(is_unsettled & (paid_amount == 0), "NOTHING_DUE")
        .when(is_unsettled, "UNSETTLED")
        .when(F.abs("difference") <= F.lit(PENNY), "MATCHED")
        .otherwise("AMOUNT_DIFFERS")
    )
    return reference_totals.withColumn("status", status)


def _ageing_bucket(age_days: Column) -> Column:
    lower_bounds = (0, *(upper + 1 for upper in AGE_BAND_LIMITS))
    bands = (
        F.when(age_days <= upper, f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, AGE_BAND_LIMITS)
    )
    return F.coalesce(*bands, F.lit(f"{lower_bounds[-1]}+"))


def age_unsettled(
    payments: DataFrame, lines: DataFrame, closing_date: date
) -> DataFrame:
    """Summarise card payments with no sale line as of the closing date, by acquirer and age band."""
    cutoff = F.lit(closing_date)
    txn_date = F.col("transaction_date")
    receivables = (
        payments.withColumn("transaction_date", business_date())
        .filter((F.col("amount_paid") > 0) & _has_acquirer() & (txn_date <= cutoff))
        .groupBy(
            "psp_reference",
            "acquirer",
            _ageing_bucket(F.datediff(cutoff, txn_date)).alias("age_band"),
        )
        .agg(
            F.count("*").alias("payments"),
            total("amount_paid").alias("amount"),
            F.min(txn_date).alias("oldest"),
        )
    )
    settled_refs = (
        lines.filter(_is_sale() & (F.col("settlement_date") <= cutoff))
        .select("psp_reference")
        .distinct()
    )
    return (
        receivables.join(disable_broadcast(settled_refs), "psp_reference", "left_anti")
        .groupBy("acquirer", "age_band")
        .agg(
            F.sum("payments").alias("open_payments"),
            total("amount").alias("open_amount"),
            F.min("oldest").alias("oldest_date"),
        )
    )


def summarise_payouts(lines: DataFrame) -> DataFrame:
    """Summarise monthly payouts net of fees, and settlement delays, by acquirer and merchant account.

    The median delay is exact. It is computed from line counts per delay rather than from individual lines.
    """
    account_keys = ("acquirer", "merchant_id")
    delay = F.when(_is_sale(), F.datediff("settlement_date", "transaction_date"))
    by_delay = lines.groupBy(
        F.trunc("settlement_date", "month").alias("month"),
        *account_keys,
        delay.alias("delay"),
    ).agg(
        F.count("*").alias("lines"),
        total(F.when(_is_sale(), F.col("amount"))).alias("sales"),
        total(F.when(~_is_sale(), F.col("amount"))).alias("others"),
        total("fee").alias("fee"),
    )
    sales_amount = total_or_zero("sales")
    other_amount = total_or_zero("others")
    fees = total_or_zero("fee")
    return by_delay.groupBy(
        month_label(F.col("month")).alias("month_label"), *account_keys
    ).agg(
        sum_counts("lines").alias("line_count"),
        sales_amount.alias("sales_amount"),
        other_amount.alias("other_amount"),
        fees.alias("fees"),
        round_to_pence(sales_amount + other_amount - fees).alias("payout"),
        F.percentile("delay", 0.5, F.col("lines"))
        .cast("decimal(18,1)")
        .alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )


def compute_card_costs_by_site(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Attribute acquirer fees, refunds and chargebacks to sites by processor reference.

    Lines whose reference maps to no site or to several are grouped under a null site, so no lines are dropped.
    """
    site_id = F.col("canonical_site_id")
    line_types = {"sales": "SALE", "refunds": "REFUND", "chargebacks": "CHARGEBACK"}
    amounts = {
        name: F.when(F.col("line_type") == line_type, F.col("amount"))
        for name, line_type in line_types.items()
    }
    amounts["fees"] = F.col("fee")
    reference_totals = (
        lines.select(
            "psp_reference",
            "line_id",
            *(amount.alias(name) for name, amount in amounts.items()),
        )
        .unionByName(
            payments.filter(_has_reference()).select("psp_reference", site_id),
            allowMissingColumns=True,
        )
        .groupBy("psp_reference")
        .agg(
            F.when(F.min(site_id) == F.max(site_id), F.min(site_id)).alias(
                "canonical_site_id"
            ),
            F.count("line_id").alias("line_count"),
            *(total(name).alias(name) for name in amounts),
        )
    )
    return (
        reference_totals.filter(F.col("line_count") > 0)
        .groupBy(site_id)
        .agg(
            F.sum("line_count").alias("line_count"),
            *(total_or_zero(name).alias(name) for name in amounts),
            percent(total_or_zero("fees"), total_or_zero("sales"), 2).alias(
                "fee_pct_of_sales"
            ),
        )
    )


def get_card_payments(
    payments: DataFrame, term_days: int = SETTLEMENT_TERM_DAYS
) -> DataFrame:
    """Return payments expected to have a sale line, with that line's ``due_date``. Duplicates are retained."""
    is_traceable = (
        _has_reference()
        & F.col("transaction_time").isNotNull()
        & (F.col("amount_paid") > 0)
    )
    due_date = F.date_add(business_date(), term_days)
    return payments.filter(is_traceable).select(
        *CARD_PAYMENT_KEY, due_date.alias("due_date")
    )


def sales(lines: DataFrame) -> DataFrame:
    """Return the reference and settlement date of each sale line that can settle a card payment."""
    return lines.filter(_is_sale() & _has_reference()).select(
        "psp_reference", "settlement_date"
    )


def _period(date_col: Column, term_days: int) -> Column:
    return F.floor(F.unix_date(date_col) / (term_days + 1))


def find_candidate_sales(
    sale_lines: DataFrame, payments: DataFrame, term_days: int = SETTLEMENT_TERM_DAYS
) -> DataFrame:
    """Filter :func:`sales` to rows matching a :func:`get_card_payments` row on reference and settlement period."""
    due_date = F.col("due_date")
    periods = F.sequence(
        _period(F.date_sub(due_date, term_days), term_days),
        _period(due_date, term_days),
    )
    payment_keys = payments.select(
        "psp_reference", F.explode(periods).alias("_period")
    ).distinct()
    binned_sales = sale_lines.withColumn(
        "_period", _period(F.col("settlement_date"), term_days)
    )
    return null_safe_join(
        binned_sales, payment_keys, ["psp_reference", "_period"], "left_semi"
    ).drop("_period")


def find_unsettled_payments(
    payments: DataFrame, sale_lines: DataFrame, term_days: int = SETTLEMENT_TERM_DAYS
) -> DataFrame:
    """Return distinct :func:`get_card_payments` rows with no :func:`sales` match from payment date to due date.

    A sale can only settle payments due in its own period of ``term_days + 1`` days or in the next one.
    Adding the period to the join key reduces skew from frequent references and limits the range comparisons.
    """
    settled_on = F.col("settlement_date")
    due_date = F.col("due_date")
    periods = F.sequence(
        _period(settled_on, term_days),
        _period(F.date_add(settled_on, term_days), term_days),
    )
    binned_sales = sale_lines.distinct().select(
        F.col("psp_reference").alias("_sold"),
        settled_on,
        F.explode(periods).alias("_period"),
    )
    join_condition = (
        (F.col("psp_reference") == F.col("_sold"))
        & (_period(due_date, term_days) == F.col("_period"))
        & F.datediff(due_date, settled_on).between(0, term_days)
    )
    return payments.distinct().join(
        disable_broadcast(binned_sales), join_condition, "left_anti"
    )
