"""Data quality checks for cleansed payments. Checks report violations and never drop rows."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import sum_counts, mean, percent, total
from baytally.functions.money import PENNY, STANDARD_VAT_RATE, round_to_pence
from baytally.functions.payment import is_barrierless
from baytally.functions.text import UNKNOWN_METHOD
from baytally.functions.times import utc_date
from baytally.operators.report_parts import sum_amounts
from baytally.operators.rows import aggregate_at_grains, explode_by_conditions

# Allowed deviation from the statutory VAT rate, in percentage points, to account for rounding to pence.
VAT_TOLERANCE_PCT = Decimal("0.05")

COVERAGE_BREAKDOWNS = {
    "site_type": ("site_type",),
    "site_type_payment_type": ("site_type", "payment_type"),
    "provider": ("provider",),
    "acquirer": ("acquirer",),
}
LEGACY_COVERAGE_BREAKDOWNS = {"provider": ("provider",), "acquirer": ("acquirer",)}


class Rule(NamedTuple):
    """A named data quality rule whose condition matches violations. Informational rules are counted but never fail."""

    name: str
    broken: Column
    informational: bool = False


def _common_rules(charge_col: str) -> list[Rule]:
    method = F.col("payment_method")
    return [
        Rule("unknown_charge", F.col(charge_col).isNull(), informational=True),
        Rule("sentinel_method", method == UNKNOWN_METHOD),
        Rule("mixed_case_method", method != F.upper(method)),
        Rule("negative_duration", F.col("duration_minutes") < 0),
        Rule("unmapped_site", F.col("canonical_site_id").isNull()),
    ]


def _discount_residual() -> Column:
    return round_to_pence(
        F.col("discount_amount") + F.col("discounted_gross") - F.col("gross_charge")
    )


def payment_rules(vat_rate: Decimal = STANDARD_VAT_RATE) -> list[Rule]:
    """Return the nine data quality rules for current payments."""
    gross_from_net = F.col("net_amount_paid") * F.lit(1 + vat_rate)
    return [
        *_common_rules("gross_charge"),
        Rule(
            "barrierless_measured",
            is_barrierless() & F.col("duration_minutes").isNotNull(),
        ),
        Rule(
            "barrier_prepaid",
            ~is_barrierless() & F.col("paid_duration_minutes").isNotNull(),
        ),
        Rule("vat_identity", F.round(gross_from_net, 1) != F.round("amount_paid", 1)),
        Rule("discount_identity", F.abs(_discount_residual()) > F.lit(PENNY)),
    ]


def legacy_rules() -> list[Rule]:
    """Return the five data quality rules that the legacy schema supports."""
    return _common_rules("charge_amount")


def _violation_counts(rules: Sequence[Rule]) -> list[Column]:
    return [F.count_if(rule.broken).alias(rule.name) for rule in rules]


def compute_audit_subtotals(
    payments: DataFrame,
    rules: Sequence[Rule],
    breakdowns: Mapping[str, Sequence[str]],
    dated_by: str,
) -> DataFrame:
    """Pre-aggregate by all breakdown columns to build ``subtotals`` for :func:`check` and :func:`coverage_profile`."""
    keys = dict.fromkeys(
        key for breakdown_keys in breakdowns.values() for key in breakdown_keys
    )
    return payments.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.min(dated_by).alias("earliest"),
        F.max(dated_by).alias("latest"),
        *_violation_counts(rules),
    )


def check(
    payments: DataFrame, rules: Sequence[Rule], subtotals: DataFrame | None = None
) -> DataFrame:
    """Return each rule's violation count and ``passed`` flag, from a single scan or precomputed ``subtotals``."""
    if subtotals is None:
        counts = payments.agg(*_violation_counts(rules))
    else:
        counts = subtotals.agg(
            *(sum_counts(rule.name).alias(rule.name) for rule in rules)
        )
    is_informational = F.col("rule").isin(
        [rule.name for rule in rules if rule.informational]
    )
    return counts.unpivot([], counts.columns, "rule", "violations").withColumn(
        "passed", is_informational | (F.col("violations") == 0)
    )


def violations(payments: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the violations counted by :func:`check`: one row per payment and violated rule, with its source file."""
    return explode_by_conditions(
        payments, {rule.name: rule.broken for rule in rules}, "rule"
    ).select(
        "rule",
        "provider",
        "transaction_id",
        "canonical_site_id",
        "transaction_time",
        "amount_paid",
        F.col("_source_file").alias("source_file"),
    )


def profile_discount_residuals(payments: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the residual: discount + discounted price - gross charge."""
    abs_diff = F.abs("diff")
    return payments.select(_discount_residual().alias("diff")).agg(
        F.min("diff").alias("min_diff"),
        F.max("diff").alias("max_diff"),
        mean("diff", 6).alias("avg_diff"),
        F.count("diff").alias("total_rows"),
        F.count_if(abs_diff > F.lit(PENNY)).alias("over_1p"),
        F.count_if(abs_diff > F.lit(PENNY / 10)).alias("over_0p1"),
        F.count_if(abs_diff > 0).alias("any_diff"),
    )


def find_discount_mismatches(
    payments: DataFrame, tolerance: Decimal = PENNY
) -> DataFrame:
    """Return payments where discount plus discounted price differs from the gross charge by more than ``tolerance``."""
    residual = _discount_residual()
    return payments.filter(F.abs(residual) > F.lit(tolerance)).select(
        "provider",
        "transaction_id",
        "canonical_site_id",
        "discount_code",
        "gross_charge",
        "discount_amount",
        "discounted_gross",
        residual.alias("diff"),
        (residual > 1).alias("over_one_pound"),
    )


def compute_provider_totals(
    payments: DataFrame, vat_rate: Decimal = STANDARD_VAT_RATE
) -> DataFrame:
    """Compute control totals per provider and check the effective VAT rate against the statutory rate."""
    effective_rate_pct = percent(total("vat_amount"), total("net_amount_paid"), 2)
    is_within_tolerance = F.abs(effective_rate_pct - F.lit(100 * vat_rate)) <= F.lit(
        VAT_TOLERANCE_PCT
    )
    return (
        payments.groupBy("provider")
        .agg(
            *sum_amounts(
                total_gross="gross_charge",
                total_discounts="discount_amount",
                total_vat="vat_amount",
                total_net_paid="net_amount_paid",
                total_paid="amount_paid",
            ),
            effective_rate_pct.alias("effective_vat_rate_pct"),
            F.coalesce(is_within_tolerance, F.lit(False)).alias("vat_rate_ok"),
        )
        .orderBy("provider")
    )


def coverage_profile(
    payments: DataFrame,
    breakdowns: Mapping[str, Sequence[str]] = COVERAGE_BREAKDOWNS,
    dated_by: str = "transaction_time",
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Return row counts and date ranges, overall (``all``) and for each named breakdown."""
    base_counts = (
        compute_audit_subtotals(payments, (), breakdowns, dated_by)
        if subtotals is None
        else subtotals
    )
    # Grouping sets return no rows for empty input, so add a zero-count row to keep the grand total in the result.
    zero_count_row = payments.sparkSession.sql("SELECT 0L AS row_count")
    profile = aggregate_at_grains(
        base_counts.unionByName(zero_count_row, allowMissingColumns=True),
        {"all": (), **breakdowns},
        "breakdown",
        F.sum("row_count").alias("row_count"),
        utc_date(F.min("earliest")).alias("earliest"),
        utc_date(F.max("latest")).alias("latest"),
    )
    return profile.filter((F.col("row_count") > 0) | (F.col("breakdown") == "all"))


def legacy_coverage_profile(
    payments: DataFrame, subtotals: DataFrame | None = None
) -> DataFrame:
    """Return row counts and entry date ranges for legacy payments: overall, by provider and by acquirer."""
    return coverage_profile(
        payments, LEGACY_COVERAGE_BREAKDOWNS, "entry_timestamp", subtotals
    )
