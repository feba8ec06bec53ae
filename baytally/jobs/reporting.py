"""Build and store the gold layer's business reports from the unified payments."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import sum_counts, total_or_zero
from baytally.functions.times import month_label
from baytally.operators import legacy_reports, reports
from baytally.operators.rows import shared, union_all
from baytally.sources.feeds import CURRENT, LEGACY, Generation
from baytally.sources.layers import Layer, VerificationError
from baytally.sources.stored_payments import MONTH_COLUMN
from baytally.sources.tables import NULL_PARTITION, StagedWrite, Load, Table, Version


class Report(NamedTuple):
    """A report table definition, including the columns that sum to the total amount paid and transaction count.

    ``dated_by`` names the day or month column, and is set only if each row depends solely on that month's payments.
    """

    table_name: str
    build: Callable[[DataFrame], DataFrame]
    paid: str
    transactions: str = "transaction_count"
    dated_by: str | None = None


MONTHLY_SUMMARY = "gold_monthly_summary"
_DAY = "transaction_date"

REPORTS = {
    CURRENT.name: (
        Report(
            "gold_revenue_by_site",
            reports.revenue_by_site,
            "total_amount_paid",
            dated_by=_DAY,
        ),
        Report(
            "gold_revenue_by_acquirer",
            reports.revenue_by_acquirer,
            "total_amount_paid",
            dated_by=_DAY,
        ),
        Report(
            "gold_payment_method_breakdown",
            reports.payment_method_breakdown,
            "total_amount_paid",
        ),
        Report(
            "gold_discount_analysis",
            reports.discount_analysis,
            "gross_revenue_collected",
        ),
        Report("gold_financial_summary", reports.financial_summary, "total_gross_paid"),
        Report(
            MONTHLY_SUMMARY,
            reports.monthly_summary,
            "total_amount_paid",
            "total_transactions",
            dated_by=MONTH_COLUMN,
        ),
    ),
    LEGACY.name: (
        Report(
            "legacy_revenue_by_site", legacy_reports.revenue_by_site, "total_revenue"
        ),
        Report(
            "legacy_revenue_by_acquirer",
            legacy_reports.revenue_by_acquirer,
            "total_revenue",
        ),
        Report(
            "legacy_payment_breakdown",
            legacy_reports.payment_breakdown,
            "total_revenue",
        ),
        Report(
            "legacy_discount_analysis",
            legacy_reports.discount_analysis,
            "revenue_collected",
        ),
        Report(
            "legacy_monthly_summary",
            legacy_reports.monthly_summary,
            "total_revenue",
            "total_transactions",
        ),
    ),
}

# Reports with the same subtotals share one scan of the payments.
_SUBTOTALS = {
    reports.revenue_by_site: reports.site_days,
    reports.monthly_summary: reports.site_days,
    reports.payment_method_breakdown: reports.kinds_of_sale,
    reports.discount_analysis: reports.kinds_of_sale,
    reports.financial_summary: reports.kinds_of_sale,
}


def report_table_names(generation: Generation) -> list[str]:
    """Return the names of a generation's report tables."""
    return [report.table_name for report in REPORTS[generation.name]]


def report_totals(
    layer: Layer,
    generation: Generation = CURRENT,
    staged_writes: Mapping[str, StagedWrite] | None = None,
) -> DataFrame:
    """Return ``row_count``, ``transactions`` and ``amount_paid`` per report, using its staged write if present."""
    return union_all(
        layer.read_with(staged_writes or {}, report.table_name).agg(
            F.lit(report.table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_counts(report.transactions).alias("transactions"),
            total_or_zero(report.paid).alias("amount_paid"),
        )
        for report in REPORTS[generation.name]
    )


def _split_by_dependency(
    report_specs: Sequence[Report],
) -> tuple[list[Report], list[Report]]:
    """Split reports into those that scan the payments and those that reuse the first group's subtotals."""
    first_by_grain: dict[Callable, Report] = {}
    for report in report_specs:
        first_by_grain.setdefault(_SUBTOTALS.get(report.build, report.build), report)
    return list(first_by_grain.values()), [
        report for report in report_specs if report not in first_by_grain.values()
    ]


def _is_in_months(month: Column, months: Collection[str]) -> Column:
    return F.coalesce(month, F.lit(NULL_PARTITION)).isin(sorted(months))


def build_gold(
    payments: DataFrame,
    layer: Layer,
    generation: Generation = CURRENT,
    run: Load | None = None,
    stale_months: Collection[str] | None = None,
) -> None:
    """Overwrite all reports, or fail without committing if their transaction counts and amounts do not reconcile.

    ``payments`` should be a stored table, as it is scanned several times for different columns. Pass ``stale_months``
    if only those months have changed since the last build: reports with ``dated_by`` then keep their other months.
    """
    report_specs = REPORTS[generation.name]
    incremental_reports = [
        report
        for report in report_specs
        if report.dated_by and stale_months is not None
    ]
    sources = dict.fromkeys(report_specs, payments)
    sources |= {
        report: payments.filter(_is_in_months(F.col(MONTH_COLUMN), stale_months))
        for report in incremental_reports
    }
    sources_by_grain = {
        _SUBTOTALS[report.build]: sources[report]
        for report in report_specs
        if report.build in _SUBTOTALS
    }
    subtotals = {grain: grain(source) for grain, source in sources_by_grain.items()}

    def build_report(report: Report) -> DataFrame:
        source = sources[report]
        grain = _SUBTOTALS.get(report.build)
        df = (
            report.build(source, subtotals=subtotals[grain])
            if grain
            else report.build(source)
        )
        if report not in incremental_reports:
            return df
        is_stale = _is_in_months(month_label(F.col(report.dated_by)), stale_months)
        return df.unionByName(layer.table(report.table_name).read().filter(~is_stale))

    staged_writes: dict[str, StagedWrite] = {}
    with shared(*subtotals.values()):
        for phase in _split_by_dependency(report_specs):
            builders = {
                report.table_name: partial(build_report, report) for report in phase
            }
            staged_writes |= layer.draft_tables(builders, run, count_back=False)
    totals = (
        report_totals(layer, generation, staged_writes).collect()
        if staged_writes
        else []
    )
    layer.verify(staged_writes, {row.table_name: row.row_count for row in totals})
    if len({(row.transactions, row.amount_paid) for row in totals}) > 1:
        raise VerificationError(f"the reports in {layer.path} disagree: {totals}")
    layer.commit(staged_writes, run)


def _version_as_load(payments: Version) -> Load:
    """Return the load marker for reports built from a payments version.

    The timestamp distinguishes it from the same version number in a recreated table.
    """
    return Load(f"payments written at {payments.written_at}", payments.number)


def _find_stale_months(
    payments: Table, report_tables: Sequence[Table]
) -> set[str] | None:
    """Return the months written since the version all reports reflect, or None if unknown or all are stale."""
    months, version = set(), payments.latest()
    while not all(report.holds(_version_as_load(version)) for report in report_tables):
        if (
            version.emptied is None
            or version.partition_column != MONTH_COLUMN
            or not version.number
        ):
            return None
        months.update(version.folders, version.emptied)
        version = payments.version(version.number - 1)
    return months if payments.partitions() - months else None


def refresh_gold(
    payments: Table, layer: Layer, generation: Generation = CURRENT
) -> None:
    """Refresh the reports from the latest payments version, unless they are already up to date."""
    df = payments.read()
    report_tables = [layer.table(name) for name in report_table_names(generation)]
    build_gold(
        df,
        layer,
        generation,
        _version_as_load(payments.latest()),
        _find_stale_months(payments, report_tables),
    )
