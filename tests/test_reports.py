"""Tests for reports and trends, with hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

from baytally.operators import insights, reports, trends
from baytally.plans.reports import queries
from tests.support import SITES, at, collect_multiset, payments, parse_amounts


def make_payment(amount, day="2025-03-01", **fields):
    return dict(
        feed_charge=amount,
        feed_discounted=amount,
        feed_paid=amount,
        transaction_time=at(day),
        **fields
    )


def test_null_amounts_count_as_transactions_but_are_excluded_from_sums_and_means(spark):
    summary = reports.revenue_by_site(
        payments(spark, [make_payment("2"), make_payment("0"), make_payment("")])
    ).first()
    assert (
        summary.transaction_count,
        summary.free_transactions,
        summary.unique_vrms,
    ) == (3, 1, 1)
    assert (
        summary.total_amount_paid,
        summary.avg_gross_charge,
        summary.occupancy_rate_pct,
    ) == parse_amounts("2 1 3.8")


def test_site_percentages_include_unknown_methods_and_exclude_unmapped_payments(spark):
    rows = [
        {"payment_method": "CASH"},
        {"payment_method": "UNKNOWN"},
        {"payment_method": "CASH"},
        {"site_key": "?"},
    ]
    breakdown_df = reports.payment_method_breakdown(payments(spark, rows))
    assert collect_multiset(
        breakdown_df, "payment_method", "pct_of_site_transactions"
    ) == {
        ("DEBIT_CARD", None): 1,
        (None, Decimal("33.3")): 1,
        ("CASH", Decimal("66.7")): 1,
    }


def test_daily_site_metrics_aggregate_across_providers(spark):
    site_rows = [SITES[0] | {"vendpark_slug": "v1"}]
    parktech_rows = [
        make_payment("10"),
        make_payment("1", "2025-03-02"),
        make_payment("1", "2025-03-02"),
        make_payment("1", "2025-03-02"),
    ]
    summary_df = reports.monthly_summary(
        payments(spark, parktech_rows, [make_payment("5")], sites=site_rows)
    )
    metric_columns = (
        "peak_daily_revenue",
        "peak_daily_transactions",
        "avg_daily_revenue",
        "avg_daily_transactions",
    )
    assert collect_multiset(
        summary_df, "provider", "active_days", *metric_columns
    ).keys() == {
        ("PARKTECH", 2, *parse_amounts("16 3 9.50 2.5")),
        ("VENDPARK", 1, *parse_amounts("16 3 9.50 2.5")),
    }


def test_custom_label_aggregates_all_months_into_one_period(spark):
    payments_df = payments(spark, [make_payment("1"), make_payment("2", "2025-04-01")])
    assert collect_multiset(
        reports.monthly_summary(payments_df, "spring"),
        "month_label",
        "total_amount_paid",
    ) == {("spring", 3): 1}


def test_compares_months_in_same_year_for_sites_present_in_both(spark):
    rows = [
        make_payment("4"),
        make_payment("7", "2025-04-09"),
        make_payment("9", site_key="P2"),
    ]
    comparison_df = insights.compare_periods(
        reports.monthly_summary(payments(spark, rows)), "2025-03", "2025-04"
    )
    assert collect_multiset(
        comparison_df,
        "canonical_site_id",
        "gross_2025_03",
        "gross_2025_04",
        "gross_delta",
    ) == {("S1", 4, 7, 3): 1}


def test_top_sites_breaks_ties_by_ascending_site_id(spark):
    rows = [make_payment("5", site_key=key) for key in ("?", "P3", "P2")] + [
        make_payment("")
    ]
    top_sites_df = insights.top_sites(
        reports.monthly_summary(payments(spark, rows)), places=3
    )
    assert [row.canonical_site_id for row in top_sites_df.collect()] == [
        "S5",
        "S6",
        None,
    ]


def test_reports_are_sorted(spark, sample_dir):
    sort_keys = [
        row[:2]
        for row in queries.gold_revenue_by_site(spark, sample_dir).collect()
        if all(row[:2])
    ]
    counts = [
        row.transaction_count
        for row in queries.gold_discount_analysis(spark, sample_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
    assert counts == sorted(counts, reverse=True)


def test_rolling_revenue_includes_days_without_payments(spark):
    payments_df = payments(
        spark, [make_payment("5", "2025-03-28"), make_payment("2", "2025-04-04")]
    )
    metrics_by_date = {
        row.transaction_date: row[2:]
        for row in trends.compute_rolling_revenue(payments_df).collect()
    }
    assert len(metrics_by_date) == 8
    assert metrics_by_date[date(2025, 4, 3)] == parse_amounts("0 5 0 -")
    assert metrics_by_date[date(2025, 4, 4)] == parse_amounts("2 2 2 -3")


def test_volume_anomaly_baseline_uses_same_weekday_of_previous_eight_weeks(spark):
    counts = [12, 12, 12, 12, 13, 13, 13, 40, 0, 13]
    payment_dates = (
        str(date(2025, 3, 3) + timedelta(weeks=week))
        for week, count in enumerate(counts)
        for _ in range(count)
    )
    anomalies_df = trends.detect_volume_anomalies(
        payments(spark, [make_payment("1", day) for day in payment_dates])
    )
    assert collect_multiset(anomalies_df) == {
        ("S1", date(2025, 4, 28), 0, Decimal("12.5"), "LOW"): 1
    }
