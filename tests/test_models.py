"""Tests for model accuracy on holdout data, absence of data leakage, and edge-case inputs."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from baytally.models import (
    anomalies,
    demand,
    payment_method,
    site_profiles,
    stay_length,
)
from baytally.plans.catalogue import inline_sql_dependencies
from baytally.plans.estimates import queries
from baytally.sources.scratch import Scratch
from tests.support import (
    BANDS,
    at,
    collect_multiset,
    run_duckdb_query,
    payments,
    parse_amounts,
    table,
)

CUTOFF_DATE = date(2025, 4, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def query_payments(folder, sql):
    return run_duckdb_query(
        folder, inline_sql_dependencies(f"-- uses: payments\n{sql}")
    )[1]


def test_forecast_outperforms_site_mean_baseline(spark, large_dir):
    forecast_pdf = queries.site_demand_forecast(spark, large_dir).toPandas()
    squared_errors = {
        name: (
            (forecast_pdf[f"{name}_payments"] - forecast_pdf.actual_payments) ** 2
        ).sum()
        for name in ("forecast", "baseline")
    }
    assert squared_errors["forecast"] <= 0.8 * squared_errors["baseline"]


def test_forecast_covers_all_known_sites_and_days(spark, awkward_dir):
    sql = """
        SELECT canonical_site_id, count(*) FILTER (month_label = '2026-03'),
            count(*) FILTER (month_label < '2026-03') / (DATE '2026-03-01' - min(transaction_date))
        FROM payments WHERE canonical_site_id IS NOT NULL GROUP BY canonical_site_id"""
    forecast_pdf = queries.site_demand_forecast(spark, awkward_dir).toPandas()
    site_stats = query_payments(awkward_dir, sql)
    assert len(forecast_pdf) == 31 * len(site_stats)
    assert (
        np.isfinite(forecast_pdf.forecast_payments).all()
        and (forecast_pdf.forecast_payments >= 0).all()
    )
    for site_id, actual, baseline in site_stats:
        site_pdf = forecast_pdf[forecast_pdf.canonical_site_id == site_id]
        assert (site_pdf.actual_payments.sum(), site_pdf.baseline_payments.max()) == (
            actual,
            pytest.approx(baseline),
        )


def test_forecast_ignores_payments_after_cutoff(spark):
    train_rows = [
        {"transaction_time": at("12:00") + timedelta(days=day)}
        for day in range(0, 28, 2)
    ]
    holdout_rows = [
        {"transaction_time": at("2025-04-02"), "site_key": key}
        for key in ["P1"] * 50 + ["P2"]
    ]
    columns = (
        "canonical_site_id",
        "forecast_date",
        "baseline_payments",
        "forecast_payments",
    )
    without_holdout_df, with_holdout_df = (
        demand.forecast_demand(payments(spark, rows), CUTOFF_DATE, 7)
        for rows in (train_rows, train_rows + holdout_rows)
    )
    assert collect_multiset(without_holdout_df, *columns) == collect_multiset(
        with_holdout_df, *columns
    )


def test_stay_estimates_outperform_global_median_baseline(spark, folder):
    sql = """
        SELECT median(duration_minutes) FROM payments
        WHERE canonical_site_id IS NOT NULL AND entry_timestamp < '2026-03-01' AND duration_minutes > 0"""
    [(median,)] = query_payments(folder, sql)
    holdout_pdf = (
        queries.missing_stay_length_estimates(spark, folder)
        .where("row_set = 'holdout'")
        .toPandas()
    )
    mae = (holdout_pdf.predicted_minutes - holdout_pdf.duration_minutes).abs().mean()
    assert mae <= 0.6 * (median - holdout_pdf.duration_minutes).abs().mean()


@pytest.mark.parametrize("history", [[], [{"duration_minutes": "30"}] * 3])
def test_estimates_every_stay_without_target_leakage(spark, history):
    unseen_site_row = {"entry_timestamp": at("2025-04-02"), "site_key": "P2"}
    post_cutoff_rows = [
        unseen_site_row | {"duration_minutes": duration}
        for duration in ("5", "900", "")
    ]
    payments_df = payments(spark, history + post_cutoff_rows)
    estimates_df = stay_length.estimate(
        payments_df, stay_length.fit(payments_df, CUTOFF_DATE), CUTOFF_DATE
    )
    expected = 30.0 if history else 90.0
    assert collect_multiset(estimates_df, "row_set", "predicted_minutes") == {
        ("holdout", expected): 2,
        ("missing", expected): 1,
    }


@pytest.mark.parametrize(("scale", "lead"), [("sf0.01", 0.2), ("sf0.1", 0.3)])
def test_method_estimates_outperform_majority_class_baseline(
    spark, data_root, scale, lead
):
    holdout_pdf = (
        queries.unknown_method_estimates(spark, str(data_root / scale))
        .where("row_set = 'holdout'")
        .toPandas()
    )
    accuracy = (holdout_pdf.predicted_method == holdout_pdf.payment_method).mean()
    assert (
        accuracy >= holdout_pdf.payment_method.value_counts(normalize=True).max() + lead
    )


def test_imputes_all_missing_card_payment_methods(spark, awkward_dir):
    sql = """
        SELECT provider, transaction_id FROM payments WHERE transaction_time IS NOT NULL
            AND coalesce(payment_method, 'UNKNOWN') = 'UNKNOWN' AND card_scheme IS DISTINCT FROM 'N/A'"""
    estimates = queries.unknown_method_estimates(spark, awkward_dir).collect()
    imputed_keys = Counter(row[1:3] for row in estimates if row.row_set == "unknown")
    assert imputed_keys == Counter(query_payments(awkward_dir, sql))
    assert {row.predicted_method for row in estimates} <= set(
        payment_method.CARD_METHODS
    )


def test_predicts_method_from_plate_history_without_holdout_leakage(spark):
    train_rows = [{"vrm": "HABIT", "payment_method": "APP"}] * 3 + [
        {"vrm": "OTHER"}
    ] * 9
    holdout_rows = [
        {
            "vrm": "HABIT",
            "payment_method": "CREDIT_CARD",
            "transaction_time": at("2025-04-02"),
        }
    ] * 20
    payments_df = payments(
        spark, train_rows + holdout_rows + [{"vrm": None, "payment_method": "UNKNOWN"}]
    )
    estimates_df = payment_method.estimate(
        payments_df, payment_method.fit(payments_df, CUTOFF_DATE), CUTOFF_DATE
    )
    assert collect_multiset(estimates_df, "row_set", "predicted_method") == {
        ("holdout", "APP"): 20,
        ("unknown", "DEBIT_CARD"): 1,
    }


def test_sites_are_assigned_to_nearest_centroid(spark, sample_dir):
    sql = """
        SELECT canonical_site_id, coalesce(entry_timestamp, transaction_time) AS arrived FROM payments
        WHERE canonical_site_id IS NOT NULL AND arrived IS NOT NULL"""
    arrival_counts = {}
    for site_id, arrived_at in query_payments(sample_dir, sql):
        arrival_counts.setdefault(site_id, np.zeros(31))[
            [arrived_at.hour, 24 + arrived_at.weekday()]
        ] += 1
    features = {
        site_id: counts / counts[:24].sum()
        for site_id, counts in arrival_counts.items()
    }

    assignments = queries.site_usage_profiles(spark, sample_dir).collect()
    sites_by_profile = {
        row.profile_id: [
            other[0] for other in assignments if other.profile_id == row.profile_id
        ]
        for row in assignments
    }
    centroids = {
        profile_id: np.mean([features[site_id] for site_id in site_ids], axis=0)
        for profile_id, site_ids in sites_by_profile.items()
    }
    assert len(assignments) == len(features) and len(centroids) == 5
    for site_id, arrivals, profile_id, distance in assignments:
        assert (arrivals, profile_id) == (
            arrival_counts[site_id][:24].sum(),
            min(sites_by_profile[profile_id]),
        )
        assert distance == pytest.approx(
            np.linalg.norm(features[site_id] - centroids[profile_id]), abs=1e-9
        )
        assert (
            distance
            <= min(
                np.linalg.norm(features[site_id] - centroid)
                for centroid in centroids.values()
            )
            + 1e-9
        )


def test_profile_count_does_not_exceed_distinct_patterns(spark):
    rows = [{"site_key": key} for key in ("P1", "P3", "P3")] + [
        {"site_key": "P2", "entry_timestamp": at("17:00")}
    ]
    patterns_df = site_profiles.arrival_patterns(payments(spark, rows))
    with Scratch(spark, "test") as scratch:
        profiles_df = site_profiles.cluster_usage_profiles(
            scratch.materialise(patterns_df)
        )
        assert collect_multiset(profiles_df).keys() == {
            ("S1", 1, "S1", 0.0),
            ("S6", 2, "S1", 0.0),
            ("S5", 1, "S5", 0.0),
        }


def test_injected_anomalies_rank_first_and_report_rarest_trait(spark):
    injected_anomalies = {
        "pence_over_tariff": {
            "feed_charge": "0.5",
            "feed_discounted": "0.5",
            "feed_paid": "0.5",
        },
        "code_and_percent_off": {
            "feed_discount": "3.5",
            "feed_discounted": "0",
            "feed_paid": "0",
        },
        "pence_overpaid": {"feed_paid": "1"},
        "three_hours_from": {
            "transaction_time": at("03:00"),
            "exit_timestamp": at("03:02"),
        },
        "minutes_before_exit": {"exit_timestamp": at("18:00")},
        "tender": {"acquirer": "ELSEWHERE"},
    }
    other_site_row = {"site_key": "P2", "acquirer": "ELSEWHERE"}
    other_site_normal_rows = [other_site_row] * 4 + [
        other_site_row | {"feed_charge": "", "transaction_time": ""}
    ]
    rows = (
        [{}] * 59
        + other_site_normal_rows
        + [
            {"transaction_id": trait} | overrides
            for trait, overrides in injected_anomalies.items()
        ]
    )
    with Scratch(spark, "test") as scratch:
        scored_rows = anomalies.score_payments(
            payments(spark, rows), table(spark, "tariff_bands", BANDS), scratch
        ).collect()
    rarest_trait_by_id = {
        row.transaction_id: row.rarest_trait for row in scored_rows if row.anomaly_score
    }
    assert rarest_trait_by_id == {trait: trait for trait in injected_anomalies}
    assert Counter(
        (row.canonical_site_id, row.site_rank, row.anomaly_score) for row in scored_rows
    ) == {
        ("S1", 1, 6.0): 6,
        ("S1", 7, 0.0): 59,
        ("S5", 1, 0.0): 5,
    }


@pytest.mark.parametrize(
    ("site_key", "trait"), [("e2", "pence_over_tariff"), ("e1", "pence_without_tariff")]
)
def test_price_outliers_rank_first_when_duration_or_tariff_is_missing(
    spark, site_key, trait
):
    no_duration_row = {
        "site_key": site_key,
        "entry_timestamp": "",
        "exit_timestamp": "",
        "duration_minutes": "",
    }
    prices = ["£1.50"] * 60 + ["£0.05", "£1,004.50"]
    sales = [
        no_duration_row
        | dict.fromkeys(("feed_charge", "feed_discounted", "feed_paid"), price)
        for price in prices
    ]
    payments_df = payments(spark, easyentry=sales)
    with Scratch(spark, "test") as scratch:
        scored_df = anomalies.score_payments(
            payments_df, table(spark, "tariff_bands", BANDS), scratch
        )
        top_ranked = collect_multiset(
            scored_df.where("site_rank = 1"), "gross_charge", "rarest_trait"
        )
    assert top_ranked == {(price, trait): 1 for price in parse_amounts("0.05 1004.50")}
