"""Compare sketch estimates with exact results on datasets large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from baytally.operators import sketches
from baytally.plans.catalogue import inline_sql_dependencies
from baytally.plans.usage.queries import approx_stay_percentiles
from baytally.plans.vehicles.queries import (
    approx_frequent_plates,
    approx_unique_vehicles,
)
from tests.support import run_duckdb_query


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_distinct_vehicle_estimates_are_within_five_percent_at_every_grain(
    spark, folder
):
    sql = """-- uses: payments
        SELECT canonical_site_id, month_label, count(*), count(DISTINCT vrm) FROM payments
        WHERE vrm IS NOT NULL AND canonical_site_id IS NOT NULL AND month_label IS NOT NULL
        GROUP BY CUBE (canonical_site_id, month_label)"""
    exact_counts = {
        row[:2]: row[2:]
        for row in run_duckdb_query(folder, inline_sql_dependencies(sql))[1]
    }
    estimates = approx_unique_vehicles(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for grain, site_id, month, row_count, approx_vehicle_count in estimates:
        exact_row_count, exact_vehicle_count = exact_counts[site_id, month]
        assert grain == (
            "site_month"
            if site_id and month
            else "site" if site_id else "month" if month else "all"
        )
        assert row_count == exact_row_count
        assert abs(approx_vehicle_count - exact_vehicle_count) <= max(
            2, 0.05 * exact_vehicle_count
        )


def test_percentiles_are_observed_values_within_half_percent_rank_error(spark, folder):
    sql = """-- uses: payments
        SELECT canonical_site_id, list(stay_minutes ORDER BY stay_minutes) FROM payments
        WHERE stay_minutes > 0 GROUP BY canonical_site_id"""
    durations_by_site = dict(run_duckdb_query(folder, inline_sql_dependencies(sql))[1])
    estimates = approx_stay_percentiles(spark, folder).collect()
    assert len(estimates) == len(durations_by_site)
    for site_id, count, *percentiles, max_minutes in estimates:
        assert (count, max_minutes) == (
            len(durations_by_site[site_id]),
            durations_by_site[site_id][-1],
        )
        for quantile, minutes in zip((0.5, 0.9, 0.99), percentiles):
            assert minutes in durations_by_site[site_id]
            assert (
                bisect_right(durations_by_site[site_id], minutes)
                >= (quantile - 0.005) * count - 1
            )
            assert (
                bisect_left(durations_by_site[site_id], minutes)
                <= (quantile + 0.005) * count + 1
            )


def assert_frequent_plate_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        plate for plate, count in exact_counts.items() if 1000 * count >= total
    } <= {row.plate for row in estimates}
    for plate, estimate, total_reads in estimates:
        assert total_reads == total
        assert 2000 * exact_counts[plate] >= total
        assert 2000 * abs(estimate - exact_counts[plate]) <= total


def test_reports_all_frequent_plates_and_excludes_rare_plates(spark, folder):
    sql = """
        SELECT upper(replace(vrm, ' ', '')) AS plate, count(*)
        FROM (SELECT vrm FROM parktech_feed UNION ALL SELECT vrm FROM vendpark_feed)
        WHERE plate <> '' GROUP BY plate"""
    assert_frequent_plate_estimates(
        approx_frequent_plates(spark, folder).collect(),
        dict(run_duckdb_query(folder, sql)[1]),
    )


def test_merging_many_sketches_retains_plates_at_frequency_threshold(spark):
    row_id = F.col("id")
    vrm = (
        F.when(row_id % 1000 < 300, row_id % 1000)
        .when(row_id % 3 == 0, -1)
        .otherwise(row_id + 1000)
        .cast("string")
    )
    plate_reads_df = spark.range(400_000, numPartitions=40).select(vrm.alias("vrm"))
    assert_frequent_plate_estimates(
        sketches.find_frequent_plates(plate_reads_df).collect(),
        dict(plate_reads_df.groupBy("vrm").count().collect()),
    )
