"""Tests for occupancy, overlapping stays, re-entries and misread plates."""

from datetime import date
from random import Random

import pyarrow as pa

from baytally.operators import misreads, occupancy, overlaps, reentries, vehicles
from baytally.operators.components import connected_components
from baytally.sources.scratch import Scratch
from tests.support import DISCOUNT_SCHEMES, at, collect_multiset, payments, table


def make_parking_session(entry_time, exit_time, site_key="P1", **fields):
    return {
        "entry_timestamp": at(entry_time),
        "exit_timestamp": at(exit_time),
        "site_key": site_key,
        **fields,
    }


def test_hourly_occupancy_is_start_inclusive_and_end_exclusive(spark):
    rows = [
        make_parking_session("10:00", "12:00"),
        make_parking_session("10:01", "10:59"),
        make_parking_session("11:00", "11:01"),
        make_parking_session("15:00", "14:00"),
    ]
    prepaid = [
        {"site_key": "e2", "feed_charge": "£1.50", "transaction_time": at("08:30")}
    ]
    occupancy_df = occupancy.hourly_occupancy(payments(spark, rows, easyentry=prepaid))
    assert collect_multiset(
        occupancy_df, "canonical_site_id", "hour_start", "vehicles"
    ).keys() == {
        ("S1", at("10:00"), 1),
        ("S1", at("11:00"), 2),
        ("S4", at("09:00"), 1),
    }


def test_daily_occupancy_can_peak_at_midnight_with_overnight_stays(spark):
    overnight = [
        make_parking_session("20:00", "2025-03-03 08:00"),
        make_parking_session("21:00", "2025-03-03 09:00"),
    ]
    rows = [*overnight, make_parking_session("2025-03-03 08:00", "2025-03-03 10:00")]
    assert collect_multiset(
        occupancy.compute_daily_peak_occupancy(payments(spark, rows))
    ).keys() == {
        ("S1", date(2025, 3, 1), 2, 2, at("21:00")),
        ("S1", date(2025, 3, 3), 1, 2, at("2025-03-03")),
    }


def test_latest_other_exit_ignores_later_exits_at_same_site(spark):
    rows = [
        make_parking_session("08:00", "2025-03-09"),
        make_parking_session("09:00", "2025-03-05", "P2"),
        make_parking_session("10:00", "2025-03-04", "P3"),
        make_parking_session("2025-03-03", "2025-03-08"),
        make_parking_session("2025-03-05", "2025-03-06"),
    ]
    overlaps_df = overlaps.find_overlapping_stays(payments(spark, rows))
    assert collect_multiset(
        overlaps_df, "entry_timestamp", "open_elsewhere", "latest_other_exit"
    ).keys() == {
        (at("09:00"), 1, at("2025-03-09")),
        (at("10:00"), 2, at("2025-03-09")),
        (at("2025-03-03"), 2, at("2025-03-05")),
    }


def test_reentry_chain_spans_days_and_breaks_on_overlap(spark):
    overlapping = [
        make_parking_session("08:00", "10:00"),
        make_parking_session("09:50", "12:00"),
        make_parking_session("10:10", "11:00"),
    ]
    overlapping += [
        make_parking_session("15:00", "15:20"),
        make_parking_session("15:10", "17:00"),
        make_parking_session("15:30", "15:50"),
    ]
    chained = [
        make_parking_session(
            "2025-03-05 22:00",
            "2025-03-05 23:50",
            discount_code="TWO-HOURS",
            feed_discount="5.5",
        ),
        make_parking_session(
            "2025-03-06 00:20",
            "2025-03-08 02:00",
            discount_code="TWO-HOURS",
            feed_discount="3.5",
        ),
        make_parking_session("2025-03-08 02:00", "2025-03-08 03:00"),
        make_parking_session("2025-03-08 03:30:01", "2025-03-08 04:00"),
    ]
    chains_df = reentries.find_reentry_chains(
        payments(spark, overlapping + chained * 2),
        table(spark, "discount_schemes", DISCOUNT_SCHEMES),
    )
    assert collect_multiset(chains_df) == {
        ("AB12CDE", "S1", at("2025-03-05 22:00"), at("2025-03-08 03:00"), 3, 2, 9): 1
    }


def test_resent_row_is_not_flagged_as_double_charge(spark):
    rows = [
        {"transaction_id": "A"},
        {"transaction_id": "A"},
        {"vrm": "x1"},
        {"vrm": "X 1"},
    ]
    double_charged_df = vehicles.find_double_charged_stays(
        payments(spark, vendpark=rows)
    )
    assert collect_multiset(double_charged_df, "stay_token", "excess_paid") == {
        ("X1", 2): 1
    }


def test_misreads_match_within_a_site_and_group_transitively_across_sites(spark):
    plate_reads = [
        ("AAA", "P1"),
        ("AAB", "P1"),
        ("aab", "P2"),
        ("ABB", "P2"),
        ("ABC", "P3"),
        ("AA", "P1"),
    ]
    with Scratch(spark, "test") as scratch:
        payments_df = payments(
            spark, [{"vrm": vrm, "site_key": site_key} for vrm, site_key in plate_reads]
        )
        groups_df = misreads.find_misread_groups(payments_df, scratch)
        assert collect_multiset(groups_df).keys() == {
            ("AAA", 1, "AAB", 3, 4),
            ("AAB", 2, "AAB", 3, 4),
            ("ABB", 1, "AAB", 3, 4),
        }


def test_connected_components_match_reference_implementation(spark):
    rng = Random(5)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1400)]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))

    actual = {}
    with Scratch(spark, "test") as scratch:
        edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
        for node, component in connected_components(edges_df, scratch).collect():
            actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
