"""Tests for data quality rules and raw feed audits."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from baytally.operators import cleansing_audits, feed_audits, quality
from baytally.operators.rows import repeat_rows, union_all
from baytally.plans.quality import queries
from baytally.sources.feeds import PARKTECH, VENDPARK
from tests.support import (
    at,
    collect_multiset,
    run_duckdb_query,
    payments,
    parse_amounts,
    raw,
)

INJECTED_FAULTS = {
    "unknown_charge": {"gross_charge": None},
    "sentinel_method": {"payment_method": "UNKNOWN"},
    "mixed_case_method": {"payment_method": "Cash"},
    "negative_duration": {"duration_minutes": -1},
    "unmapped_site": {"canonical_site_id": None},
    "barrierless_measured": {"site_type": "barrierless"},
    "barrier_prepaid": {"paid_duration_minutes": 60},
    "vat_identity": {"net_amount_paid": Decimal("3.50")},
    "discount_identity": {"discount_amount": Decimal("0.02")},
}


def test_each_rule_flags_only_its_injected_fault(spark):
    valid_df = spark.createDataFrame(payments(spark, [{}]).toArrow())
    invalid_df = union_all(
        valid_df.withColumns(
            {
                name: F.lit(value)
                for name, value in (fault | {"transaction_id": rule}).items()
            }
        )
        for rule, fault in INJECTED_FAULTS.items()
    )
    rules = quality.payment_rules()
    violations = collect_multiset(
        quality.violations(invalid_df, rules), "rule", "transaction_id"
    )
    assert violations == {(rule, rule): 1 for rule in INJECTED_FAULTS}
    assert collect_multiset(quality.check(invalid_df, rules)) == {
        (rule, 1, rule == "unknown_charge"): 1 for rule in INJECTED_FAULTS
    }
    assert collect_multiset(quality.check(valid_df, rules), "violations", "passed") == {
        (0, True): 9
    }


def test_dropped_duplicates_distinguishes_repeats_from_conflicting_records(spark):
    rows = [
        {},
        {},
        {},
        {"received_at": at("18:00"), "product_id": ""},
        {"entry_timestamp": at("10:30")},
    ]
    dropped_df = cleansing_audits.dropped_duplicates(
        raw(spark, PARKTECH, [*rows, {"transaction_id": "alone"}]), PARKTECH
    )
    assert collect_multiset(dropped_df, "is_repeat", "received_at") == {
        (True, at("12:00")): 2,
        (True, at("18:00")): 1,
        (False, at("12:00")): 1,
    }


def test_revenue_bridge_reconciles_source_and_reported_revenue(spark):
    gross_rows = [
        {},
        {"entry_timestamp": at("10:30"), "feed_paid": "8"},
        {"transaction_id": "T2", "feed_charge": ""},
    ]
    net_rows = [{"feed_charge": "4.58", "feed_discounted": "3.66", "feed_paid": "4.39"}]
    raw_feeds = {
        PARKTECH: raw(spark, PARKTECH, gross_rows),
        VENDPARK: raw(spark, VENDPARK, net_rows),
    }
    assert collect_multiset(
        cleansing_audits.revenue_bridge(raw_feeds).drop("source_file")
    ).keys() == {
        ("PARKTECH", *parse_amounts("15 8 3.50 0 3.50")),
        ("VENDPARK", *parse_amounts("4.39 0 0 0.01 4.40")),
    }


def test_unparseable_values_are_grouped_by_pattern_and_exclude_missing_values(spark):
    raw_df = raw(
        spark,
        PARKTECH,
        [{"feed_charge": charge} for charge in ("3,50", "1,25", "", None, "2")],
    )
    profile_df = feed_audits.profile_unparseable_values({PARKTECH: raw_df})
    assert collect_multiset(
        profile_df, "column_name", "shape", "row_count", "example"
    ) == {("gross_charge", "9,99", 2, "1,25"): 1}


def test_rows_are_repeated_across_chunks(spark):
    df = spark.range(8).selectExpr("id", "id AS copies")
    assert collect_multiset(repeat_rows(df, "copies", per_chunk=3)) == {
        (n, copy_index): 1 for n in range(8) for copy_index in range(n)
    }


def test_previews_return_five_rows_from_each_source(spark, sample_dir):
    easyentry_sql = (
        "SELECT id, entry_time, payment_method, full_price, charged FROM easyentry_feed"
    )
    source_queries = {
        "parktech": "FROM parktech_feed SELECT transaction_id, entry_timestamp, payment_method, gross_charge,"
        " amount_paid",
        "vendpark": "SELECT txn_ref, arrival, payment_type, net_charge, amount_paid FROM vendpark_feed",
        "easyentry_ticket": f"{easyentry_sql} WHERE ticket_number <> ''",
        "easyentry_barrierless": f"{easyentry_sql} WHERE coalesce(entry_time, '') = ''",
    }
    previews = queries.raw_feed_preview(spark, sample_dir).collect()
    for name, sql in source_queries.items():
        preview_rows = [row for row in previews if row.preview == name]
        assert sorted(row.row_no for row in preview_rows) == [1, 2, 3, 4, 5]
        assert Counter(row[2:] for row in preview_rows) <= Counter(
            run_duckdb_query(sample_dir, sql)[1]
        )
