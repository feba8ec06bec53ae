"""Tests for table scan counts during warehouse builds and corrections. All data is synthetic."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from baytally.jobs import corrections, reporting
from baytally.jobs.cleansing import COVERAGE, QUALITY_CHECKS, audit_silver, build_silver
from baytally.jobs.corrections import Redelivery
from baytally.operators import quality
from baytally.operators.rows import shared
from baytally.sources.feeds import CURRENT, VENDPARK
from baytally.sources.layers import Layer, VerificationError
from baytally.sources.stored_payments import UNIFIED_TABLE
from baytally.sources.tables import Table
from tests.support import BANDS, SITES, collect_multiset, raw, table
from tests.test_warehouse import build, paid

VAT_RATE = Decimal("0.05")

EDGE_CASE_ROWS = [
    {},
    {},
    {"transaction_id": None, "vrm": None},
    {"site_key": None, "payment_method": None, "psp": None, "acquirer": None},
    {"site_key": "?", "transaction_time": None},
    {"feed_charge": None, "feed_discounted": None, "discount_code": "FREE"},
    {
        "feed_charge": "-3.33",
        "feed_discounted": "-3.33",
        "discount_code": "NO_DISCOUNT",
    },
    {
        "feed_discounted": "0",
        "discount_code": "",
        "payment_method": "cash",
        "duration_minutes": None,
    },
    paid("M", "2025-05-31", "05.csv", acquirer="AMEX", product_id="day"),
]


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that runs an action and counts the rows it reads from each stored table."""
    original_scan = Table._scan

    def count_rows_read(action):
        accumulator = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

        def counting_scan(stored_table, *args):
            table_name = stored_table.path.rpartition("/")[2]
            return original_scan(stored_table, *args).filter(
                F.udf(lambda: accumulator.add([table_name]) or True, "boolean")()
            )

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_scan", counting_scan)
            action()
        return Counter(accumulator.value)

    return count_rows_read


def assert_consistent_with_payments(warehouse):
    """Assert that each stored report and audit matches a standalone recomputation from the stored payments."""
    _, silver, gold = warehouse
    payments_df = silver.table(UNIFIED_TABLE).read()
    expected_by_table = {
        gold.table(report.table_name): report.build(payments_df)
        for report in reporting.REPORTS[CURRENT.name]
    }
    expected_by_table[silver.table(QUALITY_CHECKS)] = quality.check(
        payments_df, quality.payment_rules(VAT_RATE)
    )
    expected_by_table[silver.table(COVERAGE)] = quality.coverage_profile(payments_df)
    for stored_table, expected_df in expected_by_table.items():
        assert (stored_table.read().dtypes, collect_multiset(stored_table.read())) == (
            expected_df.dtypes,
            collect_multiset(expected_df),
        ), stored_table.path


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_reports_and_audits_share_payment_scans(spark, tmp_path, rows_read, rows):
    _, silver, gold = warehouse = build(spark, tmp_path, vendpark=rows)
    assert_consistent_with_payments(warehouse)
    assert rows_read(
        lambda: reporting.build_gold(silver.table(UNIFIED_TABLE).read(), gold)
    )[UNIFIED_TABLE] == 4 * len(rows)
    assert rows_read(lambda: audit_silver(silver, CURRENT, VAT_RATE))[
        UNIFIED_TABLE
    ] == len(rows)


def test_shared_aggregates_persist_to_disk_only_and_unpersist_on_failure(spark):
    counts_df = spark.range(9).groupBy(F.col("id") % 3).count()
    with pytest.raises(OSError, match="disk full"), shared(counts_df):
        assert counts_df.storageLevel.useDisk and not counts_df.storageLevel.useMemory
        raise OSError("disk full")
    assert not counts_df.storageLevel.useDisk


@pytest.mark.parametrize(
    "undated_in", ["06.csv", "march.csv"], ids=["undated withdrawn", "undated kept"]
)
def test_dated_reports_scan_only_months_affected_by_correction(
    spark, tmp_path, rows_read, undated_in
):
    march_rows = [{}, {}, {"transaction_id": None, "site_key": None}]
    undated_row = {"transaction_time": None, "source_file": undated_in}
    later_rows = [
        paid("J", "2025-06-30", "06.csv"),
        paid("S", "2025-09-01", "09.csv"),
        paid("L", "2025-09-30", "10.csv"),
    ]
    warehouse = build(spark, tmp_path, vendpark=[*march_rows, undated_row, *later_rows])
    redeliveries = {
        VENDPARK: Redelivery(
            raw(spark, VENDPARK, [paid("X", "2025-09-02", "09.csv")] * 2), ["06.csv"]
        )
    }

    read_counts = rows_read(
        lambda: corrections.correct_deliveries(warehouse, redeliveries, "autumn")
    )
    september_count = 3
    unchanged_count = len(march_rows) + (undated_in == "march.csv")
    assert read_counts[UNIFIED_TABLE] == 5 * september_count + 2 * unchanged_count
    assert_consistent_with_payments(warehouse)


def test_correction_fully_rebuilds_stale_reports(spark, tmp_path):
    warehouse = build(spark, tmp_path, vendpark=[{}])
    raw_feeds = {
        feed: raw(spark, feed, [{}, paid("J", "2025-06-30", "06.csv")])
        for feed in CURRENT.feeds
    }
    lookups = table(spark, "site_map", SITES), table(spark, "tariff_bands", BANDS)
    build_silver(raw_feeds, *lookups, warehouse.silver, vat_rate=VAT_RATE)
    corrections.correct_deliveries(
        warehouse, {VENDPARK: Redelivery(withdrawn=["06.csv"])}, "june"
    )
    assert_consistent_with_payments(warehouse)


def test_full_run_verifies_row_counts_without_extra_scans(spark, tmp_path, rows_read):
    read_counts = rows_read(lambda: build(spark, tmp_path, vendpark=EDGE_CASE_ROWS))
    assert (read_counts["silver_vendpark"], read_counts[UNIFIED_TABLE]) == (
        len(EDGE_CASE_ROWS),
        5 * len(EDGE_CASE_ROWS),
    )
    for table_name in reporting.report_table_names(CURRENT):
        assert (
            read_counts[table_name]
            == Layer(spark, str(tmp_path), "gold")
            .table(table_name)
            .latest()
            .rows_written
        )


@pytest.mark.parametrize(
    "name", ["silver_vendpark", UNIFIED_TABLE, "gold_monthly_summary"]
)
def test_layer_is_not_committed_on_row_count_mismatch(
    spark, tmp_path, monkeypatch, name
):
    original_draft = Table.draft

    def lossy_draft(stored_table, df, *args):
        if not stored_table.path.endswith(name):
            return original_draft(stored_table, df, *args)
        return original_draft(stored_table, df.limit(1), *args)._replace(
            row_count=df.count()
        )

    monkeypatch.setattr(Table, "draft", lossy_draft)
    with pytest.raises(
        VerificationError, match=f"{name}: wrote 2 rows but read back 1"
    ):
        build(spark, tmp_path, vendpark=[{}, paid("J", "2025-06-30", "06.csv")])
    assert not list(tmp_path.glob(f"{name.partition('_')[0]}/*/versions/*.json"))
