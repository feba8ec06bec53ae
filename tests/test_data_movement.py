"""Tests for shuffles, sorts and writes during table builds, merges and corrections. All rows are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from baytally.jobs import corrections, incremental, reporting
from baytally.jobs.cleansing import build_silver
from baytally.operators import duplicates, reports
from baytally.session import table_write_settings
from baytally.sources.feeds import CURRENT, PARKTECH, VENDPARK
from baytally.sources.layers import Layer
from baytally.sources.scratch import Scratch
from baytally.sources.tables import Load, Table
from tests.support import (
    BANDS,
    SITES,
    collect_multiset,
    get_executed_plan,
    collect_ordered_by_id,
    payments,
    raw,
    table,
)
from tests.test_warehouse import build, paid


def is_repartitioned(df):
    plan = df._jdf.queryExecution().analyzed().toString()
    return "RebalancePartitions" in plan or "Repartition" in plan


def get_compression_codecs(files):
    footers = map(pq.read_metadata, files)
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def drafted(monkeypatch):
    """Capture every DataFrame passed to ``Table.draft``, keyed by table name."""
    original_draft, writes_by_table = Table.draft, {}

    def spy_draft(target_table, df, *args, **kwargs):
        writes_by_table.setdefault(target_table.path.rpartition("/")[2], []).append(df)
        return original_draft(target_table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "draft", spy_draft)
    return writes_by_table


@pytest.fixture
def set_aside(monkeypatch):
    """Capture the row count of each DataFrame materialised to scratch storage."""
    original_materialise = Scratch.materialise
    row_counts = []

    def spy_materialise(scratch, df):
        materialised_df = original_materialise(scratch, df)
        row_counts.append(materialised_df.count())
        return materialised_df

    monkeypatch.setattr(Scratch, "materialise", spy_materialise)
    return row_counts


@pytest.fixture
def lookups(spark):
    return table(spark, "site_map", SITES), table(spark, "tariff_bands", BANDS)


def test_payments_are_written_and_corrected_without_repartitioning(
    spark, tmp_path, drafted
):
    vendpark = [paid("V", "2025-09-01", "09.csv"), paid("W", "2025-09-30", "10.csv")]
    warehouse = build(spark, tmp_path, vendpark=vendpark)
    redelivery = corrections.Redelivery(
        raw(spark, VENDPARK, [paid("X", "2025-09-02", "09.csv")])
    )
    corrections.correct_deliveries(warehouse, {VENDPARK: redelivery}, "september")
    assert collect_ordered_by_id(
        warehouse.silver.table("silver_vendpark").read(), "transaction_id"
    ) == ["W", "X"]
    assert [is_repartitioned(df) for df in drafted["silver_vendpark"]] == [False, False]


def test_merge_materialises_only_rows_with_duplicate_or_conflicting_ids(
    spark, tmp_path, lookups, set_aside
):
    payments_table = Table(spark, str(tmp_path / "payments"))
    for day, id_numbers in {
        "2025-05-10": [0, *range(20)],
        "2025-04-10": range(19, 40),
    }.items():
        raw_df = raw(
            spark,
            PARKTECH,
            [paid(f"T{number}", day, "upload.csv") for number in id_numbers],
        )
        incremental.merge_load(payments_table, Load(day), {PARKTECH: raw_df}, *lookups)
    assert collect_multiset(payments_table.read(), "month_label") == {
        ("2025-05",): 19,
        ("2025-04",): 21,
    }
    assert max(set_aside) == 1


@pytest.mark.parametrize("hashes", ["distinct", "colliding", "too many"])
def test_deduplication_matches_with_and_without_scratch_storage(
    spark, monkeypatch, hashes
):
    if hashes == "colliding":
        monkeypatch.setattr(F, "xxhash64", lambda *keys: F.lit(7).cast("long"))
    if hashes == "too many":
        monkeypatch.setattr(duplicates, "_MOST_BROADCAST_HASHES", 1)
    entries = [("A", 2), ("A", 1), ("B", 3), ("B", 3), ("C", 4), (None, 6), ("", 5)]
    raw_df = raw(
        spark,
        PARKTECH,
        [
            paid(transaction_id, f"2025-05-0{day}", "05.csv", vrm="")
            for transaction_id, day in entries
        ],
    )
    with Scratch(spark, "test") as scratch:
        actual = collect_multiset(duplicates.deduplicate(raw_df, PARKTECH, scratch))
    assert (
        actual == collect_multiset(duplicates.deduplicate(raw_df, PARKTECH))
        and actual.total() == 4
    )


def test_partitioned_write_skips_sort_and_stores_timestamps_as_int64(spark, tmp_path):
    df = spark.range(9, numPartitions=1).selectExpr(
        "timestamp_seconds(id) AS time", "string(id % 3) AS month"
    )
    Table(spark, str(tmp_path)).replace(df, "month")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert [
        pq.ParquetFile(file).schema[0].physical_type
        for file in tmp_path.rglob("*.parquet")
    ] == ["INT64"] * 3


def test_session_config_is_restored_when_last_write_finishes_or_fails(spark, configure):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    timestamp_type_key = "spark.sql.parquet.outputTimestampType"
    configure(timestamp_type_key, "TIMESTAMP_MILLIS")
    with pytest.raises(OSError, match="disk full"), table_write_settings(spark):
        with table_write_settings(spark):
            pass
        assert spark.conf.get(max_writers_key) == "16"
        raise OSError("disk full")
    assert (spark.conf.get(max_writers_key), spark.conf.get(timestamp_type_key)) == (
        "0",
        "TIMESTAMP_MILLIS",
    )


def test_merge_skips_repartitioning_and_compresses_id_index(
    spark, tmp_path, lookups, drafted
):
    payments_table = Table(spark, str(tmp_path / "payments"))
    for feed in (PARKTECH, VENDPARK):
        incremental.merge_load(
            payments_table, Load(feed.name), {feed: raw(spark, feed, [{}])}, *lookups
        )
    assert collect_multiset(payments_table.read(), "provider") == {
        ("PARKTECH",): 1,
        ("VENDPARK",): 1,
    }
    assert [is_repartitioned(df) for df in drafted["payments"]] == [False, False]
    assert get_compression_codecs(tmp_path.glob("payments/ids-*/*.parquet")) == {"ZSTD"}


def test_gold_daily_report_shuffles_plates_without_other_measures(
    spark, tmp_path, drafted
):
    rows = [
        {},
        {},
        {"vrm": "XY34 ZZZ"},
        {"vrm": None},
        {"site_key": "?"},
        {"transaction_time": None},
    ]
    payments_table = Table(spark, str(tmp_path / "payments"))
    gold = Layer(spark, str(tmp_path), "gold")
    payments_table.replace(payments(spark, rows, easyentry=[{}]))
    reporting.build_gold(payments_table.read(), gold)
    actual_df = gold.table("gold_revenue_by_site").read()
    expected_df = reports.revenue_by_site(payments_table.read())
    assert (actual_df.dtypes, collect_multiset(actual_df)) == (
        expected_df.dtypes,
        collect_multiset(expected_df),
    )
    plan = get_executed_plan(drafted["gold_revenue_by_site"][0])
    assert set(re.findall(r"keys=\[[^\]]*vrm#\d+\], functions=\[([^\]]*)\]", plan)) == {
        ""
    }


def test_full_build_ranks_only_rows_with_duplicate_ids(
    spark, tmp_path, lookups, monkeypatch
):
    original_keep_first = duplicates.keep_first
    ranked_ids = []

    def spy_keep_first(df, *args):
        ranked_ids.extend(collect_ordered_by_id(df, "transaction_id"))
        return original_keep_first(df, *args)

    monkeypatch.setattr(duplicates, "keep_first", spy_keep_first)
    silver = Layer(spark, str(tmp_path), "silver")
    rows = [{"transaction_id": transaction_id} for transaction_id in "AABC"]
    build_silver(
        {feed: raw(spark, feed, rows) for feed in CURRENT.feeds}, *lookups, silver
    )
    assert collect_ordered_by_id(
        silver.table("silver_parktech").read(), "transaction_id"
    ) == ["A", "B", "C"]
    assert ranked_ids == ["A", "A"]
    assert not list(tmp_path.glob("silver/baytally-*"))


@pytest.mark.parametrize("partition_by", [None, "name"])
def test_stored_tables_are_compressed_with_zstd(spark, tmp_path, partition_by):
    target_table = Table(spark, str(tmp_path))
    df = spark.range(4).selectExpr("id", "string(id % 2) AS name")
    target_table.replace(df, partition_by)
    assert collect_multiset(target_table.read()) == collect_multiset(df)
    assert get_compression_codecs(tmp_path.rglob("*.parquet")) == {"ZSTD"}
