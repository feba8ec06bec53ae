"""Tests for incremental merges, monthly summary refreshes and upload auditing."""

import pytest
from pyspark.sql import functions as F

from baytally.jobs import incremental
from baytally.jobs.id_index import open_id_index
from baytally.operators import reports
from baytally.plans.payments import unified_payments
from baytally.sources.feeds import CURRENT, PARKTECH, VENDPARK
from baytally.sources.inputs import Inputs
from baytally.sources.tables import Load, Table
from tests.support import (
    BANDS,
    SITES,
    at,
    collect_multiset,
    get_executed_plan,
    collect_ordered_by_id,
    payments,
    raw,
    table,
)


def paid(transaction_id, day):
    return {
        "transaction_id": transaction_id,
        "entry_timestamp": day and at(day),
        "transaction_time": day and at(day),
    }


@pytest.fixture
def stored(spark, tmp_path):
    return Table(spark, str(tmp_path / "payments"))


@pytest.fixture
def merge(spark, stored):
    def merge_batch(load_name, parktech=(), vendpark=()):
        raw_feeds = {
            PARKTECH: raw(spark, PARKTECH, parktech),
            VENDPARK: raw(spark, VENDPARK, vendpark),
        }
        lookups = table(spark, "site_map", SITES), table(spark, "tariff_bands", BANDS)
        incremental.merge_load(stored, Load(load_name), raw_feeds, *lookups)

    return merge_batch


def test_merge_upserts_earlier_rows_without_rewriting_other_months(stored, merge):
    may_rows = [paid("A", "2025-05-10"), paid("B", "2025-05-11")]
    merge("first", [*may_rows, paid("C", "2025-06-01"), paid(None, "2025-07-01")])
    june_files = stored.read(partitions=["PARKTECH_2025-06_1"]).inputFiles()
    merge("second", [paid("A", "2025-04-10"), paid("C", "2025-06-02"), paid("", None)])
    assert collect_ordered_by_id(
        stored.read(), "transaction_id", "transaction_time"
    ) == [
        (None, None),
        ("A", at("2025-04-10")),
        ("B", at("2025-05-11")),
        ("C", at("2025-06-01")),
    ]
    assert (
        june_files
        and stored.read(partitions=["PARKTECH_2025-06_1"]).inputFiles() == june_files
    )


def test_upsert_rewrites_only_affected_partitions_and_omits_precedence_column(
    stored, merge
):
    merge("may", [paid(f"T{day}", f"2025-05-{day:02d}") for day in range(1, 32)])
    merge("late", [paid("T10", "2025-04-30")])
    assert (stored.latest().rows_written, stored.read().count()) == (4, 31)
    assert not any("precedence" in column for column in stored.read().columns)


def test_id_index_is_not_shuffled(spark, stored, merge, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    merge("may", [paid(f"T{day}", f"2025-05-{day:02d}") for day in range(1, 32)])
    with open_id_index(stored, buckets=1) as index:
        matched_df = index.matching(
            spark.range(5, 8).selectExpr("concat('PARKTECH:T', id) AS payment_key")
        )
        plan = get_executed_plan(matched_df)
        assert matched_df.count() == 3
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_uncommitted_load_does_not_affect_deduplication(stored, merge, monkeypatch):
    merge("first", [paid("B", "2025-05-10")])
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(Table, "commit", None)
        merge("abandoned", [paid("A", "2025-04-10")])
    merge("third", [paid("A", "2025-06-10")])
    assert collect_ordered_by_id(stored.read(), "transaction_time") == [
        at("2025-06-10"),
        at("2025-05-10"),
    ]


def test_merge_is_atomic_and_idempotent(stored, merge, monkeypatch):
    def fail_commit(*args):
        raise OSError("power cut")

    merge("first", [paid("A", "2025-05-10")])
    second_batch = {
        "parktech": [paid("A", "2025-04-10")],
        "vendpark": [paid("V", "2025-04-10")] * 2,
    }
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(Table, "commit", fail_commit)
        merge("second", **second_batch)
    assert collect_ordered_by_id(stored.read(), "transaction_time") == [
        at("2025-05-10")
    ]
    merge("second", **second_batch)
    merge("second", **second_batch)
    assert collect_ordered_by_id(stored.read(), "transaction_id") == ["A", "V", "V"]


def test_arbitrarily_split_incremental_loads_match_full_build(
    spark, stored, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    for load_number in range(3):
        in_load = F.pmod(F.hash("_ingested_at"), F.lit(3)) == load_number
        raw_feeds = {
            feed: df.filter(in_load) for feed, df in inputs.raw_feeds().items()
        }
        incremental.merge_load(
            stored,
            Load(f"load {load_number}"),
            raw_feeds,
            inputs.site_map(),
            inputs.tariff_bands(),
        )
    assert collect_multiset(incremental.merged_payments(stored)) == collect_multiset(
        unified_payments(inputs), *CURRENT.payment_columns
    )


def test_refresh_rewrites_only_changed_months_and_drops_empty_partitions(
    spark, tmp_path, stored, merge
):
    summary = Table(spark, str(tmp_path / "summary"))
    merge("first", [paid("A", "2025-05-10"), paid("B", "2025-06-01")])
    summary.replace(reports.monthly_summary(stored.read()))
    assert incremental.refresh_monthly_summary(stored, summary) == {
        "2025-05",
        "2025-06",
    }
    june_files = summary.read(partitions=["2025-06"]).inputFiles()

    merge("second", [paid("A", "2025-04-10")])
    merge("third", vendpark=[paid("V", None)])
    assert incremental.refresh_monthly_summary(stored, summary) == {
        "2025-04",
        "2025-05",
        "undated",
    }
    assert incremental.refresh_monthly_summary(stored, summary) == set()
    assert collect_multiset(summary.read()) == collect_multiset(
        reports.monthly_summary(stored.read())
    )
    assert summary.partitions() == {"2025-04", "2025-06", "undated"}
    assert summary.read(partitions=["2025-06"]).inputFiles() == june_files


def test_refresh_rejects_source_table_not_partitioned_by_month(spark, tmp_path, stored):
    stored.replace(payments(spark, [{}]))
    with pytest.raises(LookupError, match="merged"):
        incremental.refresh_monthly_summary(
            stored, Table(spark, str(tmp_path / "summary"))
        )


def test_each_upload_is_audited_once(spark, stored):
    first_upload = [
        {"received_at": at("2025-03-03 10:58")},
        {"received_at": at("2025-03-03 10:58"), "transaction_time": "?"},
    ]
    second_upload = [{"received_at": at("2025-03-03 10:58:01")}]
    for rows in (first_upload, first_upload + second_upload, second_upload):
        incremental.record_loads(stored, {PARKTECH: raw(spark, PARKTECH, rows)})
    assert collect_multiset(
        stored.read(), "row_count", "undated_rows", "late_rows"
    ) == {(2, 1, 0): 1, (1, 0, 1): 1}
