"""Streaming tests, including restarts between uploads and crashes between a batch's write and its checkpoint."""

from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from baytally import cli
from baytally.operators.settlement import find_candidate_sales
from baytally.sources.feeds import CURRENT, PARKTECH, VENDPARK
from baytally.sources.layers import Layer
from baytally.sources.tables import Load, Table
from baytally.streaming.faults import start_quality_monitor
from baytally.streaming.ingest import start_cleansing, start_landing
from baytally.streaming.revenue import start_hourly_revenue
from baytally.streaming.runner import TriggerConfig, await_termination
from baytally.streaming.settlement import apply_batch, start_matching
from tests.support import (
    BANDS,
    SCHEMAS,
    SITES,
    at,
    collect_multiset,
    feed_schema,
    collect_ordered_by_id,
    table,
    upload,
    write_csv,
    write_extracts,
    write_parquet,
)


class StreamSourceDirectory:
    """A streaming source directory where each call writes one new Parquet file."""

    def __init__(self, directory):
        self.path = str(directory)
        self._numbers = count()
        for name in (*(feed.name for feed in CURRENT.feeds), "settlement_lines"):
            (directory / name).mkdir(parents=True)

    def upload(self, feed, *overrides):
        rows = [upload(feed, **fields) for fields in overrides]
        write_parquet(
            f"{self.path}/{feed.name}/{next(self._numbers)}.parquet",
            feed_schema(feed),
            rows,
        )

    def settle(self, **dates_by_ref):
        rows = [
            dict(psp_reference=ref, settlement_date=day, line_type="SALE")
            for ref, day in dates_by_ref.items()
        ]
        write_parquet(
            f"{self.path}/settlement_lines/{next(self._numbers)}.parquet",
            SCHEMAS["settlement_lines"],
            rows,
        )


@pytest.fixture
def inbox(tmp_path):
    return StreamSourceDirectory(tmp_path / "inbox")


@pytest.fixture
def live(spark, tmp_path):
    return Layer(spark, str(tmp_path), "live")


@contextmanager
def crash_after_the_first_commit():
    original_commit = Table.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "commit", commit_and_crash)
        yield


def test_landing_ingests_each_file_exactly_once_and_fails_on_invalid_header(
    tmp_path, live
):
    def run_stream():
        await_termination(
            start_landing(
                str(tmp_path / "in"), live, [PARKTECH], TriggerConfig(max_files=1)
            )
        )

    write_csv(
        tmp_path / "in" / "parktech_1.csv", PARKTECH.columns, [upload(PARKTECH)] * 2
    )
    write_csv(
        tmp_path / "in" / "parktech" / "2.csv", PARKTECH.columns, [upload(PARKTECH)]
    )
    run_stream()
    write_csv(tmp_path / "in" / "parktech_3.csv", PARKTECH.columns, [upload(PARKTECH)])
    with crash_after_the_first_commit():
        run_stream()
    run_stream()
    run_stream()
    write_csv(
        tmp_path / "in" / "parktech_4.csv", PARKTECH.columns[::-1], [upload(PARKTECH)]
    )
    with pytest.raises(StreamingQueryException, match="header"):
        run_stream()
    rows_per_file = collect_multiset(
        live.table("bronze_parktech").read(), "_source_file"
    )
    assert rows_per_file == {
        ("parktech_1.csv",): 2,
        ("2.csv",): 1,
        ("parktech_3.csv",): 1,
    }


@pytest.mark.parametrize("content", ["", ",".join(PARKTECH.columns).upper() + "\n"])
def test_landing_fails_on_empty_file_or_wrong_header_case(tmp_path, live, content):
    write_csv(
        tmp_path / "in box" / "parktech_[1]+%.csv", PARKTECH.columns, [upload(PARKTECH)]
    )
    await_termination(start_landing(str(tmp_path / "in box"), live, [PARKTECH]))
    (tmp_path / "in box" / "parktech_2.csv").write_text(content)
    with pytest.raises(StreamingQueryException, match="parktech_2.csv: wrong header"):
        await_termination(start_landing(str(tmp_path / "in box"), live, [PARKTECH]))
    assert live.table("bronze_parktech").read().count() == 1


def test_late_arriving_row_with_earlier_entry_updates_unified_table(spark, inbox, live):
    unified_table = live.table("payments")

    def run_stream():
        lookups = table(spark, "site_map", SITES), table(spark, "tariff_bands", BANDS)
        await_termination(start_cleansing(inbox.path, unified_table, *lookups))
        return collect_ordered_by_id(
            unified_table.read(), "transaction_id", "entry_timestamp"
        )

    inbox.upload(PARKTECH, {"transaction_id": "A"})
    inbox.upload(VENDPARK, {"transaction_id": "V"})
    assert run_stream() == [("A", at("10:00")), ("V", at("10:00"))]
    inbox.upload(
        PARKTECH,
        {
            "transaction_id": "A",
            "entry_timestamp": at("09:00"),
            "received_at": at("2026-01-01"),
        },
    )
    inbox.upload(VENDPARK, {"transaction_id": "V"})
    with crash_after_the_first_commit():
        run_stream()
    assert run_stream() == [("A", at("09:00")), ("V", at("10:00")), ("V", at("10:00"))]


def test_cli_streams_uploads_and_refreshes_affected_months(
    spark, tmp_path, inbox, live, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    lookup_dir = write_extracts(
        tmp_path / "lookups", {"site_map": SITES, "tariff_bands": BANDS}
    )
    warehouse_args = ["--warehouse", str(tmp_path)]
    inbox.upload(PARKTECH, {})
    assert (
        cli.main(
            [
                "stream",
                "cleansing",
                "--source",
                inbox.path,
                "--data",
                lookup_dir,
                *warehouse_args,
            ]
        )
        == 0
    )
    assert (
        cli.main(["refresh", *warehouse_args])
        == cli.main(["refresh", *warehouse_args])
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        "refreshed: 2025-03",
        "refreshed: nothing",
    ]
    assert live.table(
        "gold_monthly_summary"
    ).read().first().total_amount_paid == Decimal("3.50")


def test_processing_time_trigger_keeps_ingesting_new_files(spark, inbox, live):
    faults_table = live.table("faults")
    query = start_quality_monitor(
        inbox.path,
        faults_table,
        table(spark, "site_map", SITES),
        pace=TriggerConfig(every="1 second"),
    )
    try:
        for upload_count in (1, 2):
            inbox.upload(VENDPARK, {})
            query.processAllAvailable()
            assert collect_multiset(faults_table.read(), "row_count") == {
                (upload_count,): 4
            }
    finally:
        query.stop()


@pytest.fixture
def run_hourly(spark, inbox, live):
    def run_stream():
        tables = live.table("hourly"), live.table("set_aside"), live.table("counted")
        query = start_hourly_revenue(
            inbox.path,
            *tables,
            table(spark, "site_map", SITES),
            feeds=[PARKTECH, VENDPARK],
        )
        await_termination(query)
        return query

    return run_stream


def test_hourly_revenue_deduplicates_resent_rows_and_quarantines_late_rows(
    inbox, live, run_hourly
):
    deadline = at("10:58") + timedelta(hours=48)
    inbox.upload(PARKTECH, {}, {"product_id": ""}, {"transaction_time": "?"})
    run_hourly()
    inbox.upload(
        PARKTECH, {"received_at": deadline}, {"received_at": deadline, "vrm": "OTHER"}
    )
    inbox.upload(VENDPARK, {"received_at": deadline + timedelta(seconds=1)})
    with crash_after_the_first_commit():
        run_hourly()
    run_hourly()
    assert collect_multiset(live.table("hourly").read()) == {
        (at("10:00"), "S1", 2, Decimal(7), Decimal("1.16")): 1
    }
    assert collect_multiset(
        live.table("set_aside").read(), "provider", "transaction_time"
    ) == {
        ("PARKTECH", None): 1,
        ("VENDPARK", at("10:58")): 1,
    }


def make_event(day, **fields):
    return {"transaction_time": at(day), "received_at": at(day), **fields}


def test_clock_skew_and_uneven_feed_progress_do_not_drop_rows(inbox, live, run_hourly):
    future_dated = {"transaction_time": at("2031-01-01")}
    inbox.upload(PARKTECH, future_dated, make_event("2025-06-01"))
    inbox.upload(VENDPARK, make_event("2025-03-01"))
    run_hourly()
    inbox.upload(VENDPARK, make_event("2025-03-02"), make_event("2025-09-01"))
    inbox.upload(PARKTECH, make_event("2025-09-01", **future_dated))
    run_hourly()
    days = ("2025-03-01", "2025-03-02", "2025-06-01", "2025-09-01", "2031-01-01")
    assert collect_multiset(live.table("hourly").read(), "hour_start", "payments") == {
        (at(day), 1): 1 for day in days
    }


def test_out_of_order_file_counts_once_and_idle_feed_accumulates_no_state(
    inbox, live, run_hourly
):
    for day in ("2025-06-01", "2025-05-01", "2025-05-01"):
        inbox.upload(PARKTECH, make_event(day))
        assert run_hourly().lastProgress.stateOperators == []
    hourly_counts = collect_multiset(
        live.table("hourly").read(), "hour_start", "payments"
    )
    assert hourly_counts == {(at("2025-05-01"), 1): 1, (at("2025-06-01"), 1): 1}


def test_each_upload_counts_in_four_sliding_windows_regardless_of_arrival_order(
    spark, inbox, live
):
    def run_stream():
        await_termination(
            start_quality_monitor(
                inbox.path, live.table("faults"), table(spark, "site_map", SITES)
            )
        )

    inbox.upload(PARKTECH, {"received_at": at("06:00"), "site_key": "?"})
    run_stream()
    inbox.upload(PARKTECH, {"received_at": at("05:59:59"), "payment_method": "unknown"})
    with crash_after_the_first_commit():
        run_stream()
    run_stream()
    assert collect_multiset(
        live.table("faults").read(),
        "window_start",
        "row_count",
        "unknown_methods",
        "unmapped_sites",
    ) == {
        (at("2025-02-28 06:00"), 1, 1, 0): 1,
        (at("2025-02-28 12:00"), 2, 1, 1): 1,
        (at("2025-02-28 18:00"), 2, 1, 1): 1,
        (at("00:00"), 2, 1, 1): 1,
        (at("06:00"), 1, 0, 1): 1,
    }


def test_payments_match_sales_regardless_of_arrival_order(inbox, live):
    def run_stream():
        await_termination(
            start_matching(inbox.path, live.table("unsettled"), live.table("sales"))
        )
        return sorted(
            row.psp_reference for row in live.table("unsettled").read().collect()
        )

    def upload_payments(*references):
        inbox.upload(
            PARKTECH,
            *(
                {"psp_reference": ref, "transaction_time": at("2025-03-28")}
                for ref in references
            ),
        )

    upload_payments("waits", "overdue", "N/A")
    inbox.settle(early=date(2025, 3, 28), next_month=date(2025, 4, 4))
    assert run_stream() == ["overdue", "waits"]
    inbox.settle(waits=date(2025, 3, 29), overdue=date(2025, 4, 5))
    with crash_after_the_first_commit():
        run_stream()
    assert run_stream() == ["overdue"]
    upload_payments("early", "next_month", "waits", "overdue", "overdue")
    assert run_stream() == ["overdue"]


def test_skewed_join_key_does_not_create_oversized_partition(spark, live, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_key = "if(id % 3 = 0, 'ERROR', string(id)) AS psp_reference"
    sales_df = spark.range(30_000).selectExpr(
        skewed_key, "date'2025-03-01' + int(id % 20) AS settlement_date"
    )
    payments_df = spark.range(30_001, 0, -1).selectExpr(
        "'P' AS provider",
        skewed_key,
        "timestamp(id) AS transaction_time",
        "1.00 AS amount_paid",
        "id",
    )
    payments_df = payments_df.withColumn(
        "due_date", F.expr("date'2025-03-03' + int(id % 20)")
    ).drop("id")
    unsettled = live.table("unsettled")
    sales = live.table("sales")
    for batch_id, (lines, payments) in enumerate(
        [(sales_df, payments_df.limit(0)), (sales_df.limit(0), payments_df)]
    ):
        apply_batch(
            unsettled,
            sales,
            lines.unionByName(payments, allowMissingColumns=True),
            Load("test", batch_id),
            7,
        )

    assert collect_multiset(unsettled.read(), "psp_reference") == {("30001",): 1}
    assert sales.read().filter("psp_reference = 'ERROR'").count() == 20
    assert (
        max(
            collect_multiset(
                find_candidate_sales(sales.read(), payments_df), F.spark_partition_id()
            ).values()
        )
        < 30_000 / 10
    )
