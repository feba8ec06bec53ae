"""Tests for named queries over warehouse layers and for propagating corrections through those layers."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from baytally import cli
from baytally.functions import tax_basis
from baytally.jobs import corrections, medallion
from baytally.jobs.corrections import Redelivery
from baytally.plans.catalogue import named_queries
from baytally.sources.feeds import CURRENT, EASYENTRY, PARKTECH, VENDPARK
from baytally.sources.layers import open_warehouse
from baytally.sources.stored_payments import UNIFIED_TABLE
from baytally.sources.tables import Table
from tests.support import (
    BANDS,
    SITES,
    at,
    collect_multiset,
    collect_ordered_by_id,
    parse_amounts,
    raw,
    table,
    upload,
    write_csv,
)

QUERIES = named_queries()
KIOSK = replace(
    VENDPARK,
    name="kiosk",
    provider="KIOSK",
    site_map_column="kiosk_no",
    basis=tax_basis.gross_only,
)


def paid(transaction_id, day, source_file, **fields):
    timestamps = {"entry_timestamp": at(day), "transaction_time": at(day)}
    return (
        {"transaction_id": transaction_id, "source_file": source_file}
        | timestamps
        | fields
    )


def build(spark, warehouse_dir, parktech=(), vendpark=(), easyentry=(), sites=SITES):
    warehouse = open_warehouse(spark, str(warehouse_dir))
    overrides_by_feed = {PARKTECH: parktech, VENDPARK: vendpark, EASYENTRY: easyentry}
    raw_feeds = {
        feed: raw(spark, feed, rows) for feed, rows in overrides_by_feed.items()
    }
    lookups = table(spark, "site_map", sites), {
        "tariff_bands": table(spark, "tariff_bands", BANDS)
    }
    medallion.run_from_rows(warehouse, raw_feeds, *lookups, vat_rate=Decimal("0.05"))
    return warehouse


def list_commit_files(warehouse_dir):
    return sorted(Path(warehouse_dir).glob("*/*/versions/*.json"))


@pytest.fixture(scope="module")
def four_providers(spark, tmp_path_factory):
    """Build a warehouse at 5% VAT with one payment per provider, adding KIOSK after the initial load."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    warehouse = build(
        spark, warehouse_dir, [{}], [{"feed_charge": "5", "feed_discounted": "5"}], [{}]
    )
    site_map_df = table(spark, "site_map", SITES).withColumn(
        "kiosk_no", F.col("vendpark_slug")
    )
    for _ in range(2):
        corrections.add_provider(
            warehouse,
            CURRENT,
            KIOSK,
            raw(spark, VENDPARK, [{"feed_charge": "21"}]),
            site_map_df,
        )
    return warehouse_dir


@pytest.mark.parametrize("layer", ["", "bronze", "silver", "gold"])
def test_named_queries_include_all_providers_and_use_stored_vat_rate(
    spark, four_providers, layer
):
    summary_df = QUERIES["gold_financial_summary"](spark, str(four_providers / layer))
    providers = ("EASYENTRY", "KIOSK", "PARKTECH", "VENDPARK")
    gross_paid = summary_df.select("provider", "total_gross_paid").collect()
    assert gross_paid == list(zip(providers, parse_amounts("2.4 21 3.5 5.25")))
    totals_df = QUERIES["provider_control_totals"](
        spark, str(four_providers / layer)
    ).filter("vat_rate_ok")
    assert collect_multiset(totals_df, "provider", "effective_vat_rate_pct") == {
        ("KIOSK", 5): 1,
        ("VENDPARK", 5): 1,
    }


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("top_sites", "gold/gold_monthly_summary"),
        ("monthly_settlement", "gold/gold_revenue_by_acquirer"),
        ("silver_quality_checks", f"silver/{UNIFIED_TABLE}"),
        ("hourly_occupancy", f"silver/{UNIFIED_TABLE}"),
    ],
)
def test_named_query_reads_only_its_source_table(spark, four_providers, name, source):
    files = QUERIES[name](spark, str(four_providers)).inputFiles()
    assert files and all(f"/{source}/" in file for file in files)


def test_missing_feed_definition_fails_raw_queries_and_corrections(
    spark, four_providers
):
    with pytest.raises(LookupError, match="bronze_kiosk"):
        QUERIES["raw_fault_profile"](spark, str(four_providers))
    with pytest.raises(LookupError, match="KIOSK"):
        corrections.correct_deliveries(
            open_warehouse(spark, str(four_providers)), {}, "without the kiosk"
        )


def test_corrections_reapply_deduplication_after_withdrawal_and_redelivery(
    spark, tmp_path, monkeypatch
):
    parktech = [
        paid("A", "2025-06-01", "06.csv"),
        paid("A", "2025-07-01", "07.csv"),
        paid("B", "2025-10-01", "10.csv"),
    ]
    vendpark = [paid("V", "2025-09-01", "09.csv"), paid("W", "2025-12-01", "12.csv")]
    warehouse = build(spark, tmp_path, parktech, vendpark)
    unified_table = warehouse.silver.table(UNIFIED_TABLE)
    december_files = unified_table.read(partitions=["2025-12"]).inputFiles()
    redeliveries = {
        PARKTECH: Redelivery(
            raw(spark, PARKTECH, [paid("B", "2025-09-30", "09.csv")]),
            withdrawn=["06.csv"],
        ),
        VENDPARK: Redelivery(
            raw(spark, VENDPARK, [paid("X", "2025-09-02", "09.csv")] * 2)
        ),
    }
    original_commit = Table.commit

    def crash_after_unified_commit(target_table, *args):
        original_commit(target_table, *args)
        if target_table.path == unified_table.path:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "commit", crash_after_unified_commit)
        corrections.correct_deliveries(warehouse, redeliveries, "autumn")
    corrections.correct_deliveries(warehouse, redeliveries, "autumn")

    expected = [
        ("A", "2025-07"),
        ("B", "2025-09"),
        ("W", "2025-12"),
        ("X", "2025-09"),
        ("X", "2025-09"),
    ]
    assert (
        collect_ordered_by_id(unified_table.read(), "transaction_id", "month_label")
        == expected
    )
    parktech_df = warehouse.silver.table("silver_parktech").read()
    assert (
        collect_ordered_by_id(parktech_df, "transaction_id", "month_label")
        == expected[:2]
    )
    monthly_counts = collect_multiset(
        QUERIES["monthly_settlement"](spark, str(tmp_path)),
        "month_label",
        "monthly_transactions",
    )
    assert monthly_counts.keys() == {("2025-07", 1), ("2025-09", 3), ("2025-12", 1)}
    assert unified_table.read(partitions=["2025-12"]).inputFiles() == december_files

    commits_before_rerun = list_commit_files(tmp_path)
    corrections.correct_deliveries(warehouse, redeliveries, "autumn")
    assert list_commit_files(tmp_path) == commits_before_rerun


def test_site_map_correction_backfills_sites_and_prepaid_minutes_idempotently(
    spark, tmp_path
):
    prepaid = paid("E", "2025-04-01", "04.csv", site_key="e2", feed_charge="£1.50")
    warehouse = build(
        spark, tmp_path, [{"transaction_id": "P"}], easyentry=[prepaid], sites=SITES[:3]
    )
    corrections.correct_site_map(warehouse, table(spark, "site_map", SITES))
    unified_table = warehouse.silver.table(UNIFIED_TABLE)
    assert collect_ordered_by_id(
        unified_table.read(), "canonical_site_id", "paid_duration_minutes"
    ) == [("S4", 60), ("S1", None)]
    assert unified_table.latest().emptied == ["2025-04"]
    assert collect_multiset(
        QUERIES["top_sites"](spark, str(tmp_path)), "canonical_site_id"
    ) == {("S1",): 1, ("S4",): 1}

    commits_before_rerun = list_commit_files(tmp_path)
    corrections.correct_site_map(warehouse, table(spark, "site_map", SITES))
    assert list_commit_files(tmp_path) == commits_before_rerun


def test_cli_run_and_correct_support_additional_feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    estate = CURRENT.with_feed(KIOSK)
    for feed in estate.feeds:
        write_csv(
            tmp_path / "in" / f"{feed.name}_03.csv",
            feed.columns,
            [upload(feed, transaction_id=feed.name)],
        )
    write_csv(tmp_path / "in" / "site_map.csv", estate.site_map.columns, SITES)
    write_csv(
        tmp_path / "again" / "kiosk_03.csv",
        KIOSK.columns,
        [upload(KIOSK, transaction_id="resent")],
    )
    write_csv(tmp_path / "tariffs.csv", list(BANDS[0]), BANDS)

    common_args = ["--warehouse", str(tmp_path), "--feed", f"{__name__}:KIOSK"]
    assert (
        cli.main(
            [
                "run",
                *common_args,
                "--source",
                str(tmp_path / "in"),
                "--tariffs",
                str(tmp_path / "tariffs.csv"),
            ]
        )
        == 0
    )
    correction_args = [
        "--source",
        str(tmp_path / "again"),
        "--withdraw",
        "vendpark/vendpark_03.csv",
        "--id",
        "march",
    ]
    assert cli.main(["correct", *common_args, *correction_args]) == 0
    unified_df = open_warehouse(spark, str(tmp_path)).silver.table(UNIFIED_TABLE).read()
    assert collect_ordered_by_id(unified_df, "transaction_id") == [
        "easyentry",
        "parktech",
        "resent",
    ]
