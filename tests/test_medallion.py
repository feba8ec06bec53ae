"""End-to-end pipeline tests from CSV files to reports, using both the Python API and the CLI."""

from dataclasses import replace
from decimal import Decimal

import pytest

from baytally import cli
from baytally.functions import numbers, tax_basis, times
from baytally.jobs import medallion, reporting
from baytally.jobs.cleansing import QUALITY_CHECKS, build_silver
from baytally.jobs.medallion import Stage
from baytally.operators import feed_audits
from baytally.sources.feeds import CURRENT, LEGACY, Feed
from baytally.sources.layers import Layer, VerificationError
from baytally.sources.stored_payments import UNIFIED_TABLE
from tests.support import (
    BANDS,
    SITES,
    at,
    collect_multiset,
    payments,
    raw,
    table,
    upload,
    write_csv,
)


def write_source_files(directory, generation=CURRENT, sites=SITES):
    """Write the site map and one CSV per provider, each with three rows and two distinct IDs."""
    for feed in generation.feeds:
        rows = [upload(feed, transaction_id=transaction_id) for transaction_id in "AAB"]
        write_csv(directory / f"{feed.name}_march_2025.csv", feed.columns, rows)
    write_csv(directory / "site_map.csv", generation.site_map.columns, sites)
    return str(directory)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(source_dir, **kwargs):
        bands_df = table(spark, "tariff_bands", BANDS)
        counts_df = medallion.run(
            spark, source_dir, str(tmp_path), tariff_bands=bands_df, **kwargs
        )
        return {row.table_name: row.row_count for row in counts_df.collect()}

    return run_pipeline


def test_resumed_run_skips_completed_tables(spark, tmp_path, run):
    source_dir = write_source_files(tmp_path / "in")
    assert len(run(source_dir, run_id="night", through=Stage.CLEANSING)) == 8
    counts = run(source_dir, run_id="night")
    unified_table = Layer(spark, str(tmp_path), "silver").table(UNIFIED_TABLE)
    assert (
        len(counts),
        counts["bronze_parktech"],
        counts["silver_parktech"],
        counts[UNIFIED_TABLE],
    ) == (14, 3, 2, 8)
    assert unified_table.latest().number == 0
    assert (
        tuple(unified_table.read().columns[: len(CURRENT.payment_columns)])
        == CURRENT.payment_columns
    )
    assert unified_table.read().columns[-2:] == ["month_label", "_cleansed_at"]

    assert run(source_dir, run_id="next night") == counts
    assert unified_table.latest().number == 1


def test_downstream_layers_are_not_built_after_failure(tmp_path, run):
    source_dir = write_source_files(tmp_path / "in")
    (tmp_path / "in" / "vendpark_april_2025.csv").write_text("not,the,header\n1,2,3\n")
    with pytest.raises(Exception, match="header"):
        run(source_dir)
    assert not (tmp_path / "silver").exists() and not (tmp_path / "gold").exists()


def test_new_provider_requires_only_feed_definition_and_join_key(spark, tmp_path, run):
    kiosk = Feed(
        name="kiosk",
        provider="KIOSK",
        site_map_column="kiosk_no",
        columns=("sale", "machine", "sold", "price"),
        fields={
            "transaction_id": "sale",
            "site_key": "machine",
            "transaction_time": "sold",
        }
        | {"feed_charge": "price", "feed_discounted": "price"},
        basis=tax_basis.net_of_vat,
        read_time=times.make_timestamp_parser("yyyyMMdd-HHmm", "[0-9]{8}-[0-9]{4}"),
        read_amount=numbers.currency_amount,
    )
    generation = CURRENT.with_feed(kiosk)
    source_dir = write_source_files(
        tmp_path / "in", generation, [SITES[0] | {"kiosk_no": "K7"}, *SITES[1:]]
    )
    sale = {"sale": "1", "machine": "K7", "sold": "20250301-0915", "price": "5.00 GBP"}
    write_csv(tmp_path / "in" / "kiosk_march_2025.csv", kiosk.columns, [sale])

    assert run(source_dir, generation=generation)["silver_kiosk"] == 1
    summary_df = (
        Layer(spark, str(tmp_path), "gold")
        .table("gold_monthly_summary")
        .read()
        .filter("provider = 'KIOSK'")
    )
    assert collect_multiset(
        summary_df, "canonical_site_id", "total_amount_paid", "peak_daily_revenue"
    ) == {("S1", 6, 13): 1}
    bronze_df = Layer(spark, str(tmp_path), "bronze").table("bronze_kiosk").read()
    faults_df = feed_audits.profile_faults({kiosk: bronze_df}).filter("fault_rows > 0")
    assert collect_multiset(faults_df, "fault") == {("missing_duration",): 1}


def test_failed_quality_checks_are_reported_without_dropping_rows(
    spark, tmp_path, caplog
):
    silver = Layer(spark, str(tmp_path), "silver")
    raw_feeds = {feed: raw(spark, feed, [{"site_key": "?"}]) for feed in CURRENT.feeds}
    failed_checks = build_silver(
        raw_feeds,
        table(spark, "site_map", SITES),
        table(spark, "tariff_bands", BANDS),
        silver,
    )
    assert failed_checks == {"unmapped_site": 3}
    assert "unmapped_site" in caplog.text
    assert (
        silver.table(UNIFIED_TABLE).read().count(),
        silver.table(QUALITY_CHECKS).read().count(),
    ) == (3, 9)


def test_month_filter_prunes_partitions(spark, tmp_path):
    silver = Layer(spark, str(tmp_path), "silver")
    rows = [{}, {"transaction_id": "T2", "transaction_time": at("2025-04-30 23:59")}]
    raw_feeds = {feed: raw(spark, feed, rows) for feed in CURRENT.feeds}
    build_silver(
        raw_feeds,
        table(spark, "site_map", SITES),
        table(spark, "tariff_bands", BANDS),
        silver,
    )
    april_df = (
        silver.table(UNIFIED_TABLE)
        .read()
        .filter("month_label = '2025-04'")
        .select("transaction_id")
    )
    assert collect_multiset(april_df) == {("T2",): 3}
    scan = april_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (scan.metrics().apply("numFiles").value(), len(april_df.inputFiles())) == (
        3,
        6,
    )


def test_inconsistent_reports_fail_verification_and_are_not_committed(
    spark, tmp_path, monkeypatch
):
    valid_report = reporting.REPORTS[CURRENT.name][0]
    lossy_report = valid_report._replace(
        table_name="lossy",
        build=lambda df: valid_report.build(df.filter("provider = 'PARKTECH'")),
    )
    monkeypatch.setitem(reporting.REPORTS, "faulty", (valid_report, lossy_report))
    with pytest.raises(VerificationError):
        gold = Layer(spark, str(tmp_path), "gold")
        reporting.build_gold(
            payments(spark, [{}], [{}]), gold, replace(CURRENT, name="faulty")
        )
    assert (
        gold.table(valid_report.table_name).latest()
        is gold.table("lossy").latest()
        is None
    )


def test_cli_loads_current_and_legacy_feeds_into_one_warehouse(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    write_csv(tmp_path / "tariffs.csv", list(BANDS[0]), BANDS)
    warehouse_args = ["--warehouse", str(tmp_path), "--publish"]
    current_args = [
        "--source",
        write_source_files(tmp_path / "new"),
        "--tariffs",
        str(tmp_path / "tariffs.csv"),
        "--vat-rate",
        "0.05",
    ]
    legacy_args = ["--source", write_source_files(tmp_path / "old", LEGACY), "--legacy"]
    assert (
        cli.main(
            [
                "run",
                *warehouse_args,
                *current_args,
                "--layers",
                "bronze",
                "silver",
                "reports",
            ]
        )
        == 0
    )
    assert cli.main(["run", *warehouse_args, *legacy_args]) == 0

    vendpark_df = spark.table("reports.gold_financial_summary").filter(
        "provider = 'VENDPARK'"
    )
    assert vendpark_df.first().total_gross_paid == Decimal("5.25")
    assert spark.table("legacy_gold.legacy_monthly_summary").count() == 3
    assert cli.main(["history", str(tmp_path / "silver" / UNIFIED_TABLE)]) == 0
    assert "replace" in capsys.readouterr().out

    bronze_query_args = [
        "--data",
        str(tmp_path / "bronze"),
        "--set",
        "vat_rate=0.05",
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(["query", "silver_easyentry", *bronze_query_args]) == 0
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_multiset(
        spark.table("silver.silver_easyentry"), *CURRENT.payment_columns
    )


def test_cli_validates_lists_and_exports(
    spark, tmp_path, capsys, monkeypatch, sample_dir
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    source_dir = write_source_files(tmp_path / "in")
    assert cli.main(["validate", "--source", source_dir]) == 0
    assert cli.main(["validate", "--source", source_dir, "--legacy"]) == 1
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "parktech_march_2025.csv: wrong header" in stdout and "payment_mix" in stdout

    export_args = [
        "--data",
        sample_dir,
        "--output",
        str(tmp_path / "out"),
        "--format",
        "csv",
    ]
    assert cli.main(["query", "provider_control_totals", *export_args]) == 0
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 3
    assert (
        cli.main(
            [
                "query",
                "vat_rate_change",
                "--data",
                sample_dir,
                "--set",
                "vat_rates=0.05,0.1",
            ]
        )
        == 0
    )
    assert "0.0500" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="closing_date"):
        cli.main(
            [
                "query",
                "unsettled_ageing",
                "--data",
                sample_dir,
                "--set",
                "day=2026-01-31",
            ]
        )
