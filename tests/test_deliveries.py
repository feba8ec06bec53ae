"""Tests for CSV ingestion and validation. The malformed files are synthetic."""

from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from baytally.jobs.landing import ingest_deliveries, compute_control_totals
from baytally.sources.deliveries import DeliveryError, validate_deliveries
from baytally.sources.feeds import PARKTECH, Layout
from baytally.sources.layers import Layer
from tests.support import collect_multiset, upload, write_csv

NOTES_LAYOUT = Layout(name="notes", columns=("first", "second", "third"))
OTHER = Layout(name="other", columns=("only",))
LAST_LAYOUT = Layout(name="last", columns=("only",))


@pytest.fixture
def bronze(spark, tmp_path):
    return Layer(spark, str(tmp_path / "warehouse"), "bronze")


def test_ingestion_preserves_arbitrary_text(bronze, tmp_path):
    rng = Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        " ",
        "\t",
        "#",
        "é",
        "£",
        "🚗",
        "null",
        "'",
        ";",
        " ",
        "a",
    ]
    rows = [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in NOTES_LAYOUT.columns
        }
        for _ in range(3000)
    ]
    rows.append({"first": "x" * 50_000})
    write_csv(tmp_path / "in" / "notes.csv", NOTES_LAYOUT.columns, rows)
    ingest_deliveries(str(tmp_path / "in"), bronze, [NOTES_LAYOUT])

    expected = [
        tuple(row.get(name) or None for name in NOTES_LAYOUT.columns) for row in rows
    ]
    cells = [cell for row in expected for cell in row]
    assert sorted(
        collect_multiset(
            bronze.table("bronze_notes").read(), *NOTES_LAYOUT.columns
        ).elements(),
        key=str,
    ) == sorted(expected, key=str)
    assert collect_multiset(compute_control_totals(bronze, [NOTES_LAYOUT])).keys() == {
        (
            "bronze_notes",
            "notes.csv",
            len(rows),
            cells.count(None),
            sum(len(cell or "") for cell in cells),
        )
    }


def test_ingestion_adds_load_timestamp_and_delivery_basename(bronze, tmp_path):
    source_dir = tmp_path / "in box"
    files = [
        "notes_[3].csv",
        "notes/a b+c%é.csv",
        "notes/parts.csv/0.csv",
        "notes/parts.csv/1.csv",
        "notes/.partial",
    ]
    for name in [*files, "notebook.csv"]:
        write_csv(source_dir / name, NOTES_LAYOUT.columns, [{"first": "x"}])
    ingest_deliveries(
        str(source_dir), bronze, [NOTES_LAYOUT], now=datetime(2025, 4, 1, tzinfo=UTC)
    )
    bronze_df = bronze.table("bronze_notes").read()
    assert collect_multiset(bronze_df, "_source_file") == {
        ("notes_[3].csv",): 1,
        ("a b+c%é.csv",): 1,
        ("parts.csv",): 2,
    }
    assert collect_multiset(bronze_df, "_ingested_at") == {(datetime(2025, 4, 1),): 4}


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("second,first,third\na,b,c\n", "wrong header"),
        ("FIRST,SECOND,THIRD\na,b,c\n", "wrong header"),
        ("", "wrong header"),
        ("first,second,third\na,b\n", "1 malformed"),
        ("first,second,third\na,b,c,d\n", "1 malformed"),
    ],
)
def test_invalid_file_aborts_load_and_leaves_its_table_unchanged(
    bronze, tmp_path, content, complaint
):
    def write_deliveries(dir_name, value):
        for layout in (OTHER, NOTES_LAYOUT, LAST_LAYOUT):
            write_csv(
                tmp_path / dir_name / f"{layout.name}.csv",
                layout.columns,
                [dict.fromkeys(layout.columns, value)],
            )
        return str(tmp_path / dir_name)

    ingest_deliveries(
        write_deliveries("monday", "old"), bronze, [OTHER, NOTES_LAYOUT, LAST_LAYOUT]
    )
    second_load_dir = write_deliveries("tuesday", "new")
    (tmp_path / "tuesday" / "notes.csv").write_text(content)
    with pytest.raises(DeliveryError, match=complaint):
        ingest_deliveries(second_load_dir, bronze, [OTHER, NOTES_LAYOUT, LAST_LAYOUT])
    values = {
        name: bronze.table(f"bronze_{name}").read().first()[0]
        for name in ("other", "notes", "last")
    }
    assert values == {"other": "new", "notes": "old", "last": "old"}
    assert [
        len(list(Path(bronze.path, f"bronze_{name}", "data").iterdir()))
        for name in values
    ] == [2, 1, 1]


def test_missing_source_raises_but_empty_directory_creates_empty_table(
    bronze, tmp_path
):
    (tmp_path / "in" / "notes").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="other"):
        ingest_deliveries(str(tmp_path / "in"), bronze, [NOTES_LAYOUT, OTHER])
    assert (
        bronze.table("bronze_notes").read().count(),
        bronze.table("bronze_other").latest(),
    ) == (0, None)


def test_validation_reports_every_delivery_when_files_span_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    feed_dir = tmp_path / "parktech"
    columns = PARKTECH.columns
    rows = [
        upload(PARKTECH, site_name='Upper, "north", \\'),
        upload(PARKTECH, psp_reference=""),
        {},
    ] * 20
    for name in ("good.csv", "short.csv", "long.csv", "parts.csv/0.csv"):
        write_csv(feed_dir / name, columns, rows)
    write_csv(
        feed_dir / "parts.csv/1.csv", (columns[1], columns[0], *columns[2:]), rows
    )
    write_csv(feed_dir / "header_only.csv", columns, [])
    (feed_dir / "nothing.csv").touch()
    for name, field_count in {
        "short.csv": len(columns) - 1,
        "long.csv": len(columns) + 1,
    }.items():
        with (feed_dir / name).open("a") as file:
            file.write(",".join(['"a,b"'] * field_count) + "\n\n")

    assert collect_multiset(
        validate_deliveries(spark, str(tmp_path), [PARKTECH]).drop("provider")
    ).keys() == {
        ("good.csv", True, 60, 0, True),
        ("short.csv", True, 61, 1, False),
        ("long.csv", True, 61, 1, False),
        ("parts.csv", False, 120, 0, False),
        ("header_only.csv", True, 0, 0, True),
        ("nothing.csv", False, 0, 0, False),
    }
