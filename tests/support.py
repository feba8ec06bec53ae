"""Helpers for building test inputs and comparing results. All plates, IDs and references in the tests are synthetic."""

import csv
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from baytally.operators.conform import cleanse, enrich
from baytally.sources.feeds import CURRENT, EASYENTRY, LEGACY, PARKTECH, VENDPARK
from baytally.sources.inputs import with_upload_lineage

_PRICE_TYPE = pa.decimal128(12, 2)

# One line per named query: the query name followed by its output schema.
COLUMN_TYPES = dict(
    line.split()
    for line in (Path(__file__).parent / "column_types.txt").read_text().splitlines()
)


def _build_schema(string_columns, **typed_columns):
    return pa.schema(
        [*((name, pa.string()) for name in string_columns), *typed_columns.items()]
    )


def feed_schema(feed, timezone=None):
    return _build_schema(
        [*feed.columns, "source_file"], received_at=pa.timestamp("us", timezone)
    )


SCHEMAS = {
    **{f"{feed.name}_feed": feed_schema(feed) for feed in CURRENT.feeds},
    **{f"legacy_{feed.name}_feed": feed_schema(feed) for feed in LEGACY.feeds},
    "site_map": _build_schema(CURRENT.site_map.columns),
    "tariff_bands": _build_schema(
        ["site_key"],
        max_minutes=pa.int32(),
        price=_PRICE_TYPE,
        typical_minutes=pa.int32(),
    ),
    "discount_schemes": _build_schema(
        ["discount_code", "product_id", "discount_type"],
        discount_value=pa.decimal128(6, 4),
    ),
    "payment_routes": _build_schema(
        ["provider", "psp", "default_acquirer", "amex_acquirer"]
    ),
    "settlement_lines": _build_schema(
        ["acquirer", "psp", "merchant_id", "psp_reference", "line_type"],
        line_id=pa.int64(),
        transaction_date=pa.date32(),
        settlement_date=pa.date32(),
        amount=_PRICE_TYPE,
        fee=_PRICE_TYPE,
    ),
    "cash_collections": _build_schema(
        ["canonical_site_id", "remark"],
        bag_id=pa.int64(),
        collected_at=pa.timestamp("us"),
        counted_amount=_PRICE_TYPE,
    ),
}

SITES = [
    {
        "canonical_site_id": "S1",
        "capacity": "80",
        "site_type": "barrier_anpr",
        "parktech_id": "P1",
    },
    {
        "canonical_site_id": "S2",
        "capacity": "240",
        "site_type": "barrier_anpr",
        "vendpark_slug": "v1",
    },
    {
        "canonical_site_id": "S3",
        "site_type": "barrier_ticket",
        "ticket_prefix": "AB",
        "easyentry_uuid": "e1",
    },
    {
        "canonical_site_id": "S4",
        "site_type": "barrierless",
        "easyentry_uuid": "e2",
        "payment_type": "prepay",
    },
    {
        "canonical_site_id": "S5",
        "capacity": "10",
        "site_type": "barrier_anpr",
        "parktech_id": "P2",
    },
    {
        "canonical_site_id": "S6",
        "capacity": "10",
        "site_type": "barrier_anpr",
        "parktech_id": "P3",
    },
]
SITES = [
    {
        "payment_type": "pay_on_exit",
        "capacity": "50",
        "open_hour": "8",
        "close_hour": "18",
    }
    | s
    for s in SITES
]

BANDS = [
    {
        "site_key": key,
        "max_minutes": minutes,
        "price": Decimal(price),
        "typical_minutes": minutes - 15,
    }
    for key, prices in {
        "P1": "3.50 5.50 8.00",
        "v1": "2.00 3.50 5.50",
        "e2": "1.50 2.50 2.50",
    }.items()
    for minutes, price in zip((60, 120, 240), prices.split())
]

DISCOUNT_SCHEMES = [
    {"discount_code": "FREE", "discount_type": "free", "discount_value": Decimal(1)},
    {
        "discount_code": "QUARTER",
        "discount_type": "percentage",
        "discount_value": Decimal("0.25"),
    },
    {"discount_code": "TWO-HOURS", "discount_type": "2hr_free"},
]

_VALID_FIELDS = {
    "PARKTECH": {
        "site_key": "P1",
        "feed_charge": "3.5",
        "feed_discount": "0",
        "feed_discounted": "3.5",
    }
    | {"feed_vat": "0.58", "feed_paid": "3.5", "feed_vat_rate": "0.2"},
    "VENDPARK": {"site_key": "v1", "feed_charge": "1.67", "feed_discounted": "1.67"}
    | {"feed_vat": "0.33", "feed_paid": "2.0", "feed_vat_rate": "0.2"},
    "EASYENTRY": {"site_key": "e1", "feed_charge": "£2.40", "feed_discounted": "£2.40"}
    | {"feed_vat": "£0.40", "feed_paid": "£2.40", "feed_vat_rate": "20"},
}


def at(text):
    """Parse an ISO date or datetime. A bare time such as ``"10:00"`` defaults to 1 March 2025."""
    return datetime.fromisoformat(text if "-" in text else f"2025-03-01 {text}")


def parse_amounts(text):
    """Parse space-separated amounts such as ``"1.50 - 2"`` into a tuple of Decimals, with ``-`` for null."""
    return tuple(None if amount == "-" else Decimal(amount) for amount in text.split())


def upload(feed, **fields):
    """Build a row in the feed's source column names and formats, with ``fields`` overriding valid defaults."""
    values = {
        "transaction_id": "T1",
        "vrm": "AB12 CDE",
        "entry_timestamp": at("10:00"),
        "exit_timestamp": at("11:00"),
        "transaction_time": at("10:58"),
        "duration_minutes": "60",
        "vehicle_type": "CAR",
        "payment_method": "DEBIT_CARD",
        "card_scheme": "VISA",
        "psp": "PSP",
        "acquirer": "BANK",
        "psp_reference": "R1",
        **_VALID_FIELDS.get(feed.provider, {}),
        **fields,
    }
    row = {
        "source_file": values.pop("source_file", "march.csv"),
        "received_at": values.pop("received_at", at("12:00")),
    }
    timestamp_format = (
        "%d/%m/%Y %H:%M" if feed.provider == "VENDPARK" else "%Y-%m-%dT%H:%M:%SZ"
    )
    for field, value in values.items():
        if column := feed.column_for(field):
            row[column] = (
                value.strftime(timestamp_format)
                if isinstance(value, datetime)
                else value
            )
    return row


def table(spark, name, rows):
    """Create a DataFrame from dict rows using the named extract's schema."""
    schema = SCHEMAS[name]
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if field.name == "collected_at"
            else field
        )
        for field in schema
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(utc_fields)))


def raw(spark, feed, overrides):
    """Create a raw feed DataFrame with lineage columns and one row per dict of field overrides."""
    arrow_table = pa.Table.from_pylist(
        [upload(feed, **fields) for fields in overrides], feed_schema(feed, "UTC")
    )
    return with_upload_lineage(spark.createDataFrame(arrow_table))


def payments(spark, parktech=(), vendpark=(), easyentry=(), sites=SITES):
    """Build cleansed and enriched payments from each provider's field overrides."""
    overrides = {PARKTECH: parktech, VENDPARK: vendpark, EASYENTRY: easyentry}
    raw_feeds = {
        feed: raw(spark, feed, assign_ordered_ids(rows))
        for feed, rows in overrides.items()
        if rows
    }
    lookups = table(spark, "site_map", sites), table(spark, "tariff_bands", BANDS)
    return enrich(cleanse(raw_feeds), CURRENT.feeds, *lookups)


def assign_ordered_ids(overrides):
    """Add transaction IDs that sort in input order, preserving any IDs already set."""
    return [
        {"transaction_id": f"T{index:04d}"} | fields
        for index, fields in enumerate(overrides)
    ]


def collect_ordered_by_id(df, *columns):
    """Collect values ordered by transaction ID: scalars for one column, tuples for several."""
    rows = sorted(df.collect(), key=lambda row: row.transaction_id or "")
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def collect_multiset(df, *columns):
    """Collect rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_extracts(directory, tables):
    """Write every extract to ``directory`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", schema, tables.get(name, []))
    return str(directory)


def write_csv(path, columns, rows):
    """Write dict rows to a CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [columns, *([row.get(name) for name in columns] for row in rows)]
        )


def run_duckdb_query(directory, sql):
    """Run a DuckDB query over a directory of extracts and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def compute_duckdb_totals(directory, queries, by_provider=False):
    """Compute each named query's row count and the sum of each of its count and monetary columns."""
    totals = Counter()
    for name, sql in queries.items():
        measures = re.findall(r"(\w+):(?:bigint|decimal\(18,2\))", COLUMN_TYPES[name])
        provider = (
            "provider"
            if re.search("[<,]provider:", COLUMN_TYPES[name])
            else "NULL::VARCHAR"
        )
        sums = ", ".join(f"sum({column})" for column in measures)
        key, grouping = (f"[{provider}]", "GROUP BY 1") if by_provider else ("[]", "")
        for key, count, *values in run_duckdb_query(
            directory, f"SELECT {key}, count(*), {sums} FROM ({sql}) {grouping}"
        )[1]:
            totals.update(
                (name, *key, column, count, value)
                for column, value in zip(measures, values)
            )
    return totals


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
