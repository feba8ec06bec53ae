"""Cleanse raw provider rows and conform them to a common payment schema.

Apart from deduplication, all transformations are row-level, need no shuffle and support both batch and streaming.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.money import MONEY_TYPE, RATE_TYPE, STANDARD_VAT_RATE
from baytally.functions.numbers import whole_number
from baytally.functions.tax_basis import ReportedAmounts
from baytally.functions.text import blank_to_null
from baytally.operators.duplicates import deduplicate
from baytally.operators.rows import union_all
from baytally.operators.sites import with_sites
from baytally.operators.tariffs import with_paid_minutes
from baytally.sources.feeds import (
    AMOUNT_FIELDS,
    TEXT_FIELDS,
    TIME_FIELDS,
    Feed,
    FieldParser,
)
from baytally.sources.scratch import Scratch


def _get_field_readers(feed: Feed) -> dict[str, tuple[FieldParser, str]]:
    """Return the parser and data type for each field."""
    return {
        **dict.fromkeys(TEXT_FIELDS, (blank_to_null, "string")),
        **dict.fromkeys(TIME_FIELDS, (feed.read_time, "timestamp")),
        **dict.fromkeys(AMOUNT_FIELDS, (feed.read_amount, MONEY_TYPE)),
        "feed_vat_rate": (feed.read_rate, RATE_TYPE),
        "duration_minutes": (whole_number, "int"),
        "payment_method": (feed.read_method, "string"),
    }


def read_field(feed: Feed, field: str) -> Column:
    """Parse a raw field without repairing it. The value is null if empty, unparseable or absent from the feed."""
    parser, data_type = _get_field_readers(feed)[field]
    column = feed.column_for(field)
    return parser(F.col(column)) if column else F.lit(None).cast(data_type)


def parsed_fields(feed: Feed) -> list[str]:
    """Return the feed's timestamp and numeric fields, which are the ones that can fail to parse."""
    return [
        field
        for field, (_, data_type) in _get_field_readers(feed).items()
        if data_type != "string" and feed.column_for(field)
    ]


def raw_field(feed: Feed, field: str) -> Column:
    """Return a field's raw string value, or null if the field is absent from the feed."""
    column = feed.column_for(field)
    return F.col(column) if column else F.lit(None).cast("string")


def reported_amounts() -> ReportedAmounts:
    """Return the provider-reported amount columns of a conformed payment."""
    return ReportedAmounts(
        *(F.col(f"feed_{field}") for field in ReportedAmounts._fields)
    )


@lru_cache(maxsize=64)
def _build_projections(
    context: SparkContext, feed: Feed, vat_rate: Decimal
) -> tuple[list[Column], list[Column]]:
    """Build the two projections that parse and then repair a feed.

    Building them takes several hundred JVM calls, so they are cached per Spark context.
    """
    fields = {field: F.col(field) for field in _get_field_readers(feed)}
    parsed_cols = [read_field(feed, field).alias(field) for field in fields]

    entry_time = fields["entry_timestamp"]
    exit_time = feed.repair_exit(entry_time, fields["exit_timestamp"])
    repaired_cols = {
        **fields,
        "exit_timestamp": exit_time,
        "duration_minutes": feed.repair_minutes(
            fields["duration_minutes"], entry_time, exit_time
        ),
        **feed.basis(reported_amounts(), vat_rate),
        "provider": F.lit(feed.provider),
    }
    return parsed_cols, [expr.alias(name) for name, expr in repaired_cols.items()]


def conform(
    raw: DataFrame, feed: Feed, vat_rate: Decimal = STANDARD_VAT_RATE
) -> DataFrame:
    """Convert each raw row to a parsed, repaired payment with gross amounts. Sites are not mapped yet.

    The result retains the provider's ``site_key`` and reported amounts (such as ``feed_paid``) for
    auditing. Columns of ``raw`` outside the feed's schema, such as lineage metadata, are passed through.
    """
    parsed_cols, repaired_cols = _build_projections(
        raw.sparkSession.sparkContext, feed, Decimal(str(vat_rate))
    )
    passthrough_cols = [column for column in raw.columns if column not in feed.columns]
    return raw.select(*parsed_cols, *passthrough_cols).select(
        *repaired_cols, *passthrough_cols
    )


def cleanse(
    raw_feeds: Mapping[Feed, DataFrame],
    vat_rate: Decimal = STANDARD_VAT_RATE,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Deduplicate each feed if its definition requires it, then conform and union the feeds.

    If ``scratch`` is provided, deduplication shuffles only the rows with duplicate ids.
    """
    return union_all(
        conform(deduplicate(raw, feed, scratch), feed, vat_rate)
        for feed, raw in raw_feeds.items()
    )


def enrich(
    payments: DataFrame,
    feeds: Sequence[Feed],
    site_map: DataFrame,
    tariff_bands: DataFrame | None,
) -> DataFrame:
    """Add sites and prepaid minutes to conformed payments. Tariffs are only required for prepaid sales."""
    return with_paid_minutes(with_sites(payments, site_map, feeds), tariff_bands, feeds)
