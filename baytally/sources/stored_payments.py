"""Storage schema for cleansed payments, designed so they can be queried on their own.

It adds the provider's site key and reported amounts, the site's opening hours and the month to the payment columns.
The run's VAT rate and providers are stored as schema metadata, so they are committed atomically with the rows.
"""

from __future__ import annotations

import json
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.functions.times import month_label, utc_date
from baytally.sources.feeds import FIELDS, Generation

UNIFIED_TABLE = "silver_transactions_unified"
MONTH_COLUMN = "month_label"

_SETTINGS_KEY = "cleansed_with"


class Provider(NamedTuple):
    """Feed metadata needed to query stored payments. Each field mirrors the feed attribute of the same name."""

    provider: str
    site_map_column: str
    prices_net: bool
    sells_prepaid: bool
    reads_plates: bool
    issues_tickets: bool


class CleansingSettings(NamedTuple):
    """The settings used to cleanse the stored payments."""

    generation: str
    vat_rate: Decimal
    providers: tuple[Provider, ...]

    @classmethod
    def of(cls, payments: DataFrame) -> CleansingSettings:
        """Parse the settings from the schema metadata added by :func:`to_storage_schema`."""
        generation, vat_rate, providers = json.loads(
            payments.schema["provider"].metadata[_SETTINGS_KEY]
        )
        return cls(
            generation,
            Decimal(vat_rate),
            tuple(Provider(**provider) for provider in providers),
        )


def with_cleansing_metadata(
    payments: DataFrame, generation: Generation, vat_rate: Decimal
) -> DataFrame:
    """Record the generation, VAT rate and providers in the ``provider`` column's metadata."""
    providers = [
        {field: getattr(feed, field) for field in Provider._fields}
        for feed in generation.feeds
    ]
    return payments.withMetadata(
        "provider",
        {_SETTINGS_KEY: json.dumps([generation.name, str(vat_rate), providers])},
    )


def to_storage_schema(
    payments: DataFrame, generation: Generation, vat_rate: Decimal
) -> DataFrame:
    """Project payments already joined to their sites onto the storage schema."""
    columns = dict.fromkeys(
        [*generation.payment_columns, *FIELDS, *generation.site_columns]
    )
    month = month_label(utc_date(F.col(generation.dated_by)))
    return with_cleansing_metadata(
        payments.select(*columns, month.alias(MONTH_COLUMN)), generation, vat_rate
    )
