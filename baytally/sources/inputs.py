"""Query inputs: feeds, lookup tables, settlements, cash collections and tables persisted by pipeline runs."""

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.functions.times import midnight
from baytally.sources.feeds import CURRENT, LEGACY, RAW_PREFIX, Feed, Generation
from baytally.sources.files import Folder
from baytally.sources.layers import default_layer_names
from baytally.sources.stored_payments import UNIFIED_TABLE, CleansingSettings, Provider
from baytally.sources.tables import Table

TARIFF_BANDS_SCHEMA = (
    "site_key string, max_minutes int, price decimal(12,2), typical_minutes int"
)
DISCOUNT_SCHEMES_SCHEMA = "discount_code string, product_id string, discount_type string, discount_value decimal(6,4)"
PAYMENT_ROUTES_SCHEMA = (
    "provider string, psp string, default_acquirer string, amex_acquirer string"
)
SETTLEMENT_LINES_SCHEMA = """
    line_id bigint, acquirer string, psp string, merchant_id string, psp_reference string, line_type string,
    transaction_date date, settlement_date date, amount decimal(12,2), fee decimal(12,2)
"""
CASH_COLLECTIONS_SCHEMA = """
    bag_id bigint, canonical_site_id string, collected_at timestamp, counted_amount decimal(12,2), remark string
"""


def read_tariff_bands(spark: SparkSession, path: str) -> DataFrame:
    """Read tariff bands from Parquet or, since they are often maintained by hand, a ``.csv`` file with a header."""
    reader = spark.read.schema(TARIFF_BANDS_SCHEMA)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def upload_schema(feed: Feed) -> StructType:
    """Return the feed's schema with source file and upload time columns appended.

    Extracts store UTC timestamps without a time zone. Declaring them as ``timestamp`` reads them as UTC
    instants, regardless of the session time zone.
    """
    return feed.schema.add("source_file", "string").add("received_at", "timestamp")


def with_upload_lineage(uploads: DataFrame) -> DataFrame:
    """Rename the upload metadata columns to the lineage columns used in bronze tables."""
    return uploads.withColumnsRenamed(
        {"source_file": "_source_file", "received_at": "_ingested_at"}
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in a directory. Schemas are explicit, so opening a table triggers no Spark job.

    The directory is a warehouse, a single layer or a set of Parquet extracts. Each table is read from its layer,
    falling back to ``<name>.parquet``. If a layer has a default name, its two sibling layers are also searched.
    """

    spark: SparkSession
    folder: str
    generation: Generation = CURRENT
    chosen_vat_rate: Decimal | None = None

    @cached_property
    def _stored_tables(self) -> dict[str, str]:
        parent, name = posixpath.split(str(self.folder).rstrip("/"))
        defaults = default_layer_names(self.generation)
        paths = [
            *(
                posixpath.join(parent if name in defaults else self.folder, layer)
                for layer in defaults
            ),
            self.folder,
        ]
        folders = (Folder(self.spark, path) for path in paths)
        return {
            table: f"{folder.path}/{table}"
            for folder in folders
            for table in folder.with_child("versions")
        }

    def stored(self, name: str) -> DataFrame | None:
        """Read the named stored table, or return None if it does not exist."""
        table = name in self._stored_tables and Table(
            self.spark, self._stored_tables[name]
        )
        return table.read() if table and table.latest() else None

    @cached_property
    def stored_payments(self) -> DataFrame | None:
        """The stored unified payments, or None if they are missing or a different VAT rate was requested."""
        payments = self.stored(UNIFIED_TABLE)
        if payments is None:
            return None
        settings = CleansingSettings.of(payments)
        if settings.generation != self.generation.name:
            raise LookupError(
                f"{self.folder} holds the {settings.generation} feeds, not the {self.generation.name}"
            )
        return payments if self.chosen_vat_rate in (None, settings.vat_rate) else None

    @property
    def vat_rate(self) -> Decimal:
        """The requested VAT rate, falling back to the stored run's rate and then the standard rate."""
        if self.stored_payments is not None:
            return CleansingSettings.of(self.stored_payments).vat_rate
        return (
            STANDARD_VAT_RATE if self.chosen_vat_rate is None else self.chosen_vat_rate
        )

    @property
    def providers(self) -> tuple[Feed | Provider, ...]:
        """The stored payments' providers, even those with no feed defined, falling back to the generation's feeds."""
        return (
            self.generation.feeds
            if self.stored_payments is None
            else CleansingSettings.of(self.stored_payments).providers
        )

    def _extract(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _read(
        self, name: str, schema: StructType | str, stored_as: str | None = None
    ) -> DataFrame:
        stored_df = self.stored(stored_as or name)
        return self._extract(name, schema) if stored_df is None else stored_df

    def uploads(self, feed: Feed) -> DataFrame:
        """Read a feed's extract unmodified, including ``source_file`` and ``received_at``."""
        prefix = "legacy_" if self.generation.name == LEGACY.name else ""
        return self._extract(f"{prefix}{feed.name}_feed", upload_schema(feed))

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows with the lineage columns ``_source_file`` and ``_ingested_at``."""
        bronze_df = self.stored(feed.raw_table)
        return (
            with_upload_lineage(self.uploads(feed)) if bronze_df is None else bronze_df
        )

    def raw_feeds(self, feeds: Iterable[Feed] | None = None) -> dict[Feed, DataFrame]:
        """Read raw rows for the given feeds. By default, read all and raise if a bronze table has no feed defined."""
        known_tables = {layout.raw_table for layout in self.generation.layouts}
        unknown = [
            name
            for name in self._stored_tables
            if name.startswith(RAW_PREFIX) and name not in known_tables
        ]
        if unknown and not feeds:
            raise LookupError(
                f"{self.folder} holds {', '.join(unknown)}, for which no feed is defined"
            )
        return {feed: self.raw(feed) for feed in feeds or self.generation.feeds}

    def received(self, since: date | None, until: date | None) -> dict[Feed, DataFrame]:
        """Read each feed's raw rows uploaded in ``[since, until)``. None leaves that end unbounded."""
        ingested_at = F.col("_ingested_at")
        in_period = F.lit(True)
        if since:
            in_period &= ingested_at >= midnight(since)
        if until:
            in_period &= ingested_at < midnight(until)
        return {
            feed: raw_df.filter(in_period) for feed, raw_df in self.raw_feeds().items()
        }

    def site_map(self) -> DataFrame:
        """Read the site map: one row per site, all strings, with a join key column per provider."""
        layout = self.generation.site_map
        return self._read(layout.name, layout.schema, stored_as=layout.raw_table)

    def tariff_bands(self) -> DataFrame:
        """Read the VAT-inclusive prices by provider site key and length of stay."""
        return self._read("tariff_bands", TARIFF_BANDS_SCHEMA)

    def discount_schemes(self) -> DataFrame:
        """Read the discount type and value for each discount code."""
        return self._read("discount_schemes", DISCOUNT_SCHEMES_SCHEMA)

    def payment_routes(self) -> DataFrame:
        """Read the expected processor and acquirers for each provider's card payments."""
        return self._read("payment_routes", PAYMENT_ROUTES_SCHEMA)

    def settlement_lines(self) -> DataFrame:
        """Read the line items from the acquirers' settlement files."""
        return self._read("settlement_lines", SETTLEMENT_LINES_SCHEMA)

    def cash_collections(self) -> DataFrame:
        """Read the records of cash bags collected from the sites' pay machines."""
        return self._read("cash_collections", CASH_COLLECTIONS_SCHEMA)
