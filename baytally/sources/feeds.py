"""Provider feed schemas and parsing configuration.

Providers are defined declaratively: a :class:`Feed` lists its columns and selects parsing and repair functions from
:mod:`baytally.functions`, so a single operator can cleanse every feed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.types import StringType, StructField, StructType

from baytally.functions import numbers, stays, tax_basis, text, times

FieldParser = Callable[[Column], Column]

RAW_PREFIX = "bronze_"

# All payment fields a feed can supply. Amounts are as reported by the provider, on the provider's tax basis.
TEXT_FIELDS = (
    "transaction_id",
    "site_key",
    "vrm",
    "ticket_number",
    "vehicle_type",
    "card_scheme",
    "discount_code",
    "product_id",
    "psp",
    "acquirer",
    "psp_reference",
)
TIME_FIELDS = ("entry_timestamp", "exit_timestamp", "transaction_time")
AMOUNT_FIELDS = (
    "feed_charge",
    "feed_discount",
    "feed_discounted",
    "feed_vat",
    "feed_paid",
)
FIELDS = (
    *TEXT_FIELDS,
    *TIME_FIELDS,
    *AMOUNT_FIELDS,
    "feed_vat_rate",
    "duration_minutes",
    "payment_method",
)


def _split_names(names: str) -> tuple[str, ...]:
    return tuple(names.split())


@dataclass(frozen=True, eq=False, kw_only=True)
class Layout:
    """The ordered columns of a source CSV file. All columns are strings until cleansed."""

    name: str
    columns: tuple[str, ...]

    @property
    def raw_table(self) -> str:
        """The name of the bronze table the file is ingested into."""
        return RAW_PREFIX + self.name

    @property
    def schema(self) -> StructType:
        """The file's Spark schema, with every column typed as a string."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Feed(Layout):
    """Configuration for one provider's payment feed.

    Attributes:
        provider: The value of the ``provider`` column in the cleansed payments.
        site_map_column: The site map column used as the join key for this provider.
        fields: Maps each of the :data:`FIELDS` to its source column, where the names differ.
        basis: Derives the monetary columns from the provider's reported amounts.
        unique_ids: Whether a transaction ID identifies a single payment, so rows are deduplicated on it.
        sells_prepaid: Whether the provider sells prepaid stays through pay machines at barrierless sites.
    """

    provider: str
    site_map_column: str
    fields: Mapping[str, str]
    basis: Callable[[tax_basis.ReportedAmounts, Decimal], dict[str, Column]]
    read_time: FieldParser = times.iso_time
    read_amount: FieldParser = numbers.plain_amount
    read_rate: FieldParser = numbers.fraction_rate
    read_method: FieldParser = text.upper_trimmed
    repair_exit: Callable[[Column, Column], Column] = stays.exit_as_sent
    repair_minutes: Callable[[Column, Column, Column], Column] = stays.minutes_as_sent
    unique_ids: bool = False
    sells_prepaid: bool = False

    def __post_init__(self) -> None:
        if unknown_fields := sorted(self.fields.keys() - set(FIELDS)):
            raise ValueError(f"feed {self.name} maps unknown fields: {unknown_fields}")
        if missing_columns := sorted(set(self.fields.values()) - set(self.columns)):
            raise ValueError(
                f"feed {self.name} maps fields to columns that it lacks: {missing_columns}"
            )
        for field in ("transaction_id", "site_key"):
            if self.column_for(field) is None:
                raise ValueError(f"feed {self.name} has no column for {field}")

    def column_for(self, field: str) -> str | None:
        """Return the source column for a field, or None if the provider does not supply it."""
        return self.fields.get(field, field if field in self.columns else None)

    @property
    def prices_net(self) -> bool:
        """Whether the feed's prices exclude VAT."""
        return self.basis is tax_basis.net_of_vat

    @property
    def reads_plates(self) -> bool:
        """Whether the feed includes number plates captured by site cameras."""
        return self.column_for("vrm") is not None

    @property
    def issues_tickets(self) -> bool:
        """Whether the feed includes ticket numbers issued at barriers."""
        return self.column_for("ticket_number") is not None


@dataclass(frozen=True, kw_only=True)
class Generation:
    """A set of feeds that share a cleansed payment schema and a site map."""

    name: str
    feeds: tuple[Feed, ...]
    site_columns: tuple[str, ...]
    payment_columns: tuple[str, ...]
    dated_by: str = "transaction_time"

    @property
    def site_map(self) -> Layout:
        """The site map layout: site attributes followed by one join key column per provider."""
        key_columns = tuple(feed.site_map_column for feed in self.feeds)
        return Layout(name="site_map", columns=self.site_columns + key_columns)

    @property
    def layouts(self) -> tuple[Layout, ...]:
        """The layouts of all CSV sources, in ingestion order."""
        return (*self.feeds, self.site_map)

    def with_feed(self, feed: Feed) -> Generation:
        """Return a copy with the feed added and its join key column appended to the site map."""
        for existing in self.feeds:
            for attribute in ("name", "provider", "site_map_column"):
                if getattr(existing, attribute) == getattr(feed, attribute):
                    raise ValueError(
                        f"feed {existing.name} already has the {attribute} {getattr(feed, attribute)}"
                    )
        return replace(self, feeds=(*self.feeds, feed))


# Feed definitions for the three providers. Columns match the CSV headers, in order.
PARKTECH = Feed(
    name="parktech",
    provider="PARKTECH",
    site_map_column="parktech_id",
    columns=_split_names("""
        transaction_id site_id site_name vrm entry_timestamp exit_timestamp transaction_time
        duration_minutes payment_method card_scheme gross_charge discount_code product_id discount_amount
        discounted_charge vat_rate vat_amount amount_paid psp acquirer psp_reference
    """),
    fields={
        "site_key": "site_id",
        "feed_charge": "gross_charge",
        "feed_discount": "discount_amount",
        "feed_discounted": "discounted_charge",
        "feed_vat": "vat_amount",
        "feed_paid": "amount_paid",
        "feed_vat_rate": "vat_rate",
    },
    basis=tax_basis.itemised_gross,
    read_method=text.known_method,
    unique_ids=True,
)

VENDPARK = Feed(
    name="vendpark",
    provider="VENDPARK",
    site_map_column="vendpark_slug",
    columns=_split_names("""
        car_park_slug car_park_name txn_ref vrm arrival departure transaction_time stay_minutes
        payment_type card_scheme net_charge discount_code product_id discounted_net vat_rate vat_amount
        amount_paid psp acquirer psp_reference
    """),
    fields={
        "transaction_id": "txn_ref",
        "site_key": "car_park_slug",
        "entry_timestamp": "arrival",
        "exit_timestamp": "departure",
        "duration_minutes": "stay_minutes",
        "payment_method": "payment_type",
        "feed_charge": "net_charge",
        "feed_discounted": "discounted_net",
        "feed_vat": "vat_amount",
        "feed_paid": "amount_paid",
        "feed_vat_rate": "vat_rate",
    },
    basis=tax_basis.net_of_vat,
    read_time=times.day_first_time,
    read_method=text.upper_snake,
    repair_exit=stays.exit_unless_early,
    repair_minutes=stays.positive_or_elapsed,
)

EASYENTRY = Feed(
    name="easyentry",
    provider="EASYENTRY",
    site_map_column="easyentry_uuid",
    columns=_split_names("""
        site_uuid site_name id ticket_number entry_time exit_time transaction_time duration_mins
        payment_method card_scheme full_price discount_code product_id discounted_price vat_pct tax_amount
        charged psp acquirer psp_reference
    """),
    fields={
        "transaction_id": "id",
        "site_key": "site_uuid",
        "entry_timestamp": "entry_time",
        "exit_timestamp": "exit_time",
        "duration_minutes": "duration_mins",
        "feed_charge": "full_price",
        "feed_discounted": "discounted_price",
        "feed_vat": "tax_amount",
        "feed_paid": "charged",
        "feed_vat_rate": "vat_pct",
    },
    basis=tax_basis.gross_with_implied_discount,
    read_amount=numbers.currency_amount,
    read_rate=numbers.percent_rate,
    repair_minutes=stays.absolute_or_elapsed,
    sells_prepaid=True,
)

CURRENT = Generation(
    name="current",
    feeds=(PARKTECH, VENDPARK, EASYENTRY),
    site_columns=_split_names("""
        canonical_site_id site_name city capacity site_type payment_type open_hour close_hour ticket_prefix
    """),
    payment_columns=_split_names("""
        transaction_id canonical_site_id site_name city capacity site_type payment_type vrm ticket_number
        entry_timestamp exit_timestamp transaction_time duration_minutes paid_duration_minutes
        payment_method card_scheme gross_charge discount_code product_id discount_amount discounted_gross
        vat_rate vat_amount net_charge net_discount_amount net_amount_paid amount_paid psp acquirer
        psp_reference provider _ingested_at _source_file
    """),
)


def _build_legacy_feed(
    feed: Feed, columns: str, basis: Callable = tax_basis.single_charge, **fields: str
) -> Feed:
    """Build a legacy feed with fewer columns and a single charge, reusing the parsing and repair functions."""
    inherited = {
        field: column
        for field, column in feed.fields.items()
        if column in _split_names(columns)
    }
    return replace(
        feed,
        columns=_split_names(columns),
        fields=inherited | fields,
        basis=basis,
        sells_prepaid=False,
    )


LEGACY_PARKTECH = _build_legacy_feed(
    PARKTECH,
    """
    transaction_id site_id site_name entry_timestamp exit_timestamp duration_minutes vehicle_type
    payment_method card_scheme charge_amount discount_code product_id psp acquirer psp_reference
    """,
    basis=tax_basis.single_charge_or_free,
    feed_paid="charge_amount",
)

LEGACY_VENDPARK = _build_legacy_feed(
    VENDPARK,
    """
    txn_ref car_park_slug car_park_name arrival departure stay_minutes vehicle payment_type card_scheme
    amount_charged discount_code product_id psp acquirer psp_reference
    """,
    vehicle_type="vehicle",
    feed_paid="amount_charged",
)

LEGACY_EASYENTRY = _build_legacy_feed(
    EASYENTRY,
    """
    id site_uuid site_name entry_time exit_time duration_mins vehicle_class payment_method card_scheme
    charge discount_code product_id psp acquirer psp_reference
    """,
    vehicle_type="vehicle_class",
    feed_paid="charge",
)

LEGACY = Generation(
    name="legacy",
    feeds=(LEGACY_PARKTECH, LEGACY_VENDPARK, LEGACY_EASYENTRY),
    site_columns=_split_names("canonical_site_id site_name city capacity"),
    payment_columns=_split_names("""
        transaction_id canonical_site_id site_name city capacity entry_timestamp exit_timestamp
        duration_minutes vehicle_type payment_method card_scheme charge_amount discount_code product_id
        psp acquirer psp_reference provider _ingested_at _source_file
    """),
    dated_by="entry_timestamp",
)
