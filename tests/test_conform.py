"""Tests for cleansing each provider's feed, with hand-calculated expected values."""

from dataclasses import replace
from decimal import Decimal
from random import Random

import pytest

from baytally.operators.conform import cleanse, enrich
from baytally.operators.duplicates import deduplicate, precedence
from baytally.sources.feeds import CURRENT, EASYENTRY, LEGACY, PARKTECH, VENDPARK
from tests.support import (
    SITES,
    at,
    collect_multiset,
    collect_ordered_by_id,
    payments,
    parse_amounts,
    raw,
    table,
)

MONEY_COLUMNS = (
    "gross_charge",
    "discount_amount",
    "amount_paid",
    "vat_amount",
    "net_amount_paid",
    "net_charge",
)


def test_deduplication_keeps_earliest_entry_with_nulls_first(spark):
    rows = [
        {
            "transaction_id": "A",
            "entry_timestamp": at("09:00"),
            "psp_reference": "later",
        },
        {
            "transaction_id": "A",
            "entry_timestamp": at("08:00"),
            "psp_reference": "earlier",
            "site_key": "P2",
        },
        {
            "transaction_id": "B",
            "entry_timestamp": at("08:00"),
            "psp_reference": "dated",
        },
        {"transaction_id": "B", "entry_timestamp": "", "psp_reference": "undated"},
    ]
    assert collect_ordered_by_id(payments(spark, rows), "psp_reference") == [
        "earlier",
        "undated",
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_breaks_ties_on_other_columns_and_treats_empty_id_as_null(
    spark, step
):
    rows = [
        {"transaction_id": "", "vrm": "B", "received_at": at("12:00")},
        {"transaction_id": None, "vrm": "A", "received_at": at("15:00")},
        {"transaction_id": "", "vrm": "A", "received_at": at("14:00")},
    ]
    actual = collect_ordered_by_id(
        payments(spark, rows[::step]), "transaction_id", "vrm", "_ingested_at"
    )
    assert actual == [(None, "A", at("14:00"))]


def test_min_precedence_matches_deduplication_for_arbitrary_strings(spark):
    rng = Random(6)
    values = [None, "", "a", "a\0", "a\0\0", "a\1", "\0a", "ab", "\uffee", "\U0001f697"]
    fields = ("entry_timestamp", "site_key", "site_name")
    rows = [
        {"transaction_id": f"T{n // 3}"}
        | {field: rng.choice(values) for field in fields}
        for n in range(3000)
    ]
    precedence_df = raw(spark, PARKTECH, rows).withColumn("place", precedence(PARKTECH))
    min_precedence_df = precedence_df.groupBy("transaction_id").agg({"place": "min"})
    assert collect_multiset(
        deduplicate(precedence_df, PARKTECH), "transaction_id", "place"
    ) == collect_multiset(min_precedence_df)


def test_only_parktech_is_deduplicated(spark):
    duplicate_rows = [{"transaction_id": "A"}] * 2
    provider_counts = collect_multiset(
        payments(spark, duplicate_rows, duplicate_rows, duplicate_rows), "provider"
    )
    assert provider_counts == {("PARKTECH",): 1, ("VENDPARK",): 2, ("EASYENTRY",): 2}


def test_missing_gross_charge_nulls_all_money_columns(spark):
    actual = collect_ordered_by_id(
        payments(spark, [{"feed_charge": ""}, {}]), *MONEY_COLUMNS, "vat_rate"
    )
    assert actual == [
        parse_amounts("- - - - - - -"),
        parse_amounts("3.50 0 3.50 0.58 2.92 2.92 0.2"),
    ]


def test_net_prices_are_grossed_up_and_discounts_prorated(spark):
    cases = {
        ("2.08", "2.08"): "2.50 0.00 2.50 0.42 2.08 2.08 0.00",
        ("5.00", "4.00"): "6.00 1.20 4.80 0.80 4.00 5.00 1.00",
        ("4.58", "3.66"): "5.50 1.10 4.40 0.73 3.67 4.58 0.92",
        ("3.33", "0.00"): "4.00 4.00 0.00 0.00 0.00 3.33 3.33",
        ("0", "0"): "0 - - - - 0 -",
    }
    rows = [
        {"feed_charge": net, "feed_discounted": discounted} for net, discounted in cases
    ]
    actual = collect_ordered_by_id(
        payments(spark, vendpark=rows), *MONEY_COLUMNS, "net_discount_amount"
    )
    assert actual == [parse_amounts(amounts) for amounts in cases.values()]


def test_vat_rate_applies_to_all_derived_amounts(spark):
    raw_df = raw(spark, VENDPARK, [{"feed_charge": "10", "feed_discounted": "8"}])
    actual = collect_ordered_by_id(
        cleanse({VENDPARK: raw_df}, Decimal("0.175")), *MONEY_COLUMNS, "vat_rate"
    )
    assert actual == [parse_amounts("11.75 2.35 9.40 1.40 8 10 0.175")]


def test_exit_before_entry_is_nulled_and_invalid_duration_is_recomputed(spark):
    rows = [
        {"exit_timestamp": at("09:45"), "duration_minutes": ""},
        {"exit_timestamp": at("09:45"), "duration_minutes": "20"},
        {"exit_timestamp": at("10:00"), "duration_minutes": ""},
        {"exit_timestamp": at("11:30"), "duration_minutes": "-5"},
        {"entry_timestamp": None, "duration_minutes": "0"},
    ]
    actual = collect_ordered_by_id(
        payments(spark, vendpark=rows), "exit_timestamp", "duration_minutes"
    )
    assert actual == [
        (None, None),
        (None, 20),
        (at("10:00"), 0),
        (at("11:30"), 90),
        (at("11:00"), None),
    ]


def test_negative_duration_uses_absolute_value_and_zero_falls_back_to_timestamps(spark):
    rows = [
        {"duration_minutes": "-45"},
        {"duration_minutes": "0", "exit_timestamp": at("11:30:59")},
        {"duration_minutes": "", "exit_timestamp": at("09:58:01")},
    ]
    assert collect_ordered_by_id(
        payments(spark, easyentry=rows), "duration_minutes"
    ) == [45, 90, -1]


def test_prepaid_duration_is_looked_up_by_pre_discount_price(spark):
    rows = [
        {"site_key": "e2", "feed_charge": "£1.50", "feed_discounted": "£1.20"},
        {"site_key": "e2", "feed_charge": "£2.50"},
        {"site_key": "e2", "feed_charge": "£1.75"},
        {"site_key": "e1", "feed_charge": "£1.50"},
    ]
    assert collect_ordered_by_id(
        payments(spark, easyentry=rows), "paid_duration_minutes"
    ) == [60, 240, None, None]


def test_site_lookup_does_not_drop_or_duplicate_payments(spark):
    sites = [
        *SITES,
        {"canonical_site_id": "S0", "parktech_id": "P1", "capacity": "tbc"},
    ]
    payments_df = payments(
        spark, [{"site_key": key} for key in ("P1", "p1", "v1", None)], sites=sites
    )
    assert collect_ordered_by_id(payments_df, "canonical_site_id", "capacity") == [
        ("S0", None),
        *[(None, None)] * 3,
    ]


def test_only_legacy_gross_feed_defaults_missing_charge_to_zero(spark):
    cleansed_df = cleanse(
        {feed: raw(spark, feed, [{"feed_paid": "?"}]) for feed in LEGACY.feeds}
    )
    assert collect_multiset(cleansed_df, "provider", "charge_amount").keys() == {
        ("PARKTECH", 0),
        ("VENDPARK", None),
        ("EASYENTRY", None),
    }


def test_invalid_feed_definitions_are_rejected():
    with pytest.raises(ValueError, match="lacks"):
        replace(PARKTECH, fields={"site_key": "no_such_column"})
    with pytest.raises(ValueError, match="feed_price"):
        replace(PARKTECH, fields={"site_key": "site_id", "feed_price": "gross_charge"})
    with pytest.raises(ValueError, match="site_key"):
        replace(PARKTECH, fields={})
    with pytest.raises(ValueError, match="provider"):
        CURRENT.with_feed(replace(PARKTECH, name="other"))


def test_enriching_prepaid_feeds_requires_tariffs(spark):
    with pytest.raises(ValueError, match="tariff"):
        enrich(
            cleanse({EASYENTRY: raw(spark, EASYENTRY, [{}])}),
            [EASYENTRY],
            table(spark, "site_map", SITES),
            None,
        )
