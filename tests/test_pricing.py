"""Tests for tariffs, discount schemes, payment routes and payment times, with hand-calculated expected values."""

from decimal import Decimal

import pytest

from baytally.operators import leakage, pricing, tariffs
from baytally.operators.conform import cleanse
from baytally.sources.feeds import LEGACY_PARKTECH
from tests.support import (
    BANDS,
    DISCOUNT_SCHEMES,
    at,
    collect_ordered_by_id,
    assign_ordered_ids,
    payments,
    parse_amounts,
    raw,
    table,
)


@pytest.fixture
def price_list(spark):
    return table(spark, "tariff_bands", BANDS), table(
        spark, "discount_schemes", DISCOUNT_SCHEMES
    )


def test_band_upper_bound_is_inclusive_and_outer_bands_are_unbounded(spark, price_list):
    rows = [
        {"duration_minutes": minutes} for minutes in ("-5", "0", "60", "61", "4000", "")
    ] + [{"site_key": "P2"}]
    rated_df = pricing.rate_stays(payments(spark, rows), price_list[0])
    assert tuple(collect_ordered_by_id(rated_df, "tariff_price")) == parse_amounts(
        "3.50 3.50 3.50 5.50 8.00 -"
    )


def test_gross_pricing_applies_discount_schemes(spark, price_list):
    cases = {
        ("FREE", "60"): "3.50 0 0",
        ("QUARTER", "60"): "0.88 2.62 0.44",
        ("TWO-HOURS", "240"): "5.50 2.50 0.42",
        ("TWO-HOURS", "60"): "3.50 0 0",
        ("no such code", "60"): "0 3.50 0.58",
        ("FREE", ""): "- - -",
    }
    rows = [
        {"discount_code": code, "duration_minutes": minutes} for code, minutes in cases
    ]
    priced_df = pricing.price_gross(payments(spark, rows), *price_list)
    actual = collect_ordered_by_id(
        priced_df, "expected_discount", "expected_paid", "expected_vat"
    )
    assert actual == [parse_amounts(amounts) for amounts in cases.values()]


def test_net_pricing_adds_vat_after_discount(spark, price_list):
    rows = [
        {"discount_code": "TWO-HOURS", "duration_minutes": "200", "feed_paid": "2.00"}
    ]
    priced_df = pricing.price_net(payments(spark, vendpark=rows), *price_list)
    assert priced_df.first()[2:] == parse_amounts("4.58 2.92 1.66 0.33 1.99 2.00 0.01")


def test_leakage_has_one_penny_tolerance_and_values_unknown_payments_at_tariff(
    spark, price_list
):
    rows = [{"feed_paid": paid} for paid in ("3.49", "3.48", "1", "4", "")]
    priced_df = pricing.with_gross_price(payments(spark, rows), *price_list)
    summary = leakage.summarise_monthly_mispricing([priced_df], price_list[0]).first()
    assert (
        summary.undercharged_amount,
        summary.overcharged_amount,
        summary.unknown_amount,
    ) == parse_amounts("2.52 0.50 3.50")


def test_each_payment_has_exactly_one_leakage_category(spark, price_list):
    barrier_rows = [
        {},
        {"feed_charge": "-3.5", "feed_paid": "-3.5"},
        {"duration_minutes": "-200", "feed_paid": "8"},
    ]
    barrier_rows += [{"site_key": "P2"}]
    prepaid_rows = [
        {
            "site_key": "e2",
            "entry_timestamp": "",
            "duration_minutes": "",
            "feed_charge": price,
            "feed_paid": price,
        }
        for price in ("£1.50", "£0.05", "£1,004.50", "£")
    ]
    priced_df = pricing.with_gross_price(
        payments(spark, barrier_rows, easyentry=prepaid_rows), *price_list
    )
    monthly_df = leakage.summarise_monthly_mispricing([priced_df], price_list[0]).drop(
        "month_label", "canonical_site_id"
    )
    totals = dict(zip(monthly_df.columns, monthly_df.groupBy().sum().first()))
    assert {name: value for name, value in totals.items() if value} == {
        "payments": 8,
        "expected_paid": 5,
        "correct_payments": 2,
        "refund_payments": 1,
        "refund_amount": Decimal("3.50"),
        "unknown_payments": 1,
        "off_tariff_payments": 2,
        "off_tariff_shortfall": Decimal("1.45"),
        "off_tariff_excess": 1002,
        "unpriceable_payments": 2,
        "unpriceable_amount": Decimal("11.50"),
    }


def test_grace_period_only_discounts_stays_just_over_band_limit(spark, price_list):
    rows = [
        {"duration_minutes": minutes} for minutes in ("60", "61", "70", "71", "245")
    ]
    summary = leakage.compute_grace_period_cost(
        payments(spark, rows), price_list[0], grace_minutes=10
    ).first()
    assert (summary.priced_stays, summary.cheaper_stays, summary.cost) == (5, 2, 4)


def test_badge_holders_park_free_even_without_a_tariff(spark, price_list):
    rows = [
        {"vehicle_type": "DISABLED_BADGE", "site_key": "?"},
        {"discount_code": "QUARTER"},
        {"site_key": "?"},
    ]
    stays_df = cleanse(
        {LEGACY_PARKTECH: raw(spark, LEGACY_PARKTECH, assign_ordered_ids(rows))}
    )
    audit_df = pricing.audit_concessions(stays_df, *price_list)
    assert collect_ordered_by_id(
        audit_df, "expected_code", "expected_charge", "concession_missed"
    ) == [
        ("BLUE-BADGE", 0, True),
        ("QUARTER", *parse_amounts("2.63"), False),
        (None, None, False),
    ]


def test_cash_has_no_route_and_amex_uses_amex_acquirer(spark):
    routes = [
        {
            "provider": "VENDPARK",
            "psp": "P",
            "default_acquirer": "D",
            "amex_acquirer": "A",
        }
    ]
    rows = [
        {"payment_method": "cash", "card_scheme": "AMEX"},
        {"card_scheme": "AMEX"},
        {"card_scheme": None},
    ]
    routed_df = pricing.with_expected_route(
        payments(spark, vendpark=rows), table(spark, "payment_routes", routes)
    )
    assert collect_ordered_by_id(routed_df, "expected_psp", "expected_acquirer") == [
        ("N/A", "N/A"),
        ("P", "A"),
        ("P", "D"),
    ]


def test_flags_payment_times_just_outside_allowed_windows(spark):
    pay_on_exit_rows = [
        {"transaction_time": at(time)}
        for time in ("10:54:59", "10:55:00", "10:59:00", "10:59:01")
    ]
    prepaid_rows = [
        {"site_key": "e2", "transaction_time": at(time)}
        for time in ("07:59:59", "08:00", "17:59:59", "18:00")
    ]
    flagged_df = pricing.audit_payment_times(
        payments(spark, easyentry=pay_on_exit_rows + prepaid_rows)
    )
    assert collect_ordered_by_id(flagged_df, "rule", "transaction_time") == [
        ("exit_window", at("10:54:59")),
        ("exit_window", at("10:59:01")),
        ("outside_hours", at("07:59:59")),
        ("outside_hours", at("18:00")),
    ]


def test_prepaid_price_without_matching_band_uses_default_duration(spark, price_list):
    rows = [
        {"site_key": "e2", "feed_charge": price, "transaction_time": at("10:00")}
        for price in ("£1.50", "£9")
    ]
    stays_df = tariffs.estimate_prepaid_stays(
        payments(spark, easyentry=rows), price_list[0]
    )
    assert collect_ordered_by_id(stays_df, "is_default", "estimated_exit") == [
        (False, at("10:45")),
        (True, at("11:30")),
    ]
