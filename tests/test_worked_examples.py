"""Tests for reports and audits on small payment datasets, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from baytally.operators import (
    cleansing_audits,
    feed_audits,
    insights,
    leakage,
    legacy_reports,
    quality,
    reports,
    settlement,
    sites,
    tariffs,
    trends,
    vat,
    vehicles,
)
from baytally.operators.conform import cleanse, enrich
from baytally.sources.feeds import (
    CURRENT,
    EASYENTRY,
    LEGACY,
    LEGACY_PARKTECH,
    LEGACY_VENDPARK,
    PARKTECH,
    VENDPARK,
)
from baytally.sources.scratch import Scratch
from tests.support import (
    BANDS,
    DISCOUNT_SCHEMES,
    SITES,
    at,
    assign_ordered_ids,
    payments,
    raw,
    table,
)

CASH_PAYMENT_FIELDS = {
    "payment_method": "CASH",
    "psp": "N/A",
    "acquirer": "N/A",
    "psp_reference": "N/A",
}


def format_rows(df, *excluded_columns):
    """Return rows as sorted strings, with ``-`` for null, omitting site attributes and ``excluded_columns``."""
    rows = df.drop("site_name", "city", "capacity", *excluded_columns).collect()
    return sorted(
        " ".join("-" if value is None else str(value) for value in row) for row in rows
    )


def make_priced_payment(charge, discount, paid, vat_amount, **fields):
    amounts = {
        "feed_charge": charge,
        "feed_discount": discount,
        "feed_discounted": paid,
        "feed_paid": paid,
    }
    return amounts | {"feed_vat": vat_amount} | fields


@pytest.fixture(scope="module")
def current(spark):
    """Build four payments in the current feed format.

    Saturday 1 March: GBP 6 and GBP 9 (discounted from GBP 12) by card at S1, and GBP 3 in cash at S5.
    Tuesday 1 April: GBP 12 at S1.
    """
    april = {
        "entry_timestamp": at("2025-04-01 08:30"),
        "transaction_time": at("2025-04-01 13:29"),
    }
    rows = [
        make_priced_payment("6", "0", "6", "1"),
        make_priced_payment(
            "12",
            "3",
            "9",
            "1.5",
            discount_code="QUARTER",
            psp_reference="R2",
            duration_minutes="121",
        ),
        make_priced_payment(
            "3",
            "0",
            "3",
            "0.5",
            site_key="P2",
            vrm="ZZ99 ZZZ",
            received_at=at("2025-03-04"),
            **CASH_PAYMENT_FIELDS
        ),
        make_priced_payment(
            "12",
            "0",
            "12",
            "2",
            psp_reference="R4",
            duration_minutes="300",
            received_at=at("2025-04-02"),
            **april
        ),
    ]
    return Scratch(spark, "test").materialise(payments(spark, rows))


@pytest.fixture(scope="module")
def legacy(spark):
    """Build five payments in the legacy feed formats.

    S1: GBP 4 and a missing charge on 1 March, and GBP 2.50 in cash on 2 March.
    S2: GBP 8 and a missing charge.
    """
    missing_charge = {
        "feed_paid": "",
        "discount_code": "FREE",
        "duration_minutes": "31",
    }
    cash_payment = {
        "feed_paid": "2.5",
        "entry_timestamp": at("2025-03-02"),
        **CASH_PAYMENT_FIELDS,
    }
    overrides_by_feed = {
        LEGACY_PARKTECH: [{"feed_paid": "4"}, missing_charge, cash_payment],
        LEGACY_VENDPARK: [{"feed_paid": "8"}, {"feed_paid": ""}],
    }
    cleansed = cleanse(
        {
            feed: raw(spark, feed, assign_ordered_ids(rows))
            for feed, rows in overrides_by_feed.items()
        }
    )
    return Scratch(spark, "test").materialise(
        enrich(cleansed, LEGACY.feeds, table(spark, "site_map", SITES), None)
    )


@pytest.fixture(scope="module")
def lines(spark):
    """Build settlement lines: R1 is settled and partly refunded, R2 and R4 are unsettled, and R9 matches no payment."""
    line_specs = [
        ("R1", "SALE", "6", "0.12", 1),
        ("R1", "REFUND", "-1", "0.03", 1),
        ("R9", "SALE", "5", "0.10", 9),
    ]
    rows = [
        dict(
            line_id=line_id,
            psp="PSP",
            acquirer="BANK",
            psp_reference=reference,
            line_type=line_type,
        )
        | dict(amount=Decimal(amount), fee=Decimal(fee))
        | dict(
            transaction_date=date(2025, 3, day), settlement_date=date(2025, 3, day + 2)
        )
        for line_id, (reference, line_type, amount, fee, day) in enumerate(line_specs)
    ]
    return table(spark, "settlement_lines", rows)


def test_revenue_by_acquirer_and_monthly_settlement(current):
    daily_df = reports.revenue_by_acquirer(current)
    assert format_rows(daily_df) == [
        "2025-03-01 N/A N/A 1 3.00 0.50 2.50 3.00 3.00 1",
        "2025-03-01 PSP BANK 2 18.00 2.50 12.50 15.00 7.50 1",
        "2025-04-01 PSP BANK 1 12.00 2.00 10.00 12.00 12.00 1",
    ]
    assert format_rows(insights.monthly_settlement(daily_df)) == [
        "2025-03 BANK PSP 18.00 2.50 12.50 15.00 2",
        "2025-03 N/A N/A 3.00 0.50 2.50 3.00 1",
        "2025-04 BANK PSP 12.00 2.00 10.00 12.00 1",
    ]


def test_discount_analysis(current):
    assert format_rows(reports.discount_analysis(current)) == [
        "NO_DISCOUNT - 3 21.00 0.00 21.00 3.50 17.50 21.00 7.00 2 0.0",
        "QUARTER - 1 12.00 3.00 9.00 1.50 7.50 9.00 9.00 1 25.0",
    ]


def test_payment_mix_and_provider_totals(current):
    payment_mix_df = insights.payment_mix(reports.payment_method_breakdown(current))
    assert format_rows(payment_mix_df) == [
        "CASH 1 3.00 2.50",
        "DEBIT_CARD 3 27.00 22.50",
    ]
    assert format_rows(quality.compute_provider_totals(current)) == [
        "PARKTECH 33.00 3.00 5.00 25.00 30.00 20.00 True"
    ]
    assert (
        not quality.compute_provider_totals(current, Decimal("0.1994"))
        .first()
        .vat_rate_ok
    )


def test_one_penny_residuals_are_counted_but_not_flagged_as_mismatches(spark):
    payments_df = payments(
        spark,
        [
            make_priced_payment("5", "1", paid, "0")
            for paid in ("4", "4.01", "3.98", "5.5", "")
        ],
    )
    assert format_rows(quality.profile_discount_residuals(payments_df)) == [
        "-0.02 1.50 0.372500 4 2 3 3"
    ]
    mismatches_df = quality.find_discount_mismatches(payments_df).select(
        "transaction_id", "diff", "over_one_pound"
    )
    assert format_rows(mismatches_df) == ["T0002 -0.02 False", "T0003 1.50 True"]


def test_coverage_profiles(current, legacy):
    columns = ("breakdown", "acquirer", "row_count", "earliest", "latest")
    assert format_rows(
        quality.coverage_profile(current)
        .filter("breakdown IN ('all', 'acquirer')")
        .select(*columns)
    ) == [
        "acquirer BANK 3 2025-03-01 2025-04-01",
        "acquirer N/A 1 2025-03-01 2025-03-01",
        "all - 4 2025-03-01 2025-04-01",
    ]
    assert format_rows(
        quality.legacy_coverage_profile(legacy).select(*columns, "provider")
    ) == [
        "acquirer BANK 4 2025-03-01 2025-03-01 -",
        "acquirer N/A 1 2025-03-02 2025-03-02 -",
        "all - 5 2025-03-01 2025-03-02 -",
        "provider - 2 2025-03-01 2025-03-01 VENDPARK",
        "provider - 3 2025-03-01 2025-03-02 PARKTECH",
    ]


def test_legacy_daily_reports_treat_missing_charge_as_zero_for_parktech_only(legacy):
    assert format_rows(legacy_reports.revenue_by_site(legacy)) == [
        "2025-03-01 S1 PARKTECH 2 4.00 2.00 45.5 1 1 0 2.5",
        "2025-03-01 S2 VENDPARK 2 8.00 8.00 60.0 0 0 0 0.8",
        "2025-03-02 S1 PARKTECH 1 2.50 2.50 60.0 0 0 1 1.3",
    ]
    daily_df = legacy_reports.revenue_by_acquirer(legacy)
    assert format_rows(daily_df) == [
        "2025-03-01 PSP BANK 4 12.00 4.00 2",
        "2025-03-02 N/A N/A 1 2.50 2.50 1",
    ]
    assert format_rows(legacy_reports.monthly_settlement(daily_df)) == [
        "2025-03 BANK PSP 12.00 4",
        "2025-03 N/A N/A 2.50 1",
    ]


def test_legacy_payment_methods_and_discounts(legacy):
    breakdown_df = legacy_reports.payment_breakdown(legacy)
    assert format_rows(breakdown_df) == [
        "S1 PARKTECH CASH 1 2.50 2.50 33.3",
        "S1 PARKTECH DEBIT_CARD 2 4.00 2.00 66.7",
        "S2 VENDPARK DEBIT_CARD 2 8.00 8.00 100.0",
    ]
    assert format_rows(legacy_reports.payment_mix(breakdown_df)) == [
        "CASH 1 2.50",
        "DEBIT_CARD 4 12.00",
    ]
    discounts_df = legacy_reports.discount_analysis(legacy)
    assert format_rows(discounts_df) == [
        "FREE - 1 0.00 0.00 31.0 1",
        "NO_DISCOUNT - 4 14.50 4.83 60.0 2",
    ]


def test_legacy_monthly_summary_top_sites_and_revenue_history(legacy, current):
    summary_df = legacy_reports.monthly_summary(legacy)
    assert format_rows(summary_df) == [
        "S1 PARKTECH 3 6.50 2.17 50.3 33.3 0.0 33.3 2 4.00 2 3.25 1.5 2025-03",
        "S2 VENDPARK 2 8.00 8.00 60.0 0.0 0.0 0.0 1 8.00 2 8.00 2.0 2025-03",
    ]
    assert format_rows(legacy_reports.top_sites(summary_df, places=1)) == [
        "2025-03 1 S2 VENDPARK 2 8.00 8.00 60.0"
    ]
    assert format_rows(legacy_reports.build_revenue_history(legacy, current)) == [
        "2025-03 S1 3 2 21.50 0",
        "2025-03 S2 2 0 8.00 1",
        "2025-03 S5 0 1 3.00 0",
        "2025-04 S1 0 1 12.00 0",
    ]


def test_daily_reconciliation_ageing_and_card_costs(current, lines):
    assert format_rows(
        settlement.reconcile_days(current, lines), "psp", "acquirer"
    ) == [
        "2025-03-01 2 15.00 2 5.00 0.15 -10.00 DIFFERS",
        "2025-03-09 0 0.00 1 5.00 0.10 5.00 NOT_EXPECTED",
        "2025-04-01 1 12.00 0 0.00 0.00 -12.00 NOT_SETTLED",
    ]
    ageing_df = settlement.age_unsettled(current, lines, date(2025, 4, 8))
    assert format_rows(ageing_df) == [
        "BANK 0-7 1 12.00 2025-04-01",
        "BANK 31-90 1 9.00 2025-03-01",
    ]
    costs_df = settlement.compute_card_costs_by_site(current, lines)
    assert format_rows(costs_df) == [
        "- 1 5.00 0.00 0.00 0.10 2.00",
        "S1 2 6.00 -1.00 0.00 0.15 2.50",
    ]


def test_quarterly_vat_liability_and_totals_at_alternative_rate(spark):
    payments_df = payments(
        spark,
        [make_priced_payment("1", "0", "1", "0.17")] * 3
        + [make_priced_payment("", "", "", "")],
    )
    assert format_rows(vat.compute_quarterly_liability(payments_df)) == [
        "2025-01-01 4 1 3.00 2.49 0.51 0.50 0.01"
    ]
    raw_feeds = {
        feed: raw(spark, feed, [make_priced_payment("21", "0", "21", "3.5")])
        for feed in (PARKTECH, VENDPARK)
    }
    assert format_rows(
        vat.compute_totals_by_vat_rate(raw_feeds, [Decimal("0.05")])
    ) == [
        "0.0500 PARKTECH 21.00 20.00 0.00 3.50 20.00 21.00",
        "0.0500 VENDPARK 22.05 21.00 0.00 1.05 21.00 22.05",
    ]


def test_restatement_monthly_change_and_weekly_demand(current):
    restatements_df = trends.find_revenue_restatements(
        current.filter("gross_charge < 12"), current, date(2025, 4, 1)
    )
    assert format_rows(restatements_df) == ["2025-03-01 S1 1 2 6.00 15.00 9.00"]
    assert format_rows(
        trends.compute_month_on_month_change(current).filter("grain != 'city'")
    ) == [
        "estate - 2025-03 3 21.00 - - -",
        "estate - 2025-04 1 12.00 21.00 -9.00 -42.9",
        "site S1 2025-03 2 18.00 - - -",
        "site S1 2025-04 1 12.00 18.00 -6.00 -33.3",
        "site S5 2025-03 1 3.00 - - -",
    ]
    assert format_rows(trends.compute_demand_by_weekday_hour(current)) == [
        "S1 2 8 1 12.00 300.0 33.33",
        "S1 6 10 2 15.00 90.5 66.67",
        "S5 6 10 1 3.00 60.0 100.00",
    ]


def test_band_usage_and_discount_codes(spark, current):
    assert format_rows(
        tariffs.summarise_band_usage(current, table(spark, "tariff_bands", BANDS[:3]))
    ) == [
        "P1 120 5.50 0 0 0.00 0.00 0.0",
        "P1 240 8.00 2 1 24.00 21.00 66.7",
        "P1 60 3.50 1 0 6.00 6.00 33.3",
    ]
    product_by_code = {"QUARTER": "P", "FREE": "X", "MADE-UP": "", "": ""}
    payments_df = payments(
        spark,
        [
            make_priced_payment(
                "4",
                "1",
                "3",
                "0.5",
                discount_code=code,
                product_id=product_by_code[code],
            )
            for code in product_by_code
        ],
    )
    schemes_df = table(
        spark,
        "discount_schemes",
        [scheme | {"product_id": "P"} for scheme in DISCOUNT_SCHEMES],
    )
    assert format_rows(
        leakage.audit_discount_codes(payments_df, schemes_df), "scheme_product_id"
    ) == [
        "- - NO_CODE 1 1.00",
        "FREE X WRONG_PRODUCT 1 1.00",
        "MADE-UP - UNKNOWN_CODE 1 1.00",
        "QUARTER P VALID 1 1.00",
        "TWO-HOURS - UNUSED 0 0.00",
    ]


def test_site_map_validation_and_unmapped_site_keys(spark):
    invalid_sites = [
        SITES[0],
        SITES[4] | {"parktech_id": "P1", "capacity": "0"},
        SITES[2],
        SITES[3] | {"close_hour": "8"},
    ]
    site_map_df = table(
        spark,
        "site_map",
        [
            *invalid_sites,
            {"canonical_site_id": "S9", "capacity": "5", "site_type": "field"},
        ],
    )
    assert format_rows(
        sites.validate_site_map(
            site_map_df, table(spark, "tariff_bands", BANDS), CURRENT.feeds
        )
    ) == [
        "S1 repeated_key PARKTECH P1",
        "S3 no_tariff EASYENTRY e1",
        "S4 bad_hours - -",
        "S5 bad_capacity - -",
        "S5 repeated_key PARKTECH P1",
        "S9 bad_site_type - -",
        "S9 no_provider_key - -",
    ]
    payments_df = payments(
        spark, [{}, {"site_key": " p1"}, {"site_key": " p1"}, {"site_key": ""}]
    )
    unmapped_df = sites.find_unmapped_site_keys(
        payments_df, table(spark, "site_map", SITES), CURRENT.feeds
    )
    assert format_rows(unmapped_df, "first_seen", "last_seen") == [
        "PARKTECH  p1 2 7.00 S1",
        "PARKTECH - 1 3.50 -",
    ]


def test_visits_retention_and_upload_delays(current):
    visits = format_rows(vehicles.summarise_visits(current), "first_seen", "last_seen")
    assert visits == ["AB12CDE 3 1 27.00 3.00 S1", "ZZ99ZZZ 1 1 3.00 0.00 S5"]
    assert format_rows(vehicles.compute_cohort_retention(current)) == [
        "2025-03 0 2 100.0",
        "2025-03 1 1 50.0",
    ]
    upload_delays = format_rows(feed_audits.profile_upload_delays(current), "provider")
    assert upload_delays == ["168 1 3.00 100.00", "2 2 15.00 50.00", "24 1 12.00 90.00"]


def test_conversion_drift_price_parsing_and_resent_payment_audits(spark):
    payments_df = payments(
        spark,
        vendpark=[make_priced_payment("2.92", "", "2.19", "0.44", feed_paid="2.63")]
        * 2,
    )
    assert format_rows(cleansing_audits.conversion_drift(payments_df)) == [
        "2.92 2.19 0.44 2.63 3.50 0.44 2.62 2 0.00 -0.02"
    ]

    raw_sale_df = raw(
        spark,
        EASYENTRY,
        [make_priced_payment("GBP 2.50", "", "Â£1.20", "£0.20", site_key="e2")],
    )
    lookups = table(spark, "site_map", SITES), table(spark, "tariff_bands", BANDS)
    parsed_prices = format_rows(
        cleansing_audits.audit_parsed_prices(raw_sale_df, EASYENTRY, *lookups)
    )
    assert parsed_prices == [
        "GBP 2.50 Â£1.20 20 Â£1.20 2.50 1.30 0.2000 1.00 1.20 barrierless 240 1"
    ]

    feeds_with_duplicates = {
        feed: raw(spark, feed, [{}] * 3 + [{"transaction_id": "T2"}])
        for feed in (PARKTECH, VENDPARK)
    }
    assert format_rows(cleansing_audits.resent_payments(feeds_with_duplicates)) == [
        "VENDPARK 2025-03 1 2 4.00"
    ]
