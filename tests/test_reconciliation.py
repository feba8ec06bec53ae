"""Tests for settlement, cash and ticket reconciliation, with hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

import pyarrow as pa

from baytally.operators import cash, gaps, settlement
from tests.support import at, collect_multiset, payments, table


def lines(spark, *overrides):
    default_sale = {
        "acquirer": "BANK",
        "line_type": "SALE",
        "amount": Decimal("3.50"),
        "transaction_date": date(2025, 3, 1),
    }
    return table(
        spark,
        "settlement_lines",
        [
            default_sale | {"settlement_date": date(2025, 3, 3)} | override
            for override in overrides
        ],
    )


def test_classifies_all_reconciliation_breaks_without_join_fanout(spark):
    paid_by_reference = {
        "twice": "3.5",
        "penny": "3.49",
        "more": "3.48",
        "open": "3.5",
        "free": "0",
        "unknown": "",
        "N/A": "1",
    }
    rows = [
        {"psp_reference": reference, "feed_paid": paid_by_reference[reference]}
        for reference in ["twice", *paid_by_reference]
    ]
    settlement_df = lines(
        spark,
        *(
            {"psp_reference": reference}
            for reference in ("twice", "twice", "penny", "more", "stray", None)
        ),
    )
    reconciled_df = settlement.match_references(payments(spark, rows), settlement_df)
    assert collect_multiset(
        reconciled_df, "psp_reference", "payments", "settled_lines", "status"
    ).keys() == {
        ("twice", 2, 2, "MATCHED"),
        ("penny", 1, 1, "MATCHED"),
        ("more", 1, 1, "AMOUNT_DIFFERS"),
        ("open", 1, 0, "UNSETTLED"),
        ("free", 1, 0, "NOTHING_DUE"),
        ("unknown", 1, 0, "AMOUNT_UNKNOWN"),
        ("stray", 0, 1, "NO_PAYMENT"),
    }


def test_median_delay_is_interpolated_for_even_sale_count(spark):
    settlement_df = lines(
        spark, *({"settlement_date": date(2025, 3, day)} for day in (2, 2, 3, 30))
    )
    assert collect_multiset(
        settlement.summarise_payouts(settlement_df),
        "median_delay_days",
        "max_delay_days",
    ) == {(Decimal("1.5"), 29): 1}


def test_settlement_window_is_zero_to_seven_days_for_any_weekday(spark):
    cases = [
        (at("23:59") + timedelta(days=day), delay)
        for day in range(9)
        for delay in range(-2, 10)
    ]
    payment_rows = [
        {"psp_reference": f"{paid_at}/{delay}", "transaction_time": paid_at}
        for paid_at, delay in cases
    ]
    sale_rows = (
        {
            "psp_reference": f"{paid_at}/{delay}",
            "settlement_date": paid_at.date() + timedelta(days=delay),
        }
        for paid_at, delay in cases
    )
    unsettled_df = settlement.find_unsettled_payments(
        settlement.get_card_payments(payments(spark, payment_rows)),
        settlement.sales(lines(spark, *sale_rows)),
    )
    assert collect_multiset(unsettled_df, "psp_reference") == {
        (f"{paid_at}/{delay}",): 1 for paid_at, delay in cases if not 0 <= delay <= 7
    }


def test_cash_is_assigned_to_first_collection_at_or_after_payment(spark):
    payment_times = [
        "08:00",
        "09:00",
        "09:00:01",
        "20:00",
        "2025-03-02 12:00",
        "2025-03-04 05:00",
        "2025-03-04 06:00:01",
    ]
    bags = [
        ("09:00", "3"),
        ("09:00", "4"),
        ("12:00", "3"),
        ("15:00", "1"),
        ("2025-03-04 06:00", None),
    ]
    collection_rows = [
        {
            "canonical_site_id": "S1",
            "collected_at": at(time),
            "counted_amount": amount and Decimal(amount),
        }
        for time, amount in bags
    ]
    payments_df = payments(
        spark,
        [
            {"payment_method": "CASH", "transaction_time": at(time)}
            for time in payment_times
        ]
        + [{}],
    )
    reconciled_df = cash.reconcile_cash(
        payments_df, table(spark, "cash_collections", collection_rows)
    )
    assert collect_multiset(
        reconciled_df, "collected_at", "bags", "cash_payments", "status"
    ).keys() == {
        (at("09:00"), 2, 2, "BALANCED"),
        (at("12:00"), 1, 1, "SHORT"),
        (at("15:00"), 1, 0, "OVER"),
        (at("2025-03-04 06:00"), 1, 3, "UNCOUNTED"),
        (None, 0, 1, "UNCOLLECTED"),
    }


def test_sequence_gaps_are_independent_of_block_size(spark):
    numbers = Random(3).choices(range(600), k=150)
    df = spark.createDataFrame(
        pa.table({"key": ["k"] * len(numbers), "number": numbers})
    )
    expected = {
        ("k", low + 1, high - 1): 1
        for low, high in pairwise(sorted(numbers))
        if high - low > 1
    }
    assert (
        collect_multiset(
            gaps.find_sequence_gaps(df, "key", "number", block_bits=(2, 5))
        )
        == expected
    )
    assert collect_multiset(gaps.find_sequence_gaps(df, "key", "number")) == expected


def test_ticket_gaps_ignore_tickets_outside_site_series(spark):
    tickets = [
        "TKT-AB-001",
        "TKT-AB-1",
        "TKT-AB-5",
        "TKT-XY-3",
        "tkt-ab-2",
        "TKT-AB-4x",
        "LOST",
        None,
    ]
    gaps_df = gaps.find_ticket_gaps(
        payments(spark, easyentry=[{"ticket_number": ticket} for ticket in tickets])
    )
    assert collect_multiset(gaps_df) == {("S3", 2, 4, 3): 1}
