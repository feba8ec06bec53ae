"""Tests for provider string parsers, and for monetary arithmetic checked against exact fractions."""

import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from baytally.functions import measures, money, numbers, text, times

# The malformed values are synthetic.
PARSER_CASES = {
    "whole_number": (
        numbers.whole_number,
        {" 45 ": 45, "+3": 3, "-0": 0, "999999999": 999999999},
        ["", "12.5", "1234567890", "1e2", "\t4", "4\n", "٣"],
    ),
    "plain_amount": (
        numbers.plain_amount,
        {
            "4.5": Decimal("4.5"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0." + "4" * 60: Decimal("0.44"),
        },
        ["", ".5", "5.", "1,50", "NaN", "1e2", "£1"],
    ),
    "currency_amount": (
        numbers.currency_amount,
        {
            "£1,234.50": Decimal("1234.50"),
            "-£2.00": Decimal(-2),
            "GBP 4.5": Decimal("4.50"),
            "Â£4": Decimal(4),
        },
        ["£", "£1.2.3", "2-"],
    ),
    "fraction_rate": (
        numbers.fraction_rate,
        {"0.2": Decimal("0.2"), "0.17505": Decimal("0.1751")},
        ["100", "20%"],
    ),
    "percent_rate": (
        numbers.percent_rate,
        {"20": Decimal("0.2"), "17.505": Decimal("0.1751")},
        ["10000", "20%"],
    ),
    "iso_time": (
        times.iso_time,
        {"2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59)},
        [
            "2025-02-29T10:00:00Z",
            "2025-03-01T24:00:00Z",
            "2025-03-01 10:00:00",
            "0000-01-01T00:00:00Z",
            "now",
        ],
    ),
    "day_first_time": (
        times.day_first_time,
        {
            "01/03/2025 14:22": datetime(2025, 3, 1, 14, 22),
            "05/10/2025 02:30": datetime(2025, 10, 5, 2, 30),
        },
        ["1/3/2025 14:22", "31/04/2025 10:00", "01/03/2025 14:22:05", "junk"],
    ),
    "upper_snake": (
        text.upper_snake,
        {" Debit \t Card ": "DEBIT_CARD", "unknown": "UNKNOWN"},
        ["", "  "],
    ),
    "known_method": (text.known_method, {" app": "APP"}, ["UNKNOWN", " Unknown ", ""]),
    "plate": (text.plate, {"ab12 cde ": "AB12CDE"}, ["", "  "]),
}


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"), PARSER_CASES.values(), ids=PARSER_CASES
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, reader, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    df = spark.createDataFrame(pa.table({"text": list(expected)}))
    assert dict(df.select("text", reader(F.col("text"))).collect()) == expected


def test_currency_amount_ignores_non_numeric_characters(spark):
    rng = Random(4)
    tokens = ["£", " ", ",", "-", ".", "\n", "0", "5", "1234"]
    raw_values = [
        "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(5000)
    ] + ["£1." + "2," * 20_000]
    stripped_values = [re.sub(r"[^0-9.-]", "", value) for value in raw_values]
    df = spark.createDataFrame(pa.table({"text": raw_values, "bare": stripped_values}))
    amounts = df.select(
        numbers.currency_amount(F.col("text")), numbers.plain_amount(F.col("bare"))
    ).collect()
    assert all(actual == expected for actual, expected in amounts)


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    df = spark.createDataFrame(
        pa.table({"text": ["2025-03-31T23:30:00Z", "1969-12-31T23:59:59Z"]})
    )
    timestamp = times.iso_time(F.col("text"))
    day = times.utc_date(timestamp)
    calendar_df = df.select(
        day, times.utc_hour(timestamp), times.day_of_week(day), times.month_label(day)
    )
    assert list(map(tuple, calendar_df.collect())) == [
        (date(2025, 3, 31), 23, 1, "2025-03"),
        (date(1969, 12, 31), 23, 3, "1969-12"),
    ]


def rounded(exact, places=2):
    units = int(abs(exact) * 10**places + Fraction(1, 2))
    return Decimal(units if exact >= 0 else -units).scaleb(-places)


AMOUNTS = (st.integers(-2_000, 2_000) | st.integers(-(10**9), 10**9)).map(
    lambda pence: Decimal(pence).scaleb(-2)
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(AMOUNTS, AMOUNTS, AMOUNTS), min_size=40, max_size=80),
    vat_rate=st.sampled_from(["0.20", "0.175", "0.05", "0.1999", "0"]).map(Decimal),
)
def test_amounts_are_rounded_once_half_away_from_zero(spark, rows, vat_rate):
    columns = {
        name: pa.array(values, pa.decimal128(18, 2))
        for name, values in zip("xyz", zip(*rows))
    }
    x, y, z = map(F.col, "xyz")
    actual_df = spark.createDataFrame(pa.table(columns)).select(
        money.add_vat(x, vat_rate),
        money.vat_from_gross(x, vat_rate),
        money.net_by_division(x, vat_rate),
        money.prorate(x, y, z),
        measures.percent(x, z),
    )
    rate = Fraction(vat_rate)
    for amounts, actual in zip(rows, actual_df.collect()):
        x, y, z = map(Fraction, amounts)
        expected_quotients = (
            (rounded(x * y / z), rounded(100 * x / z, 1)) if z else (None, None)
        )
        expected_vat_results = map(
            rounded, (x * (1 + rate), x * rate / (1 + rate), x / (1 + rate))
        )
        assert tuple(actual) == (*expected_vat_results, *expected_quotients)


def test_net_by_division_and_subtraction_differ_at_half_penny(spark):
    gross = F.lit(Decimal("1.05"))
    rate = money.STANDARD_VAT_RATE
    net_df = spark.range(1).select(
        money.net_by_division(gross, rate), money.net_by_subtraction(gross, rate)
    )
    assert tuple(net_df.first()) == (Decimal("0.88"), Decimal("0.87"))


def test_mean_avoids_double_rounding_just_below_half_penny(spark):
    amounts_df = spark.range(100_001).select(
        money.round_to_pence(F.when(F.col("id") == 0, 500).otherwise(0)).alias("amount")
    )
    assert amounts_df.agg(measures.mean("amount", 2)).first()[0] == 0
