"""Generate small extracts with a high rate of edge cases. All values, including the malformed ones, are synthetic.

Values are drawn from small pools, so ties, duplicate IDs, overlaps and boundary values are common. The data is also
skewed: one ID, one plate, one site and one reference each account for about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from baytally.sources.feeds import CURRENT, LEGACY
from tests.support import upload

_ROWS_PER_FEED = 900
_DAYS = [
    datetime.fromisoformat(day)
    for day in ("2025-03-01", "2025-03-30", "2025-09-30", "2026-02-28", "2026-03-30")
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "31/04/2025 10:00",
    "2025-03-01T24:00:00Z",
    "1/3/2025 10:00",
]
_MALFORMED_TIMESTAMPS += [
    "2025-03-01t10:00:00z",
    " 2025-03-01T10:00:00Z",
    "01/03/2025 10:00\n",
    "2025-03-01T10:00:60Z",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "1e2",
    ".5",
    "5.",
    " 7 ",
    "+3",
    "-4",
    "0",
    "1,5",
    "1234567890",
    "12\n",
    "\t8",
    "٣",
]
_AMOUNTS = [
    "0",
    "1.05",
    "1.5",
    "2.50",
    "3.5",
    "4.58",
    "0.03",
    "2.005",
    "-2.00",
    "-1.05",
    "999999.995",
]
_SITE_KEYS = {
    "PARKTECH": ["P1", "P1", "P2", "shared", "p1", " P2", None, ""],
    "VENDPARK": ["v1", "v1", "v2", "P1", "V1 ", "nowhere", None],
    "EASYENTRY": ["e1", "e1", "e2", "e2", "e3", "E1", ""],
}
_SITES = [
    (
        "A",
        "Alder, Upper",
        "Northam",
        "3",
        "barrier_anpr",
        "pay_on_exit",
        None,
        None,
        None,
        "P1",
        "v1",
        None,
    ),
    (
        "B",
        'The "B"',
        "Northam",
        " 12 ",
        "barrier_anpr",
        "pay_on_exit",
        "",
        "",
        "",
        "shared",
        None,
        "",
    ),
    ("C", "", None, "0", "barrierless", "prepay", "8", "18", None, "P2", None, "e2"),
    (
        "D",
        "Dénia",
        "Southam",
        "tbc",
        "barrier_ticket",
        "pay_on_exit",
        None,
        None,
        "A.B",
        "shared",
        None,
        "e1",
    ),
    (
        "E",
        None,
        "",
        "-5",
        "barrierless",
        "pay_on_exit",
        "9",
        None,
        "E",
        None,
        "v2",
        "e3",
    ),
    (
        "F",
        "Unused",
        "Southam",
        None,
        "Barrierless",
        None,
        "20",
        "6",
        None,
        None,
        None,
        None,
    ),
]
_TARIFFS = {
    "P1": "0 1.05 3.5 3.5",
    "v1": "1.5 2.5 4.58",
    "e2": "1.5 2.5 2.5 0",
    "e3": "1.05",
}
_TARIFFS |= {"spare": "1 2", "p1": "9"}
_PLATES = ["AB12 CDE", "ab12cde", "AB12 CDF", "AB13 CDF", "XB13 CDF", "AB12 CD"]
_PLATES += ["ÄB12 CDE", "A🚗1", "A🚙1", " ", "", None]
_METHODS = ["CASH", "cash ", "APP", "Debit  Card", "CREDIT_CARD", "CONTACTLESS"]
_METHODS += ["UNKNOWN", " unknown", "\tapp", " ", None]
_SITE_NAMES = [
    None,
    "",
    " padded ",
    'a "b", c\\',
    "é",
    "\U0001f697",
    "￮",
    "two\nlines",
    "é\0",
    "é\0\0",
]
_DISCOUNT_CODES = [
    None,
    None,
    "",
    "FREE",
    "QUARTER",
    "TWO-HOURS",
    "TWO-HOURS",
    "NO-VALUE",
    "MYSTERY",
    "free",
    "NO_DISCOUNT",
]


def _generate_payment(rng, feed):
    def maybe_replace(default, *alternatives, probability=0.12):
        return rng.choice(alternatives) if rng.random() < probability else default

    def generate_amount():
        text = maybe_replace(rng.choice(_AMOUNTS), *_EDGE_CASE_NUMBERS)
        if feed.provider == "EASYENTRY" and text:
            return rng.choice(["£", "GBP ", "Â£", ""]) + text
        return text

    day = rng.choice(_DAYS) + timedelta(
        days=maybe_replace(0, *range(-20, 90), probability=0.3)
    )
    entered_at = day + timedelta(
        minutes=15 * rng.randrange(2 * 96), seconds=maybe_replace(0, 1, 59)
    )
    exited_at = entered_at + timedelta(
        minutes=maybe_replace(
            rng.choice([15, 30, 60, 120]), -15, 0, 1440, 4000, probability=0.2
        )
    )
    paid_at = exited_at - timedelta(seconds=rng.choice([59, 60, 120, 300, 301, 0]))
    charge = generate_amount()
    return upload(
        feed,
        transaction_id=maybe_replace(
            f"T{rng.randrange(4 * _ROWS_PER_FEED)}",
            "HOT",
            "HOT",
            "HOT",
            None,
            "",
            probability=0.4,
        ),
        site_key=rng.choice(_SITE_KEYS[feed.provider]),
        site_name=rng.choice(_SITE_NAMES),
        vrm=maybe_replace(rng.choice(_PLATES), "NO PLATE", probability=0.33),
        ticket_number=maybe_replace(
            f"TKT-A.B-{rng.choice([0, 2**20 - 9, 2**40 - 9, 10**17]) + rng.randrange(40):06d}",
            *(
                "LOST",
                None,
                "TKT-AxB-7",
                "tkt-A.B-77",
                "TKT-A.B-",
                "TKT-E-5",
                "TKT-E-9",
                "TKT-A.B-" + "9" * 19,
            ),
        ),
        entry_timestamp=maybe_replace(entered_at, *_MALFORMED_TIMESTAMPS),
        exit_timestamp=maybe_replace(exited_at, *_MALFORMED_TIMESTAMPS),
        transaction_time=maybe_replace(paid_at, *_MALFORMED_TIMESTAMPS),
        duration_minutes=maybe_replace(
            rng.choice(["30", "60", "61", "120", "121", "5000"]),
            *_EDGE_CASE_NUMBERS,
            probability=0.3,
        ),
        vehicle_type=rng.choice(["CAR", "DISABLED_BADGE", "disabled_badge", None]),
        payment_method=rng.choice(_METHODS),
        card_scheme=rng.choice(["VISA", "AMEX", "amex", "N/A", None]),
        discount_code=rng.choice(_DISCOUNT_CODES),
        product_id=rng.choice([None, "", "PX"]),
        feed_charge=charge,
        feed_discount=generate_amount(),
        feed_discounted=maybe_replace(charge, generate_amount(), probability=0.5),
        feed_vat=generate_amount(),
        feed_paid=maybe_replace(charge, generate_amount(), probability=0.5),
        feed_vat_rate=maybe_replace(
            "20" if feed.name == "easyentry" else "0.2",
            "17.505",
            "99.99995",
            "20%",
            "12345",
            None,
        ),
        psp=rng.choice(["PSP", "PSP", "N/A", None, ""]),
        acquirer=rng.choice(["BANK", "BANK", "AMEX", "N/A", None]),
        psp_reference=maybe_replace(
            f"R{rng.randrange(3 * _ROWS_PER_FEED)}",
            "ERROR",
            "ERROR",
            "N/A",
            None,
            "",
            probability=0.45,
        ),
        source_file=f"{feed.name}_{day:%Y_%m}.csv",
        received_at=paid_at
        + timedelta(hours=maybe_replace(1, -300, 48, 49, 2000, probability=0.3)),
    )


def _feed(rng, feed):
    rows = [_generate_payment(rng, feed) for _ in range(_ROWS_PER_FEED)]
    for row in rng.sample(rows, 90):
        duplicate = row | {
            "received_at": row["received_at"]
            + timedelta(hours=rng.choice([0, 0, 5, 320]))
        }
        rows += [
            duplicate | rng.choice([{}, {}, {"product_id": ""}, {"psp": "OTHER"}])
        ] * rng.choice([1, 3])
    rng.shuffle(rows)
    return rows


def _generate_settlement_line(rng, line_id):
    paid_on = rng.choice(_DAYS).date() + timedelta(days=rng.randrange(2))
    return {
        "line_id": line_id,
        "acquirer": rng.choice(["BANK", "BANK", "AMEX", "N/A"]),
        "psp": rng.choice(["PSP", "PSP", None, ""]),
        "merchant_id": rng.choice(["M1", "M2", None]),
        "psp_reference": rng.choice(
            [f"R{rng.randrange(3 * _ROWS_PER_FEED)}"] * 6
            + ["ERROR"] * 4
            + ["N/A", "", None]
        ),
        "line_type": rng.choice(["SALE", "SALE", "SALE", "REFUND", "sale", None]),
        "transaction_date": rng.choice([paid_on] * 9 + [None]),
        "settlement_date": paid_on
        + timedelta(days=rng.choice([-1, 0, 1, 2, 7, 8, 40])),
        "amount": Decimal(rng.choice(["1.05", "1.06", "2.50", "3.50", "-2.00", "0"])),
        "fee": rng.choice([Decimal("0.02"), None]),
    }


def generate_edge_case_tables(seed):
    """Generate the rows for every extract, keyed by table name."""
    rng = random.Random(seed)
    schemes = [
        ("FREE", "free", "1"),
        ("QUARTER", "percentage", "0.25"),
        ("TWO-HOURS", "2hr_free", None),
    ]
    schemes += [
        ("NO-VALUE", "percentage", None),
        ("MYSTERY", "loyalty", "0.5"),
        ("UNUSED", "free", "1"),
    ]
    return {
        **{f"{feed.name}_feed": _feed(rng, feed) for feed in CURRENT.feeds},
        **{f"legacy_{feed.name}_feed": _feed(rng, feed) for feed in LEGACY.feeds},
        "site_map": [
            dict(zip(CURRENT.site_map.columns, site)) for site in reversed(_SITES)
        ],
        "tariff_bands": [
            {
                "site_key": site_key,
                "max_minutes": max_minutes,
                "price": Decimal(price),
                "typical_minutes": typical_minutes,
            }
            for site_key, prices in _TARIFFS.items()
            for max_minutes, typical_minutes, price in zip(
                (60, 120, 240, 1440), (45, 100, None, 600), prices.split()
            )
        ],
        "discount_schemes": [
            {
                "discount_code": code,
                "product_id": "PX",
                "discount_type": discount_type,
                "discount_value": value and Decimal(value),
            }
            for code, discount_type, value in schemes
        ],
        "payment_routes": [
            {
                "provider": "PARKTECH",
                "psp": "PSP",
                "default_acquirer": "BANK",
                "amex_acquirer": "BANK",
            },
            {
                "provider": "VENDPARK",
                "psp": "PSP",
                "default_acquirer": "BANK",
                "amex_acquirer": "AMEX",
            },
        ],
        "settlement_lines": [
            _generate_settlement_line(rng, line_id)
            for line_id in range(4 * _ROWS_PER_FEED)
        ],
        "cash_collections": [
            {
                "bag_id": bag_id,
                "canonical_site_id": rng.choice("AAACDZ"),
                "collected_at": rng.choice(_DAYS[:-1])
                + timedelta(hours=3 * rng.randrange(16)),
                "counted_amount": rng.choice(
                    [Decimal("0"), Decimal("2.50"), Decimal("3.50"), None]
                ),
            }
            for bag_id in range(90)
        ],
    }
