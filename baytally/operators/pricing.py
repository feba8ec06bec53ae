"""Apply the operator's pricing, routing and timing rules to payments and report discrepancies."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions import money
from baytally.functions.measures import total
from baytally.functions.money import STANDARD_VAT_RATE, round_to_pence
from baytally.functions.payment import is_barrierless, is_cash, stay_minutes
from baytally.functions.text import AMEX, NOT_APPLICABLE
from baytally.functions.times import MINUTE, seconds_between, utc_hour
from baytally.operators.rows import explode_by_conditions
from baytally.operators.tariffs import with_band

# Vehicle type that parks free regardless of duration, and the discount code recorded for it.
CONCESSION_VEHICLE = "DISABLED_BADGE"
CONCESSION_CODE = "BLUE-BADGE"
# Minimum and maximum seconds between payment and exit at pay-on-exit sites.
EXIT_WINDOW = (1 * MINUTE, 5 * MINUTE)


def _with_tariff_and_scheme(
    stays: DataFrame, tariff_bands: DataFrame, schemes: DataFrame, minutes: Column
) -> DataFrame:
    scheme_lookup = schemes.select(
        "discount_code",
        "discount_type",
        F.coalesce("discount_value", F.lit(0)).alias("_off"),
    )
    return with_band(stays, tariff_bands, minutes).join(
        scheme_lookup, "discount_code", "left"
    )


def _amount_by_scheme_type(
    free: Column, percentage: Column, free_hours: Column, default: Column
) -> Column:
    """Select the amount for the payment's discount type, rounded to pence. Null if there is no tariff price."""
    discount_type = F.col("discount_type")
    amount = (
        F.when(discount_type == "free", free)
        .when(discount_type == "percentage", percentage)
        .when(discount_type == "2hr_free", free_hours)
        .otherwise(default)
    )
    return round_to_pence(F.when(F.col("tariff_price").isNotNull(), amount))


def _discount(price: Column, free_hours_price: Column) -> Column:
    return _amount_by_scheme_type(
        price, price * F.col("_off"), F.least(price, free_hours_price), F.lit(0)
    )


def _discounted_price(price: Column, discount: Column) -> Column:
    return round_to_pence(F.when(discount > price, 0).otherwise(price - discount))


def rate_stays(payments: DataFrame, tariff_bands: DataFrame) -> DataFrame:
    """Return each stay with a measured duration, its tariff price, and the gross charge minus that price."""
    minutes = F.col("duration_minutes")
    return with_band(
        payments.filter(minutes.isNotNull()), tariff_bands, minutes
    ).select(
        "provider",
        "transaction_id",
        "site_key",
        "duration_minutes",
        "band_max_minutes",
        "tariff_price",
        "gross_charge",
        round_to_pence(F.col("gross_charge") - F.col("tariff_price")).alias(
            "difference"
        ),
    )


def with_gross_price(
    payments: DataFrame,
    tariff_bands: DataFrame,
    schemes: DataFrame,
    vat_rate: Decimal = STANDARD_VAT_RATE,
) -> DataFrame:
    """Add expected price columns, applying the discount to the VAT-inclusive price."""
    price = F.col("tariff_price")
    expected_paid = F.col("expected_paid")
    return (
        _with_tariff_and_scheme(payments, tariff_bands, schemes, stay_minutes())
        .withColumns(
            {
                "expected_gross": price,
                "expected_discount": _discount(price, F.col("free_hours_price")),
            }
        )
        .withColumn(
            "expected_paid", _discounted_price(price, F.col("expected_discount"))
        )
        .withColumn("expected_vat", money.vat_from_gross(expected_paid, vat_rate))
        .withColumn("difference", round_to_pence(F.col("amount_paid") - expected_paid))
    )


def price_gross(
    payments: DataFrame,
    tariff_bands: DataFrame,
    schemes: DataFrame,
    vat_rate: Decimal = STANDARD_VAT_RATE,
) -> DataFrame:
    """Return each payment's price breakdown from :func:`with_gross_price` alongside the amount paid."""
    breakdown_cols = (
        "expected_gross",
        "expected_discount",
        "expected_paid",
        "expected_vat",
    )
    priced = with_gross_price(payments, tariff_bands, schemes, vat_rate)
    return priced.select(
        "provider",
        "transaction_id",
        "discount_code",
        *breakdown_cols,
        "amount_paid",
        "difference"
    )


def with_net_price(
    payments: DataFrame,
    tariff_bands: DataFrame,
    schemes: DataFrame,
    vat_rate: Decimal = STANDARD_VAT_RATE,
) -> DataFrame:
    """Add expected price columns, applying the discount to the net price before adding VAT.

    ``difference`` uses the provider-reported amount, because cleansing may adjust the amount paid by a penny.
    """
    net_price = F.col("expected_net")
    discounted_net = F.col("expected_discounted_net")
    free_hours_price = money.net_by_division(F.col("free_hours_price"), vat_rate)
    vat = money.vat_from_net(discounted_net, vat_rate)
    return (
        _with_tariff_and_scheme(
            payments, tariff_bands, schemes, F.col("duration_minutes")
        )
        .withColumn(
            "expected_net", money.net_by_division(F.col("tariff_price"), vat_rate)
        )
        .withColumn("expected_discount_net", _discount(net_price, free_hours_price))
        .withColumn(
            "expected_discounted_net",
            _discounted_price(net_price, F.col("expected_discount_net")),
        )
        .withColumns(
            {"expected_vat": vat, "expected_paid": round_to_pence(discounted_net + vat)}
        )
        .withColumn(
            "difference", round_to_pence(F.col("feed_paid") - F.col("expected_paid"))
        )
    )


def price_net(
    payments: DataFrame,
    tariff_bands: DataFrame,
    schemes: DataFrame,
    vat_rate: Decimal = STANDARD_VAT_RATE,
) -> DataFrame:
    """Return each payment's price breakdown from :func:`with_net_price` alongside the provider-reported amount."""
    breakdown_cols = (
        "expected_net",
        "expected_discount_net",
        "expected_discounted_net",
        "expected_vat",
        "expected_paid",
    )
    priced = with_net_price(payments, tariff_bands, schemes, vat_rate)
    return priced.select(
        "transaction_id", "discount_code", *breakdown_cols, "feed_paid", "difference"
    )


def audit_concessions(
    legacy_payments: DataFrame, tariff_bands: DataFrame, schemes: DataFrame
) -> DataFrame:
    """Compare the actual and expected charge for each legacy stay. Badge holders are expected to park free.

    Legacy terminals rounded the discounted price rather than the discount; the results can differ by a penny.
    """
    price = F.col("tariff_price")
    charged = F.col("charge_amount")
    expected = F.col("expected_charge")
    has_badge = F.col("vehicle_type").eqNullSafe(CONCESSION_VEHICLE)
    price_after_free_hours = _discounted_price(price, F.col("free_hours_price"))
    amount_due = _amount_by_scheme_type(
        F.lit(0), price * (1 - F.col("_off")), price_after_free_hours, price
    )
    return (
        _with_tariff_and_scheme(
            legacy_payments, tariff_bands, schemes, F.col("duration_minutes")
        )
        .withColumn(
            "expected_charge",
            round_to_pence(F.when(has_badge, 0).otherwise(amount_due)),
        )
        .select(
            "provider",
            "transaction_id",
            "vehicle_type",
            "discount_code",
            charged,
            F.when(has_badge, CONCESSION_CODE)
            .otherwise(F.col("discount_code"))
            .alias("expected_code"),
            expected,
            round_to_pence(charged - expected).alias("difference"),
            F.coalesce(has_badge & (charged > 0), F.lit(False)).alias(
                "concession_missed"
            ),
        )
    )


def with_expected_route(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``expected_psp`` and ``expected_acquirer`` from each provider's routing rules."""
    route_lookup = routes.select(
        "provider", F.struct("psp", "default_acquirer", "amex_acquirer").alias("_route")
    )
    acquirer = (
        F.when(is_cash(), NOT_APPLICABLE)
        .when(F.col("card_scheme") == AMEX, F.col("_route.amex_acquirer"))
        .otherwise(F.col("_route.default_acquirer"))
    )
    psp = F.when(is_cash(), NOT_APPLICABLE).otherwise(F.col("_route.psp"))
    joined = payments.join(route_lookup, "provider", "left")
    return joined.withColumns(
        {"expected_psp": psp, "expected_acquirer": acquirer}
    ).drop("_route")


def audit_routing(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate payment counts and amounts by provider, actual route and expected route, flagging mismatches."""
    is_expected_route = F.equal_null("psp", "expected_psp") & F.equal_null(
        "acquirer", "expected_acquirer"
    )
    return (
        with_expected_route(payments, routes)
        .groupBy("provider", "psp", "acquirer", "expected_psp", "expected_acquirer")
        .agg(
            (~is_expected_route).alias("misrouted"),
            F.count("*").alias("row_count"),
            total("amount_paid").alias("total_amount_paid"),
        )
    )


def audit_payment_times(payments: DataFrame) -> DataFrame:
    """Return pay-on-exit payments outside the exit window and barrierless payments outside opening hours.

    Requires the ``open_hour`` and ``close_hour`` columns from the site lookup.
    """
    seconds_before_exit = seconds_between(
        F.col("transaction_time"), F.col("exit_timestamp")
    )
    hour = utc_hour(F.col("transaction_time"))
    open_hour = F.col("open_hour")
    close_hour = F.col("close_hour")
    has_opening_hours = (
        is_barrierless() & open_hour.isNotNull() & close_hour.isNotNull()
    )
    rules = {
        "exit_window": (F.col("payment_type") == "pay_on_exit")
        & ~seconds_before_exit.between(*EXIT_WINDOW),
        "outside_hours": has_opening_hours
        & ((hour < open_hour) | (hour >= close_hour)),
    }
    return explode_by_conditions(payments, rules, "rule").select(
        "rule",
        "provider",
        "transaction_id",
        "canonical_site_id",
        "transaction_time",
        "exit_timestamp",
        seconds_before_exit.alias("seconds_before_exit"),
    )
