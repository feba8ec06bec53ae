"""Per-site payment anomaly detection using the histogram-based outlier score (Goldstein and Dengel, 2012).

Fixed rules only catch anticipated errors. This model detects values that are rare for a site, such as a
price far from the tariff, an uncommon discount, an off-hours payment or an unusual acquirer.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.payment import stay_minutes
from baytally.functions.text import discount_label
from baytally.functions.times import minutes_between, utc_hour
from baytally.operators.tariffs import with_band, with_nearest_price
from baytally.sources.scratch import Scratch

_OUTPUT_COLUMNS = (
    "provider",
    "transaction_id",
    "canonical_site_id",
    "transaction_time",
    "gross_charge",
    "tariff_price",
    "discount_code",
    "amount_paid",
)


def _log2_bin(value: Column, base_width: int) -> Column:
    """Bin a value on a log2 scale: round its magnitude down to 0, ``base_width``, twice that, etc., keeping the sign."""
    scaled = (F.abs(value) / base_width).cast("long")
    return (
        F.when(scaled == 0, 0)
        .otherwise(F.signum(value) * base_width * F.pow(2, F.floor(F.log2(scaled))))
        .cast("long")
    )


def _feature_bins() -> dict[str, Column]:
    """Return a string bin label expression for each feature. A label is null if a required input is null."""

    def to_pence(column: str) -> Column:
        return (F.col(column) * 100).cast("long")

    def build_label(*parts: Column) -> Column:
        return reduce(
            lambda acc, part: F.concat(acc, F.lit(" "), part),
            (part.cast("string") for part in parts),
        )

    discount_quarters = F.rint(
        F.try_divide(4 * to_pence("discount_amount"), to_pence("gross_charge"))
    ).cast("long")
    minutes_before_exit = minutes_between(
        F.col("transaction_time"), F.col("exit_timestamp")
    )
    return {
        "pence_over_tariff": build_label(
            _log2_bin(to_pence("gross_charge") - to_pence("tariff_price"), 25)
        ),
        "pence_without_tariff": build_label(
            F.when(F.isnull("tariff_price"), _log2_bin(to_pence("gross_charge"), 25))
        ),
        "code_and_percent_off": build_label(
            discount_label(F.col("discount_code")), discount_quarters * 25
        ),
        "pence_overpaid": build_label(
            _log2_bin(to_pence("amount_paid") - to_pence("discounted_gross"), 25)
        ),
        "three_hours_from": build_label(
            F.floor(utc_hour(F.col("transaction_time")) / 3) * 3
        ),
        "minutes_before_exit": build_label(_log2_bin(minutes_before_exit, 10)),
        "tender": build_label(
            F.col("payment_method"), F.col("card_scheme"), F.col("acquirer")
        ),
    }


def _compute_rarity_scores(binned: DataFrame, features: list[str]) -> DataFrame:
    """Compute each bin's rarity in bits, per site and feature, as log2(modal bin count / bin count)."""
    counts = (
        binned.unpivot("site", features, "trait", "bin")
        .dropna()
        .groupBy("site", "trait", "bin")
        .count()
    )
    max_counts = counts.groupBy("site", "trait").agg(F.max("count").alias("commonest"))
    rarity = F.log2(F.col("commonest") / F.col("count"))
    return counts.join(max_counts, ["site", "trait"]).select(
        "site", "trait", "bin", rarity.alias("bits")
    )


def _with_site_rank(scored: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``site_rank``, derived from payment counts per score so that no task sorts all of a site's payments."""
    score_window = Window.partitionBy("site").orderBy(F.desc("anomaly_score"))
    rank = F.sum("count").over(score_window) - F.col("count") + 1
    ranks = (
        scored.groupBy("site", "anomaly_score")
        .count()
        .select("site", "anomaly_score", rank.alias("site_rank"))
    )
    return scored.join(scratch.materialise(ranks), ["site", "anomaly_score"])


def score_payments(
    payments: DataFrame, tariff_bands: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each payment with its ``anomaly_score``, its ``site_rank`` by score and its top contributing feature.

    The score is the sum of the feature rarities, and is 0 if every feature is in its modal bin. Nulls contribute
    nothing, since the data quality rules report them. Payments with no mapped site are scored as one group.
    A charge is compared with the tariff price for its stay. If there is no stay (e.g. a mispriced prepaid sale), it is
    compared with the nearest tariff price, and if there is no tariff, with the site's other charges.
    The result reads from ``scratch``.
    """
    features = _feature_bins()
    site = F.coalesce("canonical_site_id", F.lit("")).alias("site")
    banded = with_nearest_price(
        with_band(payments, tariff_bands, stay_minutes()), tariff_bands
    )
    priced = banded.withColumn(
        "tariff_price", F.coalesce("tariff_price", "nearest_price")
    )
    binned = scratch.materialise(
        priced.select(
            *_OUTPUT_COLUMNS,
            site,
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    rarity_scores = scratch.materialise(_compute_rarity_scores(binned, list(features)))
    for name in features:
        contribution = F.struct("bits", "trait", "bin").alias(f"_{name}")
        lookup = rarity_scores.filter(F.col("trait") == name).select(
            "site", F.col("bin").alias(name), contribution
        )
        binned = binned.join(lookup, ["site", name], "left")

    contributions = [F.col(f"_{name}") for name in features]
    total_bits = reduce(
        add, (F.zeroifnull(contribution["bits"]) for contribution in contributions)
    )
    scored = binned.withColumn("anomaly_score", F.rint(100 * total_bits) / 100)
    top_contribution = F.when(F.col("anomaly_score") > 0, F.greatest(*contributions))
    return _with_site_rank(scored, scratch).select(
        *_OUTPUT_COLUMNS,
        "anomaly_score",
        "site_rank",
        top_contribution["trait"].alias("rarest_trait"),
        top_contribution["bin"].alias("rarest_value"),
    )
