"""Impute the card method for payments whose method is unknown.

Method frequencies are counted in increasingly specific groups, down to one vehicle and card scheme. Each
prediction starts from the overall distribution and is updated with each narrower group, weighted by group size.
Predictions are kept separate from the cleansed table so that reports never treat imputed values as observed.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.functions.text import NOT_APPLICABLE, UNKNOWN_METHOD, plate
from baytally.functions.times import midnight
from baytally.operators.rows import salt, salted_join

CARD_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "CONTACTLESS", "APP")
INPUT_COLUMNS = (
    "provider",
    "transaction_id",
    "canonical_site_id",
    "transaction_time",
    "payment_method",
    "card_scheme",
    "amount_paid",
    "vrm",
)

# Prior strength per grouping, coarsest first: the number of payments at which a group weighs as much as its
# prior. Drivers tend to reuse one payment method, so even a short vehicle history is highly predictive.
_PRIOR_PAYMENTS = {"all": 1, "price": 20, "site": 100, "vehicle": 2}


def _grouping_keys() -> dict[str, Column]:
    """Return a string key expression for each grouping. A key is null if the payment has no such group."""
    scheme = F.coalesce("card_scheme", F.lit(""))
    separator = F.lit("|")
    price_band = F.coalesce(
        F.floor(2 * F.log1p(F.abs("amount_paid"))).cast("string"), F.lit("")
    )
    return {
        "all": F.lit(""),
        "price": F.concat(scheme, separator, price_band),
        "site": F.concat(scheme, separator, price_band, separator, "canonical_site_id"),
        "vehicle": F.concat(scheme, separator, plate(F.col("vrm"))),
    }


def fit(payments: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute card method ``counts`` per ``grouping`` and ``group`` from payments before ``cutoff_date``."""
    method = F.col("payment_method")
    groups = (
        F.struct(F.lit(name).alias("grouping"), key.alias("group"))
        for name, key in _grouping_keys().items()
    )
    return (
        payments.filter(
            method.isin(*CARD_METHODS)
            & (F.col("transaction_time") < midnight(cutoff_date))
        )
        .select(method, F.inline(F.array(*groups)))
        .filter(F.col("group").isNotNull())
        .groupBy("grouping", "group")
        .agg(
            F.struct(
                *(F.count_if(method == name).alias(name) for name in CARD_METHODS)
            ).alias("counts")
        )
    )


def _with_counts(df: DataFrame, model: DataFrame, grouping: str) -> DataFrame:
    """Add the model's ``counts`` for each row's ``group``, or null for unseen groups."""
    counts = model.filter(F.col("grouping") == grouping).select("group", "counts")
    if grouping == "all":
        return df.withColumn("counts", counts.select("counts").scalar())
    if grouping == "vehicle":
        # Salt the join: there are too many vehicles to broadcast, and null and placeholder plates are hot keys.
        return salted_join(
            df, counts, "group", salt("transaction_id", "transaction_time"), "left"
        )
    return df.join(counts, "group", "left")


def _posterior_distribution(prior_strength: int) -> Column:
    """Update the prior method distribution in ``mix`` with a group's ``counts``."""
    counts = {name: F.zeroifnull(f"counts.{name}") for name in CARD_METHODS}
    total_weight = reduce(add, counts.values()) + prior_strength
    return F.struct(
        *(
            ((n + prior_strength * F.col(f"mix.{name}")) / total_weight).alias(name)
            for name, n in counts.items()
        )
    )


def estimate(payments: DataFrame, model: DataFrame, holdout_start: date) -> DataFrame:
    """Predict the method for card payments without one (``unknown``) and for the evaluation set (``holdout``)."""
    method = F.col("payment_method")
    paid_at = F.col("transaction_time")
    is_unknown = (method.isNull() | (method == UNKNOWN_METHOD)) & ~F.col(
        "card_scheme"
    ).eqNullSafe(NOT_APPLICABLE)
    is_holdout = method.isin(*CARD_METHODS) & (paid_at >= midnight(holdout_start))
    uniform_prior = F.struct(
        *(F.lit(1 / len(CARD_METHODS)).alias(name) for name in CARD_METHODS)
    )
    df = payments.filter(paid_at.isNotNull() & (is_unknown | is_holdout)).withColumn(
        "mix", uniform_prior
    )
    for grouping, key in _grouping_keys().items():
        with_counts = _with_counts(df.withColumn("group", key), model, grouping)
        df = with_counts.withColumn(
            "mix", _posterior_distribution(_PRIOR_PAYMENTS[grouping])
        ).drop("counts")
    candidates = (
        F.struct(F.col(f"mix.{name}").alias("share"), F.lit(name).alias("name"))
        for name in CARD_METHODS
    )
    return df.select(
        F.when(is_unknown, "unknown").otherwise("holdout").alias("row_set"),
        "provider",
        "transaction_id",
        "canonical_site_id",
        paid_at,
        method,
        F.greatest(*candidates)["name"].alias("predicted_method"),
    )
