"""Vehicle-level analysis: visits, retention and double-charged stays.

Cameras record a placeholder when a plate is unreadable, so the data can be heavily skewed towards one plate.
These operators therefore pre-aggregate before grouping or partitioning by plate alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import percent, total
from baytally.functions.money import round_to_pence
from baytally.functions.payment import SITE, business_date
from baytally.functions.text import plate
from baytally.functions.times import month_label

# Composite key that identifies a stay.
STAY_KEYS = ("plate", SITE, "entry_timestamp", "exit_timestamp")


def with_plate(payments: DataFrame) -> DataFrame:
    """Add the normalised ``plate`` column and drop rows without a plate."""
    return payments.withColumn("plate", plate(F.col("vrm"))).filter(
        F.col("plate").isNotNull()
    )


def filter_camera_stays(payments: DataFrame) -> DataFrame:
    """Keep rows with a plate, a known site and an exit time later than the entry time."""
    return with_plate(payments).filter(
        F.col(SITE).isNotNull() & (F.col("entry_timestamp") < F.col("exit_timestamp"))
    )


def summarise_visits(payments: DataFrame) -> DataFrame:
    """Summarise visits, spend and the most visited site for each plate."""
    site_visits = (
        with_plate(payments)
        .groupBy("plate", SITE)
        .agg(
            F.count("*").alias("visits"),
            F.min("transaction_time").alias("first_seen"),
            F.max("transaction_time").alias("last_seen"),
            total("amount_paid").alias("paid"),
            total("discount_amount").alias("discounts"),
        )
    )
    site_sort_key = F.when(F.col(SITE).isNotNull(), F.struct(-F.col("visits"), SITE))
    return site_visits.groupBy("plate").agg(
        F.sum("visits").alias("visits"),
        F.count(SITE).alias("sites_visited"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        total("paid").alias("total_amount_paid"),
        total("discounts").alias("total_discounts"),
        F.min(site_sort_key)[SITE].alias("usual_site_id"),
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly vehicle retention, with cohorts defined by the month of first payment."""
    month = F.col("month")
    activity = (
        with_plate(payments)
        .select("plate", F.trunc(business_date(), "month").alias("month"))
        .dropna()
        .distinct()
    )
    cohorts = (
        activity.withColumn("first", F.min(month).over(Window.partitionBy("plate")))
        .groupBy("first", month)
        .agg(F.count("*").alias("vehicles"))
    )
    return cohorts.select(
        month_label(F.col("first")).alias("first_month"),
        (
            12 * (F.year(month) - F.year("first")) + F.month(month) - F.month("first")
        ).alias("months_later"),
        "vehicles",
        percent(
            F.col("vehicles"), F.max("vehicles").over(Window.partitionBy("first"))
        ).alias("retained_pct"),
    )


def find_double_charged_stays(payments: DataFrame) -> DataFrame:
    """Find stays paid under multiple transaction ids. Stays are identified by plate, falling back to ticket."""
    ticket = F.col("ticket_number")
    stay_token = F.coalesce(
        plate(F.col("vrm")), F.when(ticket.startswith("TKT-"), ticket)
    )
    stay_keys = [SITE, "stay_token", "entry_timestamp"]
    return (
        payments.filter(F.col("amount_paid") > 0)
        .withColumn("stay_token", stay_token)
        .dropna(subset=[*stay_keys, "transaction_id"])
        .groupBy(*stay_keys, "provider", "transaction_id")
        .agg(F.max("amount_paid").alias("paid"))
        .groupBy(*stay_keys)
        .agg(
            F.count("*").alias("payments"),
            total("paid").alias("total_paid"),
            round_to_pence(F.sum("paid") - F.max("paid")).alias("excess_paid"),
        )
        .filter(F.col("payments") > 1)
    )
