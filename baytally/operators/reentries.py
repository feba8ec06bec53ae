"""Detect vehicles that re-enter a site shortly after leaving, which lets them claim free hours twice.

Stays are sessionised into chains in two passes, first within each hour and then across hours, so that no single
task has to sort all stays of a hot key such as a placeholder plate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import total_or_zero
from baytally.functions.payment import SITE
from baytally.functions.times import HOUR, MINUTE, period_number, seconds_between
from baytally.operators.vehicles import STAY_KEYS, filter_camera_stays

# Maximum gap between an exit and the next entry for both stays to belong to the same chain.
REENTRY_MINUTES = 30


def _build_initial_segments(payments: DataFrame, schemes: DataFrame) -> DataFrame:
    """Build one chain segment per distinct stay, bucketed by entry ``hour``."""
    free_hour_codes = schemes.filter(F.col("discount_type") == "2hr_free").select(
        "discount_code", F.lit(1).alias("claim")
    )
    return (
        filter_camera_stays(payments)
        .join(free_hour_codes, "discount_code", "left")
        .groupBy(*STAY_KEYS)
        .agg(
            F.zeroifnull(F.max("claim")).alias("free_hour_claims"),
            F.max("discount_amount").alias("total_discount"),
        )
        .withColumns(
            {
                "hour": period_number(F.col("entry_timestamp"), HOUR),
                "chain_start": F.col("entry_timestamp"),
                "first_exit": F.col("exit_timestamp"),
                "chain_end": F.col("exit_timestamp"),
                "stays": F.lit(1),
                "may_continue": F.lit(True),
            }
        )
    )


def _merge_adjacent_segments(
    segments: DataFrame, partition_col: str, max_gap_minutes: int
) -> DataFrame:
    """Merge consecutive segments at most ``max_gap_minutes`` apart, per plate, site and ``partition_col``.

    The ``chain`` column numbers the merged segments from 1.
    """
    keys = ("plate", SITE, partition_col)
    window = Window.partitionBy(*keys).orderBy("chain_start", "first_exit")
    gap_seconds = seconds_between(F.lag("chain_end").over(window), F.col("chain_start"))
    is_continuation = F.col("may_continue") & gap_seconds.between(
        0, max_gap_minutes * MINUTE
    )
    return (
        segments.withColumn("_starts", F.when(is_continuation, 0).otherwise(1))
        .withColumn(
            "chain",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "chain")
        .agg(
            F.min("chain_start").alias("chain_start"),
            F.min("first_exit").alias("first_exit"),
            F.max("chain_end").alias("chain_end"),
            F.sum("stays").alias("stays"),
            F.sum("free_hour_claims").alias("free_hour_claims"),
            total_or_zero("total_discount").alias("total_discount"),
        )
    )


def find_reentry_chains(
    payments: DataFrame, schemes: DataFrame, max_gap_minutes: int = REENTRY_MINUTES
) -> DataFrame:
    """Return re-entry chains of two or more stays, with their free-hour claim count and total discount."""
    hourly_chains = _merge_adjacent_segments(
        _build_initial_segments(payments, schemes), "hour", max_gap_minutes
    )

    # Only an hour's first chain can extend a chain from an earlier hour, and only its last can be extended.
    # The chains in between are complete, so they stay partitioned by hour.
    chain = F.col("chain")
    is_complete = (chain > 1) & (
        chain < F.max(chain).over(Window.partitionBy("plate", SITE, "hour"))
    )
    segments = hourly_chains.withColumns(
        {"closed_hour": F.when(is_complete, F.col("hour")), "may_continue": chain == 1}
    )
    chains = _merge_adjacent_segments(segments, "closed_hour", max_gap_minutes)
    return chains.filter(F.col("stays") > 1).drop("closed_hour", "chain", "first_exit")
