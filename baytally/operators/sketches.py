"""Approximate aggregations that use fixed-size sketches to avoid shuffling every plate."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.functions.payment import SITE, business_date
from baytally.functions.times import month_label
from baytally.operators.rows import aggregate_at_grains
from baytally.operators.vehicles import with_plate

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The maximum count error of a frequent-items sketch with n counters is this factor * total rows / n.
_COUNTER_ERROR = 3.5
# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_unique_vehicles(payments: DataFrame) -> DataFrame:
    """Estimate distinct counts of unnormalised plates by site and month, by site, by month and overall.

    Coarser grains are unions of the site-month sketches, so a vehicle is counted once per group.
    """
    site_month_sketches = (
        payments.select(SITE, F.trunc(business_date(), "month").alias("month"), "vrm")
        .dropna()
        .groupBy(SITE, "month")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("vrm", _REGISTER_BITS).alias("plates"),
        )
        .withColumn("month_label", month_label(F.col("month")))
    )
    return aggregate_at_grains(
        site_month_sketches,
        {
            "site_month": (SITE, "month_label"),
            "site": (SITE,),
            "month": ("month_label",),
            "all": (),
        },
        "grain",
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("unique_vrms"),
    )


def find_frequent_plates(
    camera_reads: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find plates in at least ``min_share`` of all camera reads, which is too frequent for a single vehicle.

    A single pass finds every such plate. Counts are never underestimated, and are overestimated by at most
    ``min_share / 2`` of all reads.
    """
    num_counters = math.ceil(_COUNTER_ERROR / (min_share / 2))
    top_k = math.ceil(2 / min_share)
    sketches = (
        with_plate(camera_reads)
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(plate, {num_counters})").alias("sketch"),
            F.count("*").alias("reads"),
        )
    )
    merged = sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("reads").alias("total_reads"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_reads"
        )
        .filter(F.col("count") / F.col("total_reads") >= min_share)
        .select(
            F.col("item").alias("plate"),
            F.col("count").alias("estimated_reads"),
            "total_reads",
        )
    )
