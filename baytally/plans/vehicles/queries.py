"""Vehicle queries across sites and providers. Only feeds that capture number plates are read."""

from pyspark.sql import DataFrame, SparkSession

from baytally.operators import misreads, overlaps, reentries, sketches, vehicles
from baytally.operators.conform import read_field
from baytally.operators.rows import union_all
from baytally.plans.payments import site_payments
from baytally.sources.inputs import Inputs
from baytally.sources.scratch import Scratch


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return site_payments(
        inputs, *(provider for provider in inputs.providers if provider.reads_plates)
    )


def vehicle_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, spend and most visited site for each plate."""
    return vehicles.summarise_visits(_payments(spark, data_dir))


def vehicle_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly vehicle retention, with cohorts defined by month of first visit."""
    return vehicles.compute_cohort_retention(_payments(spark, data_dir))


def overlapping_plate_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates that enter one site while still parked at another."""
    return overlaps.find_overlapping_stays(_payments(spark, data_dir))


def free_hours_reentry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that re-enter shortly after exiting and count their repeat claims of the two free hours."""
    return reentries.find_reentry_chains(
        _payments(spark, data_dir), Inputs(spark, data_dir).discount_schemes()
    )


def plate_misread_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates that are likely camera misreads of the same vehicle."""
    return misreads.find_misread_groups(
        _payments(spark, data_dir), Scratch(spark, "misreads")
    )


def approx_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts by site and month, and at every coarser aggregation level."""
    return sketches.estimate_unique_vehicles(_payments(spark, data_dir))


def approx_frequent_plates(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find plates frequent enough in the raw reads to indicate placeholder values or camera faults."""
    raw_feeds = {
        feed: raw_df
        for feed, raw_df in Inputs(spark, data_dir).raw_feeds().items()
        if feed.reads_plates
    }
    plate_reads = union_all(
        raw_df.select(read_field(feed, "vrm").alias("vrm"))
        for feed, raw_df in raw_feeds.items()
    )
    return sketches.find_frequent_plates(plate_reads, min_share)
