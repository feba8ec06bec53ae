"""Cluster number plates that are likely camera misreads of the same vehicle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.payment import SITE
from baytally.operators.components import connected_components
from baytally.operators.rows import salt, salted_join
from baytally.operators.vehicles import with_plate
from baytally.sources.scratch import Scratch


def _build_misread_edges(read_counts: DataFrame) -> DataFrame:
    """Build edges connecting plates that were read at the same site and differ in exactly one position.

    Such plates are equal once that position is masked, and each masked value matches at most one plate per
    character. Linking each to the minimum plate in its group connects them all without generating every pair.
    """
    positions = read_counts.select(
        SITE,
        "plate",
        F.explode(F.sequence(F.lit(1), F.length("plate"))).alias("position"),
    )
    masked = positions.select(
        SITE, "plate", F.overlay("plate", F.lit(" "), "position").alias("blanked")
    )
    min_plate = F.min("plate").over(Window.partitionBy("blanked", SITE))
    return masked.select(F.col("plate").alias("a"), min_plate.alias("b"))


def find_misread_groups(payments: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every plate linked to another, with its group's size, read count and most frequently read plate.

    Links are transitive across sites, with no depth limit. The result reads from ``scratch``.
    """
    plate_reads = with_plate(payments).filter(F.col(SITE).isNotNull())
    read_counts = scratch.materialise(
        plate_reads.groupBy(SITE, "plate").agg(F.count("*").alias("reads"))
    )
    components = connected_components(
        _build_misread_edges(read_counts), scratch
    ).withColumnRenamed("node", "plate")
    members = scratch.materialise(
        read_counts.join(components, "plate")
        .groupBy("plate", "component")
        .agg(F.sum("reads").alias("plate_reads"))
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(-F.col("plate_reads"), "plate"))["plate"].alias("group_plate"),
        F.count("*").alias("group_size"),
        F.sum("plate_reads").alias("group_reads"),
    )
    return salted_join(members, groups, "component", salt("plate")).drop("component")
