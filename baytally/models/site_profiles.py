"""Cluster sites into usage profiles, such as commuter, airport or retail, using k-means on arrival times."""

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.payment import SITE, arrival_time
from baytally.functions.times import utc_date, utc_hour

_HOURS, _WEEKDAYS = 24, 7
# Centroid shifts below this threshold are floating-point noise caused by summation order.
_CONVERGENCE_TOLERANCE = 1e-12

ArrivalPattern = list[float]


def arrival_patterns(payments: DataFrame) -> DataFrame:
    """Return each site's ``arrivals`` count and ``pattern`` vector of shares by UTC hour (24), then weekday (7)."""
    arrived_at = F.col("arrived")
    arrival_counts = (
        payments.select(SITE, arrival_time().alias("arrived"))
        .dropna()
        .groupBy(
            SITE,
            utc_hour(arrived_at).alias("hour"),
            F.weekday(utc_date(arrived_at)).alias("weekday"),
        )
        .agg(F.count("*").alias("n"))
    )
    conditions = [
        *(f"hour = {hour}" for hour in range(_HOURS)),
        *(f"weekday = {day}" for day in range(_WEEKDAYS)),
    ]
    shares_sql = ", ".join(
        f"sum(if({condition}, n, 0)) / sum(n)" for condition in conditions
    )
    return arrival_counts.groupBy(SITE).agg(
        F.sum("n").alias("arrivals"), F.expr(f"array({shares_sql})").alias("pattern")
    )


def _with_nearest_centroid(
    patterns: DataFrame, centroids: list[ArrivalPattern]
) -> DataFrame:
    """Add the index of each pattern's nearest centroid (``profile``) and the Euclidean ``distance`` to it."""
    distance_sql = "sqrt(aggregate(zip_with(pattern, centre, (x, y) -> (x - y) * (x - y)), 0D, (sum, x) -> sum + x))"
    nearest_sql = f"array_min(transform(centres, (centre, i) -> struct({distance_sql} AS distance, i AS profile)))"
    with_centroids = patterns.withColumn(
        "centres", F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    )
    return with_centroids.withColumn("nearest", F.expr(nearest_sql)).select(
        *patterns.columns, "nearest.*"
    )


def _update_centroids(
    patterns: DataFrame, centroids: list[ArrivalPattern], num_clusters: int
) -> list[ArrivalPattern]:
    """Recompute the centroids and, if there are too few, add the farthest point of the most dispersed cluster."""
    means_sql = ", ".join(
        f"avg(pattern[{index}])" for index in range(_HOURS + _WEEKDAYS)
    )
    cluster_stats = (
        _with_nearest_centroid(patterns, centroids)
        .groupBy("profile")
        .agg(
            F.expr(f"array({means_sql})").alias("centre"),
            F.max(F.struct("distance", "pattern"))["pattern"].alias("farthest"),
            F.sum(F.col("distance") * F.col("distance")).alias("spread"),
            (F.min("pattern") != F.max("pattern")).alias("is_mixed"),
        )
        .collect()
    )
    new_centroids = [row.centre for row in sorted(cluster_stats)]
    splittable_clusters = [row for row in cluster_stats if row.is_mixed]
    if len(new_centroids) < num_clusters and splittable_clusters:
        new_centroids.append(
            max(splittable_clusters, key=lambda row: row.spread).farthest
        )
    return new_centroids


def cluster_usage_profiles(patterns: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each site's cluster, labelled by the smallest site id in it, and its distance to the centroid.

    Clusters are added one at a time by splitting the most dispersed one, which avoids random initialisation and
    also replaces empty clusters. Each iteration scans ``patterns``, which should therefore be materialised, and
    collects one row per cluster. Every iteration reduces the sum of squared distances, so the loop converges
    with each site assigned to its nearest centroid.
    """
    centroids = [[0.0] * (_HOURS + _WEEKDAYS)]
    while True:
        previous, centroids = centroids, _update_centroids(
            patterns, centroids, num_clusters
        )
        if len(centroids) == len(previous) and all(
            math.dist(*pair) < _CONVERGENCE_TOLERANCE
            for pair in zip(centroids, previous)
        ):
            break
    profile_id = F.min(SITE).over(Window.partitionBy("profile"))
    return _with_nearest_centroid(patterns, centroids).select(
        SITE, "arrivals", profile_id.alias("profile_id"), "distance"
    )
