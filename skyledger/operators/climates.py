"""K-means clustering of stations by their annual temperature profile.

Unlike MLlib's random initialization, clusters start as equal-sized buckets ordered by annual mean.
Temperatures are summed as decimals, so the result doesn't depend on how rows are partitioned.
Each iteration is one aggregation over the profiles, and only the k centroids are collected.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import array_sum, all_not_null
from skyledger.operators.ordering import with_global_position

MONTHS = 12
_DECIMAL_TYPE = "decimal(18,12)"

Centres = Sequence[Sequence[float]]


def monthly_profiles(days: DataFrame, metric: str = "tmax") -> DataFrame:
    """Compute monthly means (``profile``) and their ``annual_mean`` for stations with all twelve months."""
    scaled_value = F.rint(F.col(metric) * 1e6).cast("bigint")
    monthly_means = (
        days.filter(all_not_null(metric))
        .groupBy("station_id", F.month("obs_date").alias("month"))
        .agg((F.sum(scaled_value) / (F.count("*") * 1e6)).alias("mean"))
    )
    profile = F.sort_array(F.collect_list(F.struct("month", "mean")))["mean"]
    profiles = (
        monthly_means.groupBy("station_id")
        .agg(profile.alias("profile"))
        .filter(F.size("profile") == MONTHS)
    )
    return profiles.withColumn("annual_mean", array_sum(F.col("profile")) / MONTHS)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Assign each station a ``cluster_id`` and its ``distance`` from that cluster's centroid.

    Converges when the fraction of stations closer to another centroid is at most ``tolerance``.
    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    stations = with_global_position(profiles, ["annual_mean", "station_id"])
    station_count, distinct_count = stations.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    num_clusters = min(num_clusters, distinct_count)
    assignment = F.floor(F.col("position") * num_clusters / max(station_count, 1)).cast(
        "int"
    )
    centres, _ = _update_centres(stations, assignment, assignment)
    while centres:
        new_assignment = _nearest_centre(centres)
        new_centres, reassigned_count = _update_centres(
            stations, new_assignment, assignment
        )
        if reassigned_count <= tolerance * station_count:
            break
        while len(new_centres) < num_clusters:
            # Reseed an empty cluster with the profile farthest from its nearest centroid.
            farthest = stations.orderBy(
                F.array_min(_squared_distances(new_centres)).desc(), "station_id"
            ).first()
            new_assignment = _nearest_centre([*new_centres, farthest["profile"]])
            new_centres, _ = _update_centres(stations, new_assignment, new_assignment)
        assignment, centres = new_assignment, new_centres
    return stations.select(
        "station_id",
        "annual_mean",
        assignment.alias("cluster_id"),
        F.sqrt(F.get(_squared_distances(centres), assignment)).alias("distance"),
    )


def _update_centres(
    stations: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centres, int]:
    """Return the centroids of non-empty clusters in cluster order, and the number of reassigned stations."""
    sums = (
        F.sum(F.col("profile")[index].cast(_DECIMAL_TYPE)) for index in range(MONTHS)
    )
    assigned = stations.withColumns(
        {"cluster": assignment, "earlier": previous_assignment}
    )
    cluster_stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.array(*sums).alias("sums"),
        F.count_if(F.col("cluster") != F.col("earlier")).alias("moved"),
    )
    rows = sorted(cluster_stats.collect())
    centres = [[float(total / row["size"]) for total in row["sums"]] for row in rows]
    return centres, sum(row["moved"] for row in rows)


def _nearest_centre(centres: Centres) -> Column:
    indexed = F.transform(
        _squared_distances(centres),
        lambda distance, index: F.struct(distance, index.alias("index")),
    )
    return F.array_min(indexed)["index"]


def _squared_distances(centres: Centres) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        return array_sum(F.zip_with(centre, "profile", lambda a, b: (a - b) * (a - b)))

    return F.transform(
        F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"),
        squared_distance_to,
    )
