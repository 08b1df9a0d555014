"""Spatial analysis of neighbouring stations: replacements, relocated sites and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import all_not_null
from skyledger.functions.geo import AXES, distance_metres, to_point
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import proximity
from skyledger.operators.components import connected_components
from skyledger.operators.elements import Element, is_listed
from skyledger.operators.joins import join_lookup, filter_by_stations
from skyledger.sources.workspace import materialize
from skyledger.window import DateWindow


def get_station_points(catalogue: DataFrame) -> DataFrame:
    """Return (station_id, point) rows for stations with valid coordinates."""
    point = to_point(F.col("latitude"), F.col("longitude"))
    return catalogue.filter("located").select("station_id", point.alias("point"))


def find_replacement_stations(
    locations: DataFrame,
    inventory: DataFrame,
    expected: DataFrame,
    elements: Sequence[Element],
    window: DateWindow,
    max_candidates: int = 3,
    radius_m: int = 50_000,
) -> DataFrame:
    """Find the nearest other stations that report all of a target's elements throughout the window.

    Targets that require the same elements share candidates, so each set of required elements forms
    one search group. A station is a candidate only in the groups of targets that may be in range.
    """
    locations = materialize(locations)
    element_set = F.sort_array(F.collect_set("element"))
    requirements = expected.groupBy("station_id").agg(
        F.array_join(element_set, ",").alias("group")
    )
    targets = materialize(
        locations.join(requirements, "station_id").withColumnRenamed(
            "station_id", "seeker"
        )
    )

    covers_window = (F.col("first_year") <= window.start.year) & (
        F.col("last_year") >= window.end.year
    )
    available_elements = (
        inventory.filter(is_listed(elements) & covers_window)
        .groupBy("station_id")
        .agg(element_set.alias("offers"))
    )
    cell_size_m = 4.0 * radius_m
    search_cells = (
        proximity.explode_nearby_cells(targets, "point", radius_m, cell_size_m)
        .select("group", *AXES)
        .distinct()
    )
    station_cells = locations.join(available_elements, "station_id").select(
        "*", *proximity.get_cell_coordinates(F.col("point"), cell_size_m)
    )
    candidates = (
        join_lookup(station_cells, search_cells, AXES, "inner")
        .filter(F.size(F.array_except(F.split("group", ","), "offers")) == 0)
        .select(F.col("station_id").alias("found"), "group", "point")
    )

    # A target may match itself, so request one extra neighbour.
    nearest = proximity.find_nearest_neighbours(
        targets, candidates, max_candidates + 1, radius_m
    )
    rank = F.row_number().over(
        Window.partitionBy("seeker", "group").orderBy("distance_m", "found")
    )
    ranked = nearest.filter(F.col("found") != F.col("seeker")).select(
        F.col("seeker").alias("station_id"),
        rank.alias("candidate_rank"),
        F.col("found").alias("candidate_id"),
        "distance_m",
    )
    return ranked.filter(F.col("candidate_rank") <= max_candidates)


def group_colocated_stations(
    locations: DataFrame, radius_m: int = 2000, crowd: int = 32
) -> DataFrame:
    """Group stations into connected components, linking those at most ``radius_m`` apart.

    Space is divided into grid cells small enough that all stations in a cell are linked without
    pairwise comparison. Dense cells (more than ``crowd`` stations) that are clearly connected share a
    label. A neighbour search then finds any edge from a cell to each nearby cell with a different label.
    """
    cell = F.struct(
        *proximity.get_cell_coordinates(F.col("point"), _compute_cell_size(radius_m))
    )
    stations = materialize(locations.withColumn("patch", cell))
    labels = _label_cells(stations, radius_m, crowd)
    stations = materialize(join_lookup(stations, labels, ["patch"]))

    sites = stations.select("patch", "label", "point").distinct()
    nearby_pairs = join_lookup(
        _pair_with_nearby_cells(sites, radius_m),
        labels.withColumnRenamed("label", "group"),
        ["patch"],
        "inner",
    )
    cross_label_pairs = nearby_pairs.filter(F.col("label") != F.col("group"))
    queries = materialize(
        cross_label_pairs.select(
            F.struct("label", "point").alias("seeker"), "point", "group"
        ).distinct()
    )
    points = sites.select(
        F.col("label").alias("group"), F.col("label").alias("found"), "point"
    )
    candidates = join_lookup(
        points, queries.select("group").distinct(), ["group"], "left_semi"
    )
    edges = proximity.find_nearest_neighbours(queries, candidates, 1, radius_m).select(
        "seeker.label", "found"
    )

    components = connected_components(edges).withColumnRenamed("node", "label")
    grouped = stations.join(components, "label", "left").select(
        "station_id", F.coalesce("root", "label").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(grouped, sizes, ["group_id"]).select(
        "station_id", "group_id", "group_size"
    )


def _compute_cell_size(radius_m: int) -> float:
    """Return the side length of a cube whose diagonal is just under the radius."""
    return 0.99 * radius_m / sqrt(3)


def _pair_with_nearby_cells(sites: DataFrame, radius_m: int) -> DataFrame:
    """Pair each (label, point) with the other cells (``patch``) in range, in one direction only per cell pair."""
    nearby_cells = proximity.explode_nearby_cells(
        sites, "point", radius_m, _compute_cell_size(radius_m)
    )
    return nearby_cells.filter(F.struct(*AXES) > F.col("patch")).select(
        "label", "point", F.struct(*AXES).alias("patch")
    )


def _label_cells(stations: DataFrame, radius_m: int, crowd: int) -> DataFrame:
    """Assign each cell (``patch``) a ``label``: the smallest station id known to be in its group.

    Dense cells are linked through their six outermost stations, which avoids searching the interior
    of a dense cluster. Any edges missed here are found by the subsequent neighbour search.
    """
    extreme_points = [
        agg_func("point", F.col("point")[axis])
        for axis in AXES
        for agg_func in (F.min_by, F.max_by)
    ]
    boundary_points = F.when(F.count("*") > crowd, F.array(*extreme_points))
    cells = materialize(
        stations.groupBy("patch").agg(
            F.min("station_id").alias("label"), boundary_points.alias("outposts")
        )
    )
    sites = cells.select("patch", "label", F.explode("outposts").alias("point"))
    if sites.isEmpty():
        return cells.select("patch", "label")
    pairs = _pair_with_nearby_cells(sites, radius_m).join(
        sites.toDF("patch", "other_label", "other_point"), "patch"
    )
    edges = pairs.filter(
        distance_metres(F.col("point"), F.col("other_point")) <= radius_m
    )
    components = connected_components(
        edges.select("label", "other_label")
    ).withColumnRenamed("node", "label")
    return cells.join(components, "label", "left").select(
        "patch", F.coalesce("root", "label").alias("label")
    )


def find_neighbour_outliers(
    daily_df: DataFrame,
    locations: DataFrame,
    metric: str = "tmax",
    radius_m: int = 25_000,
    tolerance: float = 8.0,
    min_neighbours: int = 2,
) -> DataFrame:
    """Find station-days whose ``metric`` differs from the median of stations in range by more than ``tolerance``.

    Stations are compared with daily aggregates of nearby areas rather than pairwise.
    The median can exceed the tolerance only if half of the neighbours do, which makes their mean
    squared difference at least half the squared tolerance. Each area's count, mean and variance are
    used to prefilter on this bound, and the exact median is computed only for the remaining days.
    """
    own_value = F.col("own")
    readings = materialize(
        daily_df.filter(all_not_null(metric)).select(
            *STATION_DAY_KEY, F.col(metric).alias("own")
        )
    )
    locations = materialize(filter_by_stations(locations, readings))
    nearby_areas, area_members = proximity.build_neighbourhoods(locations, radius_m)
    nearby_areas, area_members = (
        locations.join(areas, "point").select("station_id", "area")
        for areas in (nearby_areas, area_members)
    )
    area_day_key = ["area", "obs_date"]
    area_values = readings.join(materialize(area_members), "station_id").select(
        *area_day_key, own_value.alias("value")
    )

    def join_nearby_summaries(
        station_days: DataFrame, summaries: DataFrame
    ) -> DataFrame:
        return join_lookup(
            station_days.join(nearby_areas, "station_id"),
            summaries,
            area_day_key,
            "inner",
        )

    moments = area_values.groupBy(*area_day_key).agg(
        F.count("*").alias("count"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    sum_of_squares = F.sum(
        F.col("count") * (F.col("variance") + F.pow(F.col("mean") - own_value, 2))
    )
    candidates = (
        join_nearby_summaries(readings, moments)
        .groupBy(*STATION_DAY_KEY, "own")
        .agg((F.sum("count") - 1).alias("neighbours"), sum_of_squares.alias("squares"))
        .filter(F.col("neighbours") >= min_neighbours)
        .filter(F.col("squares") >= 0.49 * tolerance**2 * F.col("neighbours"))
        .select(*STATION_DAY_KEY, "own")
    )

    histograms = area_values.groupBy(*area_day_key, "value").count()
    count_excluding_self = F.sum("count") - (F.col("value") == own_value).cast("bigint")
    compared = (
        join_nearby_summaries(candidates, histograms)
        .groupBy(*STATION_DAY_KEY, "own", "value")
        .agg(count_excluding_self.alias("count"))
        .groupBy(*STATION_DAY_KEY, own_value.alias(metric))
        .agg(
            F.sum("count").cast("int").alias("neighbour_count"),
            F.percentile("value", 0.5, F.col("count")).alias("neighbour_median"),
        )
        .withColumn("difference", F.round(F.col(metric) - F.col("neighbour_median"), 2))
    )
    return compared.filter(F.abs("difference") > tolerance)
