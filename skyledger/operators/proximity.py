"""Exact spatial searches that avoid quadratic cost in dense clusters.

Points are indexed in a 3D grid whose dense cells are subdivided recursively. A search starts at
the cells within range and descends only where a cell's bounding box is inconclusive, so
individual points are compared only in leaf cells.

Queries and points are rows with a ``point`` (see :func:`skyledger.functions.geo.to_point`) and a
``group``. A query matches only points in its own group.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_to_arc_metres, distance_metres, length
from skyledger.operators.joins import union_all
from skyledger.operators.ordering import top_per_group
from skyledger.sources.workspace import materialize

MAX_LEAF_POINTS = 64
# A power of two, so every cell nests in exactly one parent even in floating-point arithmetic.
_SPLITS_PER_AXIS = 4
_MIN_CELL_SIZE_M = 0.001
_QUERY_COLUMNS = ["seeker", "group", "origin"]


class _IndexLevel(NamedTuple):
    cubes: DataFrame
    points: DataFrame


def get_cell_coordinates(point: Column, cell_size_m: float) -> list[Column]:
    """Return the grid coordinates of the cell that contains the point."""
    return [F.floor(point[axis] / cell_size_m).alias(axis) for axis in AXES]


def explode_nearby_cells(
    df: DataFrame, point_col: str, radius_m: int, cell_size_m: float
) -> DataFrame:
    """Explode each row into one row per cell (columns x, y and z) that may be within the radius."""
    max_chord = _max_chord_distance(radius_m)
    axis_distances = []
    for axis in AXES:
        coord = F.col(point_col)[axis]
        cell_start = F.col(axis) * cell_size_m
        cell_range = F.sequence(
            F.floor((coord - max_chord) / cell_size_m),
            F.floor((coord + max_chord) / cell_size_m),
        )
        df = df.withColumn(axis, F.explode(cell_range))
        axis_distances.append(
            _distance_to_interval(coord, cell_start, cell_start + cell_size_m)
        )
    return df.filter(length(*axis_distances) <= max_chord)


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    radius_m: int,
    leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Return the ``k`` nearest points within the radius for each (seeker, group).

    Queries are identified by ``seeker`` and points by ``found``. The result has both columns,
    plus ``group``, ``distance_m`` and a ``rank`` ordered by distance and then ``found``.
    """
    candidate_points = top_per_group(points, ["group", "point"], ["found"], k).drop(
        "rank"
    )
    levels = _build_spatial_index(candidate_points, radius_m, leaf_points)
    frontier = _init_frontier(queries, radius_m)
    leaf_matches = []
    for level in levels:
        candidate_cells = _find_candidate_cells(frontier, level, radius_m)
        if level is not levels[-1]:
            # A cell with at least k points bounds the search: prune anything beyond its farthest corner.
            cell_bound = F.when(F.col("points") >= k, F.col("farthest_m"))
            query_bound = F.min(cell_bound).over(Window.partitionBy("seeker", "group"))
            bounded = candidate_cells.withColumn(
                "bound_m", F.least(query_bound, F.lit(radius_m))
            )
            candidate_cells = materialize(
                bounded.filter(F.col("nearest_m") <= F.col("bound_m"))
            )
        leaf_matches.append(
            _scan_leaf_cells(candidate_cells.filter("leaf"), level, radius_m)
        )
        frontier = _advance_frontier(candidate_cells)
    pairs = union_all(leaf_matches).select("seeker", "group", "found", "distance_m")
    return top_per_group(pairs, ["seeker", "group"], ["distance_m", "found"], k)


def build_neighbourhoods(
    locations: DataFrame, radius_m: int, leaf_points: int = MAX_LEAF_POINTS
) -> tuple[DataFrame, DataFrame]:
    """Represent the neighbourhood of each distinct ``point`` as a small set of shared areas.

    Returns two (point, area) DataFrames. The first maps each point to areas that together cover
    every point within the radius exactly once, including itself. The second lists each area's
    points. A cluster entirely in range is one area, so nearby points can reuse its aggregates.
    """
    points = locations.select("point").distinct().withColumn("group", F.lit(0))
    levels = _build_spatial_index(points, radius_m, leaf_points)
    frontier = _init_frontier(points.withColumn("seeker", F.lit(0)), radius_m)
    cell_area, point_area = (
        F.col(name).cast("string").alias("area") for name in ("cube", "point")
    )
    centre = F.col("origin").alias("point")
    coverage_dfs = []
    membership_dfs = [points.select("point", point_area)]
    for level in levels:
        candidate_cells = _find_candidate_cells(frontier, level, radius_m)
        if level is not levels[-1]:
            candidate_cells = materialize(candidate_cells)
        boundary_cells = candidate_cells.filter(F.col("farthest_m") > radius_m)
        coverage_dfs += [
            candidate_cells.filter(F.col("farthest_m") <= radius_m).select(
                centre, cell_area
            ),
            _scan_leaf_cells(boundary_cells.filter("leaf"), level, radius_m).select(
                centre, point_area
            ),
        ]
        membership_dfs.append(level.points.select("point", cell_area))
        frontier = _advance_frontier(boundary_cells)
    coverage = materialize(union_all(coverage_dfs))
    return coverage, union_all(membership_dfs).join(
        coverage.select("area").distinct(), "area", "left_semi"
    )


def _max_chord_distance(radius_m: int) -> int:
    """Return an upper bound on the chord distance between points within the rounded radius."""
    return radius_m + 1


def _distance_to_interval(coord: Column, low: Column, high: Column) -> Column:
    return F.greatest(low - coord, coord - high, F.lit(0.0))


def _build_cell_key(depth: int, coordinates: list[Column]) -> Column:
    return F.struct("group", F.lit(depth).alias("depth"), *coordinates)


def _build_spatial_index(
    points: DataFrame, radius_m: int, leaf_points: int
) -> list[_IndexLevel]:
    """Build levels of non-empty cells and their points, subdividing until only leaf cells remain."""
    levels: list[_IndexLevel] = []
    cell_size_m = 2.0 * _max_chord_distance(radius_m)
    indexed = points.withColumn(
        "cube", _build_cell_key(0, get_cell_coordinates(F.col("point"), cell_size_m))
    )
    bbox = [
        agg_func(F.col("point")[axis]).alias(f"{name}_{axis}")
        for axis in AXES
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    while True:
        cell_key = _build_cell_key(
            len(levels), get_cell_coordinates(F.col("point"), cell_size_m)
        )
        indexed = materialize(
            indexed.withColumns({"parent": F.col("cube"), "cube": cell_key})
        )
        is_leaf = (F.count("*") <= leaf_points) | F.lit(cell_size_m < _MIN_CELL_SIZE_M)
        cells = indexed.groupBy("parent", "cube").agg(
            F.count("*").alias("points"), is_leaf.alias("leaf"), *bbox
        )
        levels.append(_IndexLevel(materialize(cells), indexed))
        dense_cells = levels[-1].cubes.filter(~F.col("leaf")).select("cube")
        if dense_cells.isEmpty():
            return levels
        indexed = indexed.join(dense_cells, "cube", "left_semi")
        cell_size_m /= _SPLITS_PER_AXIS


def _init_frontier(queries: DataFrame, radius_m: int) -> DataFrame:
    """Pair each query with the top-level cells within range (at most eight)."""
    origins = queries.withColumnRenamed("point", "origin")
    nearby_cells = explode_nearby_cells(
        origins, "origin", radius_m, 2.0 * _max_chord_distance(radius_m)
    )
    return nearby_cells.select(
        *_QUERY_COLUMNS,
        _build_cell_key(0, [F.col(axis) for axis in AXES]).alias("parent"),
    )


def _find_candidate_cells(
    frontier: DataFrame, level: _IndexLevel, radius_m: int
) -> DataFrame:
    """Return the level's cells in range of each query, with min and max bounding box distances."""
    axis_bounds = [
        (F.col("origin")[axis], F.col(f"low_{axis}"), F.col(f"high_{axis}"))
        for axis in AXES
    ]
    min_chord = length(
        *(_distance_to_interval(coord, low, high) for coord, low, high in axis_bounds)
    )
    max_chord = length(
        *(F.greatest(coord - low, high - coord) for coord, low, high in axis_bounds)
    )
    candidate_cells = frontier.join(level.cubes, "parent").select(
        *_QUERY_COLUMNS,
        "cube",
        "points",
        "leaf",
        chord_to_arc_metres(min_chord).alias("nearest_m"),
        chord_to_arc_metres(max_chord).alias("farthest_m"),
    )
    return candidate_cells.filter(F.col("nearest_m") <= radius_m)


def _advance_frontier(candidate_cells: DataFrame) -> DataFrame:
    return candidate_cells.filter(~F.col("leaf")).select(
        *_QUERY_COLUMNS, F.col("cube").alias("parent")
    )


def _scan_leaf_cells(
    leaf_cells: DataFrame, level: _IndexLevel, radius_m: int
) -> DataFrame:
    """Return the points in the given leaf cells that are within the radius of their query."""
    pairs = leaf_cells.select(*_QUERY_COLUMNS, "cube").join(
        level.points.drop("group"), "cube"
    )
    with_distance = pairs.withColumn(
        "distance_m", distance_metres(F.col("origin"), F.col("point"))
    )
    return with_distance.filter(F.col("distance_m") <= radius_m)
