"""Tests comparing spatial searches with brute force, on point clusters dense enough to be subdivided several times."""

from datetime import date
from math import asin, cos, radians, sin, sqrt
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from skyledger.operators import neighbours, proximity
from skyledger.operators.components import connected_components
from skyledger.sources.tables import create_literal_table
from tests.builders import collect_sorted_rows


def haversine(point_a, point_b) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(radians, point) for point in (point_a, point_b)
    )
    half_chord_squared = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return round(2 * 6_371_000 * asin(sqrt(half_chord_squared)))


@pytest.fixture(scope="module")
def positions() -> dict[str, tuple[float, float]]:
    rng = Random(3)

    def generate_cluster(count, latitude, longitude, spread):
        offsets = (
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        )
        return [
            (latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]

    points = [
        *[(45.0, 7.0)] * 150,
        *generate_cluster(300, 45.0, 7.0, 0.012),
        *generate_cluster(200, 45.0, 7.05, 0.012),
        *generate_cluster(250, 45.0, 7.0, 0.4),
        *generate_cluster(80, -20.0, 180.0, 0.08),
        *((rng.choice([90.0, 89.99, 89.9]), rng.uniform(-180, 180)) for _ in range(30)),
        *((10.0 + 0.0179 * step, 30.0) for step in range(60)),
    ]
    rng.shuffle(points)
    return {f"S{index:04d}": point for index, point in enumerate(points)}


@pytest.fixture(scope="module")
def distances(positions) -> dict[str, list[tuple[int, str]]]:
    return {
        station_id: sorted(
            (haversine(point, other_point), other_id)
            for other_id, other_point in positions.items()
        )
        for station_id, point in positions.items()
    }


@pytest.fixture(scope="module")
def places(spark, positions):
    rows = [(station_id, *point, True) for station_id, point in positions.items()]
    schema = "station_id string, latitude double, longitude double, located boolean"
    return neighbours.get_station_points(create_literal_table(spark, rows, schema))


def test_nearest_neighbours(places, distances):
    grouped_df = places.withColumn(
        "group", F.substring("station_id", -1, 1).cast("int") % 2
    )
    queries_df, candidates_df = (
        grouped_df.withColumnRenamed("station_id", column)
        for column in ("seeker", "found")
    )
    expected = []
    for station_id, station_distances in sorted(distances.items()):
        eligible = [
            (distance_m, other_id)
            for distance_m, other_id in station_distances
            if distance_m <= 9000 and int(other_id[-1]) % 2 == int(station_id[-1]) % 2
        ]
        expected += [
            (station_id, rank, other_id, distance_m)
            for rank, (distance_m, other_id) in enumerate(eligible[:4], start=1)
        ]
    nearest_df = proximity.find_nearest_neighbours(
        queries_df, candidates_df, 4, 9000, leaf_points=8
    )
    assert (
        collect_sorted_rows(nearest_df, "seeker", "rank", "found", "distance_m")
        == expected
    )


def test_neighbourhoods_are_compact_and_cover_each_point_in_radius_once(
    places, distances
):
    coverage_df, members_df = proximity.build_neighbourhoods(
        places, 25_000, leaf_points=8
    )
    area_stations_df = members_df.join(places, "point").select(
        "area", F.col("station_id").alias("other")
    )
    pairs_df = places.join(coverage_df, "point").join(area_stations_df, "area")
    actual = dict(
        pairs_df.groupBy("station_id")
        .agg(F.sort_array(F.collect_list("other")))
        .collect()
    )
    expected = {
        station_id: sorted(
            other_id
            for distance_m, other_id in station_distances
            if distance_m <= 25_000
        )
        for station_id, station_distances in distances.items()
    }
    assert actual == expected
    assert coverage_df.count() < sum(map(len, actual.values())) / 10


@pytest.mark.parametrize(
    "options", [{}, {"crowd": 1}], ids=["default", "nearly all crowded"]
)
def test_colocated_groups(places, distances, options):
    expected, unvisited_ids = [], set(distances)
    while unvisited_ids:
        component = [unvisited_ids.pop()]
        for station_id in component:
            adjacent_ids = {
                other_id
                for distance_m, other_id in distances[station_id]
                if distance_m <= 2000
            } & unvisited_ids
            unvisited_ids -= adjacent_ids
            component += adjacent_ids
        expected += [
            (station_id, min(component), len(component)) for station_id in component
        ]
    assert collect_sorted_rows(
        neighbours.group_colocated_stations(places, **options)
    ) == sorted(expected)


def test_neighbour_outliers(spark, places, distances):
    rng = Random(5)
    days = [date(2023, 1, 1), date(2023, 1, 2)]
    tmax_by_key = {
        (station_id, day): round(rng.gauss(10, 5), 1)
        for station_id in distances
        for day in days
        if rng.random() < 0.8
    }
    expected = []
    for (station_id, day), tmax in sorted(tmax_by_key.items()):
        neighbour_keys = [
            (other_id, day)
            for distance_m, other_id in distances[station_id]
            if distance_m <= 25_000 and other_id != station_id
        ]
        neighbour_values = [
            tmax_by_key[key] for key in neighbour_keys if key in tmax_by_key
        ]
        if (
            len(neighbour_values) >= 2
            and abs(difference := round(tmax - median(neighbour_values), 2)) > 8
        ):
            expected.append(
                (
                    station_id,
                    day,
                    tmax,
                    len(neighbour_values),
                    median(neighbour_values),
                    difference,
                )
            )
    schema = "station_id string, obs_date date, tmax double"
    daily_df = create_literal_table(
        spark, [(*key, tmax) for key, tmax in tmax_by_key.items()], schema
    )
    assert len(expected) > 100
    assert (
        collect_sorted_rows(neighbours.find_neighbour_outliers(daily_df, places))
        == expected
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_long_chain_cycle_and_star(spark, shuffled):
    chain = list(range(300))
    if shuffled:
        Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        (400, 401),
        (401, 402),
        (402, 400),
        (401, 400),
        (500, 500),
    ]
    edges += [(999, leaf) for leaf in range(600, 700)]
    expected = {
        **dict.fromkeys(range(1, 300), 0),
        401: 400,
        402: 400,
        **dict.fromkeys([*range(601, 700), 999], 600),
    }
    assert collect_sorted_rows(
        connected_components(create_literal_table(spark, edges, "a int, b int"))
    ) == sorted(expected.items())
