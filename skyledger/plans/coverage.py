"""Coverage and completeness reports for stations, elements and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import coverage, neighbours
from skyledger.operators.daily import convert_units
from skyledger.plans.layers import Layers
from skyledger.sources.inputs import Data
from skyledger.window import DEFAULT_WINDOW, DateWindow


def coverage_by_city(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the published day count and the first and last date for each city."""
    layers = Layers(spark, data, window)
    return coverage.coverage_by_city(
        coverage.station_spans(layers.day_keys).join(layers.targets, "station_id")
    )


def coverage_by_country(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare catalogued and reporting stations per country, including those missing from the catalogue."""
    layers = Layers(spark, data, window)
    return coverage.coverage_by_country(
        layers.staged, layers.stations, layers.countries
    )


def missing_days(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List the station-days missing from the daily table, with the cause of each."""
    layers = Layers(spark, data, window)
    return coverage.find_missing_days(
        layers.staged, layers.targets, layers.elements, window
    )


def reporting_gaps(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Group consecutive missing station-days into gaps with a start date, end date and length."""
    layers = Layers(spark, data, window)
    return coverage.find_reporting_gaps(layers.day_keys, layers.targets, window)


def element_completeness(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute monthly completeness for each station and expected element."""
    layers = Layers(spark, data, window)
    return coverage.element_completeness(layers.staged, layers.expected, window)


def stopped_stations(spark: SparkSession, data: Data) -> DataFrame:
    """Report inactive target stations, others that stopped at the same time, and their inventory coverage."""
    layers = Layers(spark, data)
    return coverage.find_inactive_stations(
        layers.history, layers.target_list, layers.inventory
    )


def rank_coverage_windows(spark: SparkSession, data: Data) -> DataFrame:
    """Rank candidate two-year publishing windows by the number of targets with near-complete coverage."""
    layers = Layers(spark, data)
    return coverage.rank_windows(
        convert_units(layers.history, layers.elements), layers.target_list
    )


def inventory_mismatches(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find elements that are listed in the inventory but not reported, and vice versa."""
    layers = Layers(spark, data, window)
    return coverage.find_inventory_mismatches(
        layers.staged, layers.expected, layers.target_list, layers.elements
    )


def element_removal_impact(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the readings, days and stations that would be lost by removing each element from the config."""
    layers = Layers(spark, data, window)
    return coverage.removal_impact(layers.usable, layers.target_list, layers.elements)


def replacement_stations(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find the three nearest replacement candidates within 50 km of each target station."""
    layers = Layers(spark, data, window)
    station_points = neighbours.get_station_points(layers.catalogue)
    return neighbours.find_replacement_stations(
        station_points, layers.inventory, layers.expected, layers.elements, window
    )


def colocated_station_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group stations transitively connected within 2 km, which represent one relocated or renumbered site."""
    return neighbours.group_colocated_stations(
        neighbours.get_station_points(Layers(spark, data).catalogue)
    )
