"""Staging jobs that cast the raw inputs and convert their units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import audits, stations
from skyledger.operators.staging import has_invalid_date
from skyledger.plans.layers import Layers
from skyledger.session import run_concurrently
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import Warehouse
from skyledger.window import DEFAULT_WINDOW, DateWindow


def stage_observations(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Cast the readings in the window, replace the missing-value sentinel with null and add the QA result."""
    return Layers(spark, data, window).staged


def stage_stations(spark: SparkSession, data: Data) -> DataFrame:
    """Cast the station catalogue's columns and replace the unknown-elevation sentinel with null."""
    return Layers(spark, data).stations


def stage_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """Parse and cast the inventory of reporting years per station and element."""
    return Layers(spark, data).inventory


def stage_countries(spark: SparkSession, data: Data) -> DataFrame:
    """Parse the country file into codes and names."""
    return Layers(spark, data).countries


def station_directory(spark: SparkSession, data: Data) -> DataFrame:
    """Return each catalogued station's name, location and country, with one row per station to avoid join fan-out."""
    layers = Layers(spark, data)
    return stations.build_station_directory(layers.catalogue, layers.countries)


def station_elements(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List the expected elements per target station, which determine the daily table's columns."""
    return Layers(spark, data, window).expected


def convert_units(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return target stations' readings of listed elements that passed QA, scaled by each element's divisor."""
    return Layers(spark, data, window).converted


def store_typed_observations(
    spark: SparkSession, data: Data, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the full typed history by year, so later windowed reads skip parsing and prune other years.

    Rows with an unparseable date are stored unchanged in ``undated_observations``. Returns control
    totals for ``typed_observations``.
    """
    layers = Layers(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    invalid_date_rows = layers.source("observations").filter(has_invalid_date())
    typed_table, _ = run_concurrently(
        spark,
        lambda: warehouse.table("typed_observations").replace(
            layers.history.filter(F.isnotnull("obs_date"))
        ),
        lambda: warehouse.table("undated_observations").replace(invalid_date_rows),
    )
    return audits.yearly_summary(typed_table.read())


def quarantine_observations(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Store passed and flagged readings separately, and report which flagged ones have a replacement that passed QA."""
    layers = Layers(spark, data, window)
    warehouse = Warehouse(spark, warehouse_dir)
    staged = layers.staged
    passed_table, quarantine_table = run_concurrently(
        spark,
        lambda: warehouse.table("passed_observations").replace(
            staged.filter("passed_qa")
        ),
        lambda: warehouse.table("quarantined_observations").replace(
            staged.filter(~F.col("passed_qa"))
        ),
    )
    return audits.with_passed_value(
        quarantine_table.read().drop("passed_qa"),
        passed_table.read(),
        layers.reading_tasks,
    )
