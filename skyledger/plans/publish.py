"""Full rebuilds of the published tables, and aggregations of the daily table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import daily, summaries
from skyledger.operators.audits import count_non_nulls
from skyledger.operators.joins import union_all
from skyledger.plans.layers import Layers
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import Warehouse
from skyledger.window import DEFAULT_WINDOW, DateWindow

log = logging.getLogger(__name__)


def build_daily_weather(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Publish ``daily_weather``: one row per target station and day, with quality-checked values in physical units."""
    return publish_daily(Layers(spark, data, window), Warehouse(spark, warehouse_dir))


def publish_daily(layers: Layers, warehouse: Warehouse) -> DataFrame:
    """Create or replace ``daily_weather`` and register its upstream layers as temp views.

    The schema is derived from the reference lists in the same call, so list changes apply immediately.
    The table metadata records the inputs and window, which :func:`register_views` uses to restore the layers.
    """
    table = warehouse.table("daily_weather")
    table.replace(
        layers.daily_of(layers.staged), layers=layers.recipe(warehouse), loads=[]
    )
    _register_temp_views(layers.views())
    return table.read()


def register_views(warehouse: Warehouse) -> list[str]:
    """Register all stored tables and the last build's layers as temp views, and return the layer names.

    Staged and intermediate layers reflect the current input data, filtered to the build's date window.
    """
    table_views, layer_views = warehouse.tables(), {}
    if build_config := warehouse.table("daily_weather").notes().get("layers"):
        try:
            layer_views = Layers.from_recipe(warehouse, build_config).views()
        except (AnalysisException, FileNotFoundError) as error:
            log.warning(
                "only stored tables can be queried, since the inputs of the build are gone: %s",
                error,
            )
    layer_views |= {
        f"build_{name}": table_views[name]
        for name in ("daily_weather", "quality_summary")
        if name in table_views
    }
    _register_temp_views(table_views | layer_views)
    return list(layer_views)


def profile_layers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return row counts and per-column non-null counts for every staged, intermediate and published layer."""
    layer_names = register_views(Warehouse(spark, warehouse_dir))
    if not layer_names:
        raise FileNotFoundError(f"nothing has been built in {warehouse_dir}")
    return union_all(
        count_non_nulls(spark.table(name), name) for name in layer_names
    ).withColumnRenamed("table_name", "layer")


def _register_temp_views(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def build_quality_summary(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Publish ``quality_summary``, which summarises all readings flagged by the source."""
    summary = publish_quality(
        Layers(spark, data, window), Warehouse(spark, warehouse_dir)
    )
    return summary.orderBy(F.desc("flagged_rows"))


def publish_quality(layers: Layers, warehouse: Warehouse) -> DataFrame:
    """Create or replace ``quality_summary``."""
    return (
        warehouse.table("quality_summary")
        .replace(daily.quality_summary(layers.staged))
        .read()
    )


def monthly_weather(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate the daily table by station and month, with the number of days contributing to each metric."""
    return summaries.aggregate_monthly_weather(Layers(spark, data, window).day_values)


def yearly_indices(spark: SparkSession, data: Data) -> DataFrame:
    """Compute frost days, summer days, degree days and longest spells per target station and calendar year.

    Uses all parseable dates rather than a date window, and reports each year's completeness with its indices.
    """
    return summaries.compute_yearly_indices(
        Layers(spark, data).history_of("tmax", "tmin", "prcp")
    )


def city_weather(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Average daily values by city, with the number of stations contributing to each metric."""
    layers = Layers(spark, data, window)
    return summaries.aggregate_city_weather(
        layers.day_values.join(layers.targets, "station_id"), layers.columns
    )
