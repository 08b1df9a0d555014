"""Plausibility checks for bad values that the source's own QA missed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import (
    climates,
    consistency,
    distributions,
    faults,
    neighbours,
    plausibility,
    seasons,
)
from skyledger.operators.joins import filter_by_stations
from skyledger.plans.layers import Layers
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import Warehouse
from skyledger.sources.workspace import materialize
from skyledger.window import DEFAULT_WINDOW, DateWindow

# Range of daily maximum temperatures, in degrees Celsius, accepted for model fitting.
TMAX_RANGE = (-60, 50)


def unit_profile(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Profile values per station and element to detect incorrect units and reporting floors."""
    layers = Layers(spark, data, window)
    return plausibility.profile_units(layers.staged, layers.elements)


def unit_scale_outliers(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare typical wind, rain and snow values across stations to detect unit mismatches."""
    return plausibility.find_unit_scale_outliers(Layers(spark, data, window).staged)


def snow_ratio_check(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Validate unit conversion against the snow-to-liquid ratio, which is about 10:1 for fresh snow."""
    return plausibility.check_snow_ratios(
        Layers(spark, data, window).day_values_of("prcp", "snow")
    )


def flatline_runs(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find temperatures that stay constant for a week or more, indicating a stuck sensor."""
    layers = Layers(spark, data, window)
    return filter_by_stations(
        plausibility.find_flatline_runs(layers.usable, tasks=layers.reading_tasks),
        layers.target_list,
    )


def temperature_spikes(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find temperatures at least 25 degrees above both adjacent days, or that far below both."""
    metrics = ("tmax", "tmin")
    return consistency.find_temperature_spikes(
        Layers(spark, data, window).day_values_of(*metrics), metrics
    )


def contradictory_days(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find days whose metrics contradict each other, such as snow without any precipitation."""
    daily_df = Layers(spark, data, window).day_values_of(
        "tmax", "tmin", "tavg", "prcp", "snow", "snwd"
    )
    return consistency.find_contradictions(daily_df)


def neighbour_temperature_check(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find maximum temperatures more than 8 degrees from the median of stations within 25 km."""
    layers = Layers(spark, data, window)
    return neighbours.find_neighbour_outliers(
        layers.day_values_of("tmax"), neighbours.get_station_points(layers.catalogue)
    )


def clipped_value_ranges(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute plausible temperature ranges per station and month instead of one fixed global range."""
    return plausibility.compute_clipped_ranges(Layers(spark, data, window).staged)


def approx_value_quantiles(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the median and tail quantiles per element and month, to set and review accepted ranges."""
    return distributions.value_quantiles(Layers(spark, data, window).converted)


def approx_coverage_counts(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Estimate distinct stations and station-days per element and period from stored sketches."""
    sketches = distributions.coverage_sketches(Layers(spark, data, window).staged)
    sketch_table = (
        Warehouse(spark, warehouse_dir).table("coverage_sketches").replace(sketches)
    )
    return distributions.coverage_estimates(sketch_table.read())


def frequent_values(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find each element's most frequent values to detect reporting floors and undocumented missing-value sentinels."""
    return distributions.frequent_values(Layers(spark, data, window).staged)


def fit_seasonal_temperature(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Fit a yearly temperature curve per station and count the outlier days."""
    return seasons.fit_yearly_curves(
        _get_valid_tmax(Layers(spark, data, window)), window.start
    )


def cluster_station_climates(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Cluster target stations into peer groups by their yearly temperature profile."""
    profiles = climates.monthly_profiles(_get_valid_tmax(Layers(spark, data, window)))
    return climates.cluster_profiles(profiles)


def predict_qa_failures(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    score_from: date = date(2023, 10, 1),
) -> DataFrame:
    """Train on QA flags before ``score_from``, store ``fault_model``, and score readings from that date on."""
    layers = Layers(spark, data, window)
    examples = materialize(
        faults.build_fault_examples(layers.staged, layers.reading_tasks)
    )
    in_scoring_period = F.col("obs_date") >= score_from
    model_table = Warehouse(spark, warehouse_dir).table("fault_model")
    model_table.replace(faults.train_fault_model(examples.filter(~in_scoring_period)))
    return faults.score_faults(examples.filter(in_scoring_period), model_table.read())


def _get_valid_tmax(layers: Layers) -> DataFrame:
    return layers.day_values_of("tmax").filter(F.col("tmax").between(*TMAX_RANGE))
