"""Consistency checks between a station's published values on the same or adjacent days.

The rules follow Durre et al., J. Appl. Meteor. Climatol. 49 (2010). ``days`` has one row per
station and day, so window partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import adjacent_day_value
from skyledger.functions.columns import matching_labels
from skyledger.keys import STATION_DAY_KEY

# Thresholds from Durre et al., in degrees Celsius and millimetres.
SPIKE_THRESHOLD = 25
SNOW_TEMPERATURE_THRESHOLD = 7
SNOW_DRIFT_TOLERANCE = 25


def _adjacent_value(metric: str, offset: int) -> Column:
    return adjacent_day_value(
        metric, offset, Window.partitionBy("station_id").orderBy("obs_date")
    )


def find_temperature_spikes(
    days: DataFrame, metrics: Sequence[str], threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Return values at least ``threshold`` above both adjacent days (spikes) or below both (dips)."""
    series = (
        F.struct(
            F.lit(metric).alias("metric"),
            _adjacent_value(metric, -1).alias("day_before"),
            F.col(metric).alias("value"),
            _adjacent_value(metric, 1).alias("day_after"),
        )
        for metric in metrics
    )
    unpivoted = days.withColumn("series", F.array(*series)).select(
        *STATION_DAY_KEY, F.inline("series")
    )
    # Round so that floating-point error does not exclude a difference exactly at the threshold.
    prev_diff, next_diff = (
        F.round(F.col("value") - F.col(name), 6) for name in ("day_before", "day_after")
    )
    is_spike = (prev_diff >= threshold) & (next_diff >= threshold)
    is_dip = (prev_diff <= -threshold) & (next_diff <= -threshold)
    return unpivoted.filter(is_spike | is_dip).withColumn(
        "kind", F.when(is_spike, "spike").otherwise("dip")
    )


def find_contradictions(days: DataFrame) -> DataFrame:
    """Return one row per station-day and violated consistency rule."""
    tmax, tmin, tavg, prcp, snow, depth = map(
        F.col, ("tmax", "tmin", "tavg", "prcp", "snow", "snwd")
    )
    # Snow depth and snowfall are measured at different times, so include the previous day's snowfall.
    unexplained_depth = (
        depth - _adjacent_value("snwd", -1) - snow - _adjacent_value("snow", -1)
    )
    violations = matching_labels(
        {
            "mean_outside_extremes": (tavg > tmax) | (tavg < tmin),
            "snow_without_precipitation": (snow > 0)
            & (prcp == 0)
            & ~F.col("prcp_is_trace").eqNullSafe(True),
            "snow_on_warm_day": (snow > 0) & (tmin >= SNOW_TEMPERATURE_THRESHOLD),
            "depth_grew_without_snow": unexplained_depth > SNOW_DRIFT_TOLERANCE,
        }
    )
    return days.withColumn("found", violations).select(
        *STATION_DAY_KEY, F.explode("found").alias("contradiction")
    )
