"""Aggregate the daily table by month, year and city. Missing days are counted, never imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_start, adjacent_day_value
from skyledger.operators.daily import add_missing_metrics
from skyledger.operators.elements import Element

# Thresholds for the standard climate indices, in degrees Celsius and millimetres.
SUMMER_DAY_THRESHOLD = 25
TROPICAL_NIGHT_THRESHOLD = 20
DEGREE_DAY_BASE = 18
WET_DAY_THRESHOLD = 1


def aggregate_monthly_weather(daily_df: DataFrame) -> DataFrame:
    """Compute means, totals and day counts per station and month."""
    count_cols = {
        "days": "*",
        "tmax_days": "tmax",
        "tmin_days": "tmin",
        "prcp_days": "prcp",
    }
    conditions = {
        "wet_days": F.col("prcp") > 0,
        "trace_days": F.col("prcp_is_trace"),
        "frost_days": F.col("tmin") < 0,
    }
    return (
        add_missing_metrics(daily_df, "tmax", "tmin", "prcp", "snow")
        .groupBy("station_id", month_start("obs_date").alias("observation_month"))
        .agg(
            *(
                F.count(column).cast("int").alias(name)
                for name, column in count_cols.items()
            ),
            F.avg("tmax").alias("mean_tmax"),
            F.avg("tmin").alias("mean_tmin"),
            F.sum("prcp").alias("total_prcp"),
            F.sum("snow").alias("total_snow"),
            *(
                F.count_if(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def compute_yearly_indices(daily_df: DataFrame) -> DataFrame:
    """Compute cold and warm day counts, degree days and the longest spells per station and year.

    A spell is a run of consecutive wet or dry days within the year; a day without a value ends it.
    Completeness is the fraction of the year's days that have both temperatures, or a precipitation value.
    """
    year_window = Window.partitionBy("station_id", "obs_year").orderBy("obs_date")
    is_wet = F.col("prcp") >= WET_DAY_THRESHOLD
    spells = (
        daily_df.withColumn("obs_year", F.year("obs_date"))
        .withColumn(
            "began",
            F.when(
                ~is_wet.eqNullSafe(adjacent_day_value(is_wet, -1, year_window)),
                F.col("obs_date"),
            ),
        )
        .withColumn(
            "spell", F.datediff("obs_date", F.max("began").over(year_window)) + 1
        )
    )
    degrees_above_base = (F.col("tmax") + F.col("tmin")) / 2 - DEGREE_DAY_BASE
    conditions = {
        "temperature_days": degrees_above_base.isNotNull(),
        "prcp_days": is_wet.isNotNull(),
        "frost_days": F.col("tmin") < 0,
        "ice_days": F.col("tmax") < 0,
        "summer_days": F.col("tmax") > SUMMER_DAY_THRESHOLD,
        "tropical_nights": F.col("tmin") > TROPICAL_NIGHT_THRESHOLD,
    }
    days_in_year = F.dayofyear(F.make_date("obs_year", F.lit(12), F.lit(31)))
    observed_days = spells.filter(F.coalesce("tmax", "tmin", "prcp").isNotNull())
    return observed_days.groupBy("station_id", "obs_year").agg(
        *(
            F.count_if(condition).cast("int").alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(_clip_at_zero(-degrees_above_base)).alias("heating_degree_days"),
        F.sum(_clip_at_zero(degrees_above_base)).alias("cooling_degree_days"),
        F.max(F.when(~is_wet, F.col("spell"))).alias("longest_dry_spell"),
        F.max(F.when(is_wet, F.col("spell"))).alias("longest_wet_spell"),
        (F.count(degrees_above_base) / days_in_year).alias("temperature_completeness"),
        (F.count(is_wet) / days_in_year).alias("prcp_completeness"),
    )


def _clip_at_zero(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)


def aggregate_city_weather(
    daily_df: DataFrame, elements: Sequence[Element]
) -> DataFrame:
    """Compute each metric's mean and number of contributing stations per ``city`` and day."""
    agg_exprs = (
        agg_expr
        for element in elements
        for agg_expr in (
            F.avg(element.column).alias(element.column),
            F.count(element.column).alias(f"{element.column}_stations"),
        )
    )
    return (
        daily_df.filter(F.isnotnull("city"))
        .groupBy("city", "obs_date")
        .agg(F.count("*").alias("stations"), *agg_exprs)
    )
