"""Plausibility checks against physical constraints, a station's own history and peer stations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import array_sum, all_not_null, lookup, bind_once
from skyledger.keys import READING_KEY, STATION_DAY_KEY, STATION_ELEMENT_KEY
from skyledger.operators.elements import Element
from skyledger.operators.ordering import with_global_position
from skyledger.operators.sizing import estimate_task_count

# Fresh snow is about ten times its liquid equivalent. Ratios outside this range are closer to a tenfold error.
SNOW_RATIO_RANGE = (3.162, 31.62)


def get_passed_daily_values(staged: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return the maximum raw value that passed QA per station, day and requested element."""
    passed = staged.filter(
        F.col("passed_qa")
        & all_not_null("station_id")
        & F.col("element").isin(*elements)
    )
    return (
        passed.groupBy(*READING_KEY)
        .agg(F.max("value").alias("value"))
        .filter(all_not_null("value"))
    )


def profile_units(staged: DataFrame, elements: Sequence[Element]) -> DataFrame:
    """Profile the values that passed QA per station and element: range, mean and frequency of the minimum."""
    passed = staged.filter(F.col("passed_qa") & all_not_null(*STATION_ELEMENT_KEY))
    histogram = (
        passed.groupBy(*STATION_ELEMENT_KEY, "value")
        .count()
        .filter(all_not_null("value"))
    )
    profile = histogram.groupBy(*STATION_ELEMENT_KEY).agg(
        F.sum("count").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(F.col("value").cast("double") * F.col("count")) / F.sum("count")).alias(
            "mean_value"
        ),
        F.min_by("count", "value").alias("floor_rows"),
    )
    divisor = lookup(
        F.col("element"),
        {element.name: element.scale_divisor for element in elements},
        "int",
    )
    return profile.withColumns(
        {
            "floor_share": F.col("floor_rows") / F.col("value_count"),
            "mean_converted": F.col("mean_value") / divisor,
        }
    )


def find_unit_scale_outliers(
    staged: DataFrame,
    elements: Sequence[str] = ("WSFG", "AWND", "PRCP", "SNOW"),
    min_days: int = 20,
    factor: float = 3.0,
) -> DataFrame:
    """Compare each station's median positive value with the median across all stations.

    A station's median is computed over the days in the window. The median across stations is taken
    from the midpoint of a distributed sort, so that no task holds all stations for an element.
    """
    station_median = F.col("station_median")
    peer_median = F.col("peer_median")
    station_stats = (
        get_passed_daily_values(staged, elements)
        .filter(F.col("value") > 0)
        .groupBy(*STATION_ELEMENT_KEY)
        .agg(F.count("*").alias("days"), F.median("value").alias("station_median"))
        .filter(F.col("days") >= min_days)
    )
    ranked = with_global_position(
        station_stats, ["element", "station_median", "station_id"]
    )
    # Both broadcast tables have one row per element.
    midpoints = ranked.groupBy("element").agg(
        ((F.min("position") + F.max("position")) / 2).alias("middle")
    )
    peer_stats = (
        ranked.join(F.broadcast(midpoints), "element")
        .filter(F.abs(F.col("position") - F.col("middle")) < 1)
        .groupBy("element")
        .agg(F.avg(station_median).alias("peer_median"))
    )
    verdict = (
        F.when(station_median >= factor * peer_median, "high")
        .when(peer_median >= factor * station_median, "low")
        .otherwise("ok")
    )
    return ranked.join(F.broadcast(peer_stats), "element").select(
        *STATION_ELEMENT_KEY,
        "days",
        station_median,
        peer_median,
        verdict.alias("verdict"),
    )


def check_snow_ratios(daily_df: DataFrame) -> DataFrame:
    """Classify the snowfall-to-precipitation ratio on days when both are positive."""
    min_ratio, max_ratio = SNOW_RATIO_RANGE
    ratio = F.try_divide("snow", "prcp")
    verdict = (
        F.when(ratio < min_ratio, "low")
        .when(ratio > max_ratio, "high")
        .otherwise("plausible")
    )
    snow_days = daily_df.filter((F.col("prcp") > 0) & (F.col("snow") > 0))
    return snow_days.select(
        *STATION_DAY_KEY, "prcp", "snow", ratio.alias("ratio"), verdict.alias("verdict")
    )


def find_flatline_runs(
    converted: DataFrame,
    elements: Sequence[str] = ("TMAX", "TMIN"),
    min_days: int = 7,
    tasks: int | None = None,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with an identical value.

    Uses gaps and islands: among days with the same value, date minus rank identifies a run. Readings are first split
    into ``tasks`` partitions by their full key, so they are deduplicated before being repartitioned by series.
    """
    tasks = tasks or estimate_task_count(converted)
    series_value_key = [*STATION_ELEMENT_KEY, "stuck_value"]
    daily_values = (
        converted.filter(F.col("element").isin(*elements))
        .repartition(tasks, *READING_KEY)
        .groupBy(*READING_KEY)
        .agg(F.max("value_converted").alias("stuck_value"))
        .filter(all_not_null("stuck_value"))
        .repartition(tasks, *STATION_ELEMENT_KEY)
    )
    rank = F.row_number().over(
        Window.partitionBy(*series_value_key).orderBy("obs_date")
    )
    runs = (
        daily_values.withColumn("run", F.date_sub("obs_date", rank))
        .groupBy(*series_value_key, "run")
        .agg(
            F.min("obs_date").alias("run_start"),
            F.max("obs_date").alias("run_end"),
            F.count("*").cast("int").alias("run_days"),
        )
    )
    long_runs = runs.filter(F.col("run_days") >= min_days)
    return long_runs.select(
        *STATION_ELEMENT_KEY, "run_start", "run_end", "run_days", "stuck_value"
    )


def compute_clipped_ranges(
    staged: DataFrame,
    elements: Sequence[str] = ("TMAX", "TMIN"),
    num_stddevs: float = 3.5,
) -> DataFrame:
    """Compute the range per station, element and calendar month after sigma clipping to convergence.

    A group has at most 31 values per year in the window, so it is clipped as a single array,
    which avoids running a Spark job per iteration.
    """
    group_key = [*STATION_ELEMENT_KEY, "month_of_year"]
    groups = (
        get_passed_daily_values(staged, elements)
        .withColumn("month_of_year", F.month("obs_date"))
        .groupBy(*group_key)
        .agg(
            F.sort_array(F.collect_list(F.col("value").cast("double"))).alias("values")
        )
    )

    def build_state(inliers: Column, rounds: Column) -> Column:
        return F.struct(inliers.alias("kept"), rounds.alias("removals"))

    def apply_clip_step(state: Column, step: Column) -> Column:
        def build_next_state(inliers: Column) -> Column:
            return build_state(
                inliers, step + (F.size(inliers) < F.size(state["kept"])).cast("int")
            )

        next_state = bind_once(
            _sigma_clip(state["kept"], num_stddevs), build_next_state
        )
        return F.when(state["removals"] == step, next_state).otherwise(state)

    # Every step except the last removes a value, so the number of values bounds the number of steps.
    steps = F.sequence(F.lit(0), F.size("values") - 1)
    result = F.aggregate(steps, build_state(F.col("values"), F.lit(0)), apply_clip_step)
    inliers = F.col("result.kept")
    return groups.withColumn("result", result).select(
        *group_key,
        F.col("result.removals").alias("rounds"),
        F.size(inliers).alias("kept_days"),
        (F.size("values") - F.size(inliers)).alias("removed_days"),
        F.array_min(inliers).cast("int").alias("low_value"),
        F.array_max(inliers).cast("int").alias("high_value"),
        (array_sum(inliers) / F.size(inliers)).alias("mean_value"),
    )


def _sigma_clip(values: Column, num_stddevs: float) -> Column:
    """Apply one clipping pass. Deviations are scaled to whole numbers so a value exactly on the threshold is kept."""
    count = F.size(values)

    def clip_with_total(total: Column) -> Column:
        def squared_deviation(value: Column) -> Column:
            return (count * value - total) * (count * value - total)

        threshold = num_stddevs**2 * array_sum(F.transform(values, squared_deviation))
        return bind_once(
            threshold,
            lambda limit: F.filter(
                values, lambda v: count * squared_deviation(v) <= limit
            ),
        )

    return bind_once(array_sum(values), clip_with_total)
