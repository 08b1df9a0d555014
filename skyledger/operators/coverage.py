"""Data coverage and gaps by day, month, station, city and country.

Readings are always pre-aggregated to days or months, so per-station arrays and sorts are bounded
by the number of calendar days, regardless of how many rows a station sent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import day_bit, first_days_mask, month_start
from skyledger.functions.columns import all_not_null, total, typed_array
from skyledger.keys import STATION_DAY_KEY, STATION_ELEMENT_KEY
from skyledger.operators.elements import Element, is_listed
from skyledger.operators.joins import join_lookup, filter_by_stations
from skyledger.operators.ordering import with_global_position
from skyledger.operators.stations import country_code, with_country_name
from skyledger.sources.workspace import materialize
from skyledger.window import DateWindow


def station_spans(days: DataFrame, *detail_columns: str) -> DataFrame:
    """Return the day count and first and last day, grouped by station and any ``detail_columns``."""
    return days.groupBy("station_id", *detail_columns).agg(
        F.count("*").alias("days"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
    )


def coverage_by_city(spans: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`station_spans` by ``city``."""
    by_city = spans.groupBy("city").agg(
        F.sum("days").alias("days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return by_city.orderBy(F.asc_nulls_last("city"))


def coverage_by_country(
    staged: DataFrame, stations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count catalogued, reporting and uncatalogued stations per country."""
    reporting = (
        staged.filter(all_not_null("station_id"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("rows"), F.count_if(~F.col("passed_qa")).alias("flagged")
        )
    )
    catalogued = stations.filter(all_not_null("station_id")).select(
        "station_id", F.lit(True).alias("known")
    )
    counts = {
        "catalogued_stations": F.count("known"),
        "reporting_stations": F.count("rows"),
        "unknown_stations": F.count_if(F.isnull("known")),
        "staged_rows": total("rows"),
        "flagged_rows": total("flagged"),
    }
    by_country = (
        reporting.join(catalogued.distinct(), "station_id", "full")
        .groupBy(country_code())
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return with_country_name(by_country, countries).select(
        "country_code", "country_name", *counts
    )


def find_missing_days(
    staged: DataFrame,
    targets: DataFrame,
    elements: Sequence[Element],
    window: DateWindow,
) -> DataFrame:
    """Return the target stations' unpublished days in the window, each with a reason.

    Each station's published days are removed from the date array before it is exploded, so rows
    are generated only for missing days.
    """
    daily_stats = staged.groupBy(*STATION_DAY_KEY).agg(
        F.count("*").alias("rows"),
        (F.count_if(is_listed(elements)) > 0).alias("listed"),
        (F.count_if(is_listed(elements) & F.col("passed_qa")) > 0).alias("published"),
    )
    unpublished_entry = F.when(
        ~F.col("published"), F.struct("obs_date", F.struct("rows", "listed"))
    )
    station_dates = daily_stats.groupBy("station_id").agg(
        F.collect_list(F.when(F.col("published"), F.col("obs_date"))).alias(
            "published"
        ),
        F.map_from_entries(F.collect_list(unpublished_entry)).alias("withheld"),
    )
    missing_dates = F.array_except(window.days(), F.coalesce("published", F.array()))
    missing = targets.join(station_dates, "station_id", "left").withColumn(
        "obs_date", F.explode(missing_dates)
    )
    day_info = F.try_element_at("withheld", F.col("obs_date"))
    reason = F.when(day_info.isNull(), "source_gap").when(
        day_info["listed"], "failed_qa"
    )
    return missing.select(
        *STATION_DAY_KEY,
        F.coalesce(day_info["rows"], F.lit(0)).alias("staged_rows"),
        reason.otherwise("unlisted_elements").alias("reason"),
    )


def find_reporting_gaps(
    day_keys: DataFrame, targets: DataFrame, window: DateWindow
) -> DataFrame:
    """Return each target's ranges of consecutive unpublished days, including those at the window boundaries."""
    one_day = timedelta(days=1)
    end_sentinels = targets.select(
        "station_id", F.lit(window.end + one_day).alias("obs_date")
    )
    previous_date = F.lag("obs_date").over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    gaps = day_keys.unionByName(end_sentinels).select(
        "station_id",
        F.coalesce(F.date_add(previous_date, 1), F.lit(window.start)).alias(
            "gap_start"
        ),
        F.date_sub("obs_date", 1).alias("gap_end"),
    )
    is_leading = F.col("gap_start") == window.start
    is_trailing = F.col("gap_end") == window.end
    kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    return gaps.filter(F.col("gap_start") <= F.col("gap_end")).withColumns(
        {
            "gap_days": F.datediff("gap_end", "gap_start") + 1,
            "kind": kind.otherwise("inner"),
        }
    )


def element_completeness(
    staged: DataFrame, expected: DataFrame, window: DateWindow
) -> DataFrame:
    """Count days with a valid value, only flagged readings, or neither, per station, element and month."""
    join_key = [*STATION_ELEMENT_KEY, "observation_month"]
    passed_qa = F.col("passed_qa")
    bit = day_bit("obs_date")
    day_masks = staged.groupBy(
        *STATION_ELEMENT_KEY, month_start("obs_date").alias("observation_month")
    ).agg(
        F.bit_or(F.when(passed_qa & all_not_null("value"), bit).otherwise(0)).alias(
            "valued"
        ),
        F.bit_or(F.when(~passed_qa, bit).otherwise(0)).alias("flagged"),
    )
    expected_months = expected.withColumn(
        "observation_month", F.explode(window.months())
    )
    first_day = F.greatest("observation_month", F.lit(window.start))
    expected_days = (
        F.datediff(
            F.least(F.last_day("observation_month"), F.lit(window.end)), first_day
        )
        + 1
    )
    value_days = F.coalesce(F.bit_count("valued"), F.lit(0))
    reported_days = F.coalesce(
        F.bit_count(F.col("valued").bitwiseOR(F.col("flagged"))), F.lit(0)
    )
    return expected_months.join(day_masks, join_key, "left").select(
        *join_key,
        value_days.alias("value_days"),
        (reported_days - value_days).alias("flagged_days"),
        (expected_days - reported_days).alias("empty_days"),
        (value_days / expected_days).alias("completeness"),
    )


def find_inactive_stations(
    history: DataFrame,
    target_list: DataFrame,
    inventory: DataFrame,
    grace_days: int = 30,
) -> DataFrame:
    """Return targets whose last reading is more than ``grace_days`` older than the latest across all targets."""
    last_days = history.groupBy("station_id").agg(F.max("obs_date").alias("last_day"))
    target_last_days = materialize(
        filter_by_stations(last_days, target_list).filter(all_not_null("last_day"))
    )
    latest_day = target_last_days.agg(F.max("last_day")).scalar()
    stale_dates = (
        target_last_days.groupBy("last_day")
        .agg(F.count("*").alias("stopped_together"))
        .withColumn("days_behind", F.datediff(latest_day, "last_day"))
        .filter(F.col("days_behind") > grace_days)
    )
    last_years = inventory.groupBy("station_id").agg(
        F.max("last_year").alias("inventory_last_year")
    )
    inactive = join_lookup(target_last_days, stale_dates, ["last_day"], "inner").join(
        last_years, "station_id", "left"
    )
    return inactive.select(
        "station_id",
        "last_day",
        "days_behind",
        "stopped_together",
        "inventory_last_year",
        F.year("last_day").eqNullSafe(F.col("inventory_last_year")).alias("confirmed"),
    )


def rank_windows(
    readings: DataFrame,
    target_list: DataFrame,
    span_days: int = 731,
    min_coverage: float = 0.99,
) -> DataFrame:
    """Rank date windows starting on the first of a month by how many targets reach ``min_coverage``.

    Each station-month of usable ``readings`` is encoded as one bitmask of days, which is
    replicated only to the windows it overlaps.
    """
    by_month = readings.filter(all_not_null("obs_date")).groupBy(
        "station_id", month_start("obs_date").alias("month")
    )
    day_masks = by_month.agg(
        F.bit_or(day_bit("obs_date")).alias("days"),
        F.min("obs_date").alias("first"),
        F.max("obs_date").alias("last"),
    )
    day_masks = materialize(filter_by_stations(day_masks, target_list))

    def explode_month_starts(start: Column | str, end: Column | str) -> Column:
        return F.explode(
            F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))
        )

    end_date = F.date_add("start_date", span_days - 1)
    in_window_mask = F.col("days").bitwiseAND(
        first_days_mask(F.datediff(end_date, "month") + 1)
    )
    coverage = (
        day_masks.withColumn(
            "start_date",
            explode_month_starts(F.date_sub("month", span_days - 1), "month"),
        )
        .filter(end_date >= F.col("month"))
        .groupBy("station_id", "start_date")
        .agg(F.sum(F.bit_count(in_window_mask)).alias("days"))
        .groupBy("start_date")
        .agg(
            F.sum("days").alias("station_days"),
            F.count_if(F.col("days") >= ceil(min_coverage * span_days)).alias(
                "covered_stations"
            ),
            F.count_if(F.col("days") == span_days).alias("complete_stations"),
        )
    )
    candidates = (
        day_masks.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start_date", explode_month_starts("first", "last"))
        .filter((F.col("start_date") >= F.col("first")) & (end_date <= F.col("last")))
        .select("start_date", end_date.alias("end_date"))
    )
    sort_order = [
        F.desc(name) for name in ("covered_stations", "station_days", "start_date")
    ]
    ranked = with_global_position(
        candidates.join(coverage, "start_date", "left").fillna(0), sort_order
    )
    return ranked.withColumn("window_rank", (F.col("position") + 1).cast("int")).drop(
        "position"
    )


def find_inventory_mismatches(
    staged: DataFrame,
    expected: DataFrame,
    target_list: DataFrame,
    elements: Sequence[Element],
) -> DataFrame:
    """Return target station-element pairs that are expected but not observed, or observed but not expected."""
    observed = (
        staged.filter(is_listed(elements))
        .groupBy(*STATION_ELEMENT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
        )
    )
    pairs = filter_by_stations(observed, target_list).join(
        expected.withColumn("listed", F.lit(True)), STATION_ELEMENT_KEY, "full"
    )
    return pairs.filter(~all_not_null("rows", "listed")).select(
        *STATION_ELEMENT_KEY,
        F.when(F.col("listed"), "listed_not_seen")
        .otherwise("seen_not_listed")
        .alias("mismatch"),
        F.coalesce("rows", F.lit(0)).alias("staged_rows"),
        "first_day",
        "last_day",
    )


def removal_impact(
    readings: DataFrame, target_list: DataFrame, elements: Sequence[Element]
) -> DataFrame:
    """Count the target rows, days and stations lost if each element were removed from the usable ``readings``.

    A day or station depends on a single element if its minimum and maximum element indices are equal.
    """
    indices = range(len(elements))
    names = typed_array((F.lit(element.name) for element in elements), "string")
    indexed = readings.withColumn("slot", F.array_position(names, F.col("element")) - 1)

    def has_only_element(index: int) -> Column:
        return (F.col("first") == index) & (F.col("last") == index)

    daily_stats = indexed.groupBy(*STATION_DAY_KEY).agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        *(
            F.count_if(F.col("slot") == index).alias(f"rows_{index}")
            for index in indices
        ),
    )
    station_stats = daily_stats.groupBy("station_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(F.sum(f"rows_{index}").alias(f"rows_{index}") for index in indices),
        *(
            F.count_if(F.col(f"rows_{index}") > 0).alias(f"touched_{index}")
            for index in indices
        ),
        *(
            F.count_if(has_only_element(index)).alias(f"lost_{index}")
            for index in indices
        ),
    )
    impacts = (
        F.struct(
            F.lit(element.name),
            *(total(f"{measure}_{index}") for measure in ("rows", "touched", "lost")),
            F.count_if(has_only_element(index)),
        )
        for index, element in enumerate(elements)
    )
    impact_schema = (
        "struct<element: string, rows_lost: bigint, days_touched: bigint, days_lost: bigint,"
        " stations_lost: bigint>"
    )
    summary = filter_by_stations(station_stats, target_list).agg(
        typed_array(impacts, impact_schema).alias("impacts")
    )
    return summary.select(F.inline("impacts"))
