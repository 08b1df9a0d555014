"""Transformations from staged readings to the two published tables: daily values and the quality summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_start
from skyledger.functions.columns import lookup
from skyledger.keys import READING_KEY, STATION_DAY_KEY
from skyledger.operators.elements import Element, is_listed
from skyledger.operators.joins import Lookup
from skyledger.operators.staging import TRACE_FLAG
from skyledger.operators.stations import STATION_DETAILS

DAY_HEADER_COLUMNS = ["city", *STATION_DETAILS, *STATION_DAY_KEY]
QUALITY_KEY = ["station_id", "element", "observation_month", "qflag"]


def convert_units(
    staged: DataFrame, elements: Sequence[Element], *passthrough_columns: str
) -> DataFrame:
    """Filter to readings of listed elements that passed QA and divide each by its element's scale divisor."""
    element_col = F.col("element")
    divisor = lookup(
        element_col,
        {element.name: element.scale_divisor for element in elements},
        "int",
    )
    return staged.filter(F.col("passed_qa") & is_listed(elements)).select(
        *READING_KEY,
        (F.col("value") / divisor).alias("value_converted"),
        (F.col("mflag") == TRACE_FLAG).alias("is_trace"),
        lookup(
            element_col, {element.name: element.unit for element in elements}, "string"
        ).alias("unit"),
        *passthrough_columns,
    )


def published_elements(
    expected: DataFrame, elements: Sequence[Element]
) -> list[Element]:
    """Return the listed elements that any station is expected to report. These become daily table columns."""
    names = (
        expected.filter(is_listed(elements)).agg(F.collect_set("element")).first()[0]
    )
    return [element for element in elements if element.name in names]


def pivot_days(converted: DataFrame, elements: Sequence[Element]) -> DataFrame:
    """Pivot to one row per station-day, with the maximum value and trace flag for each of ``elements``.

    Conditional aggregation needs one shuffle where ``DataFrame.pivot`` needs two, and duplicate
    readings are combined map-side. Readings of other elements populate no column but still
    produce a row for their day.
    """
    agg_exprs = [
        F.expr(f"max({source}) FILTER (WHERE element = '{element.name}') AS `{name}`")
        for element in elements
        for source, name in (
            ("value_converted", element.column),
            ("is_trace", element.trace_column),
        )
    ]
    if not agg_exprs:
        return converted.select(*STATION_DAY_KEY).distinct()
    return converted.groupBy(*STATION_DAY_KEY).agg(*agg_exprs)


def station_headers(targets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each target station with its city and catalogue details."""
    return targets.join(catalogue, "station_id", "left").select(
        "station_id", "city", *STATION_DETAILS
    )


def join_station_headers(days: DataFrame, headers: Lookup) -> DataFrame:
    """Build the daily table by inner-joining pivoted days to :func:`station_headers`, header columns first."""
    return headers.join(days, "station_id", "inner").select(
        *DAY_HEADER_COLUMNS, *metric_columns(days)
    )


def metric_columns(days: DataFrame) -> list[str]:
    """Return all column names except the station-day key and station attributes."""
    return [name for name in days.columns if name not in DAY_HEADER_COLUMNS]


def add_missing_metrics(days: DataFrame, *metrics: str) -> DataFrame:
    """Add null value and trace columns for any of ``metrics`` missing from ``days``."""
    missing = [name for name in metrics if name not in days.columns]
    value_columns = {name: F.lit(None).cast("double") for name in missing}
    trace_columns = {
        f"{name}_is_trace": F.lit(None).cast("boolean") for name in missing
    }
    return days.withColumns(value_columns | trace_columns)


def quality_summary(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count flagged readings by station, element, month and flag. Supports streaming input."""
    flagged = staged.filter(~F.col("passed_qa")).withColumn(
        "observation_month", month_start("obs_date")
    )
    return flagged.groupBy(*QUALITY_KEY).agg(
        F.count("*").alias("flagged_rows"), *extra_aggs
    )
