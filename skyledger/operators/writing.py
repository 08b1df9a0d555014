"""Format daily weather as long-format rows, JSON records for an LLM and templated narratives.

Three cases are distinguished throughout. An element the station never reports is omitted from
records and narratives. An expected element with no value that day is unavailable. Zero is a valid value.

``daily_df`` is the daily table with an ``elements`` column listing the station's expected elements.
The ``elements`` argument lists those that have columns in that table. All operations are row-wise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import typed_array
from skyledger.functions.json_text import (
    json_members,
    json_object,
    unquoted_json_members,
)
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators.daily import DAY_HEADER_COLUMNS
from skyledger.operators.elements import Element

TEMPLATE_MODEL = "template"


def is_expected(element: Element) -> Column:
    """Return whether the row's station is expected to report the element."""
    return F.array_contains("elements", element.column)


def classify_absences(daily_df: DataFrame, elements: Sequence[Element]) -> DataFrame:
    """Unpivot to one row per station, day and element, classified as 'never_reported', 'unavailable' or 'present'."""
    element_structs = (
        F.struct(
            F.lit(element.name),
            F.col(element.column).alias("value_converted"),
            F.col(element.trace_column).alias("is_trace"),
            F.when(~is_expected(element), "never_reported")
            .when(F.isnull(element.column), "unavailable")
            .otherwise("present"),
        )
        for element in elements
    )
    struct_type = "struct<element: string, value_converted: double, is_trace: boolean, absence_class: string>"
    return daily_df.select(
        *STATION_DAY_KEY, F.inline(typed_array(element_structs, struct_type))
    )


def record(elements: Sequence[Element], *extra_cols: str) -> Column:
    """Serialize a daily row as a JSON object: header columns, expected metrics, then ``extra_cols``."""
    metrics = [
        F.when(
            is_expected(element),
            unquoted_json_members(element.column, element.trace_column),
        )
        for element in elements
    ]
    return json_object(
        [json_members(*DAY_HEADER_COLUMNS), *metrics, *map(json_members, extra_cols)]
    )


def build_pruned_records(daily_df: DataFrame, elements: Sequence[Element]) -> DataFrame:
    """Return each day's expected elements, their values in the same order, and its JSON record."""
    expected_values = (
        F.when(is_expected(element), F.array(element.column)).otherwise(F.array())
        for element in elements
    )
    return daily_df.select(
        *STATION_DAY_KEY,
        "elements",
        F.flatten(typed_array(expected_values, "array<double>")).alias("metric_values"),
        record(elements).alias("record"),
    )


def render_narratives(daily_df: DataFrame, elements: Sequence[Element]) -> DataFrame:
    """Render a narrative for each day, with one templated sentence per expected element."""

    def render_sentence(element: Element) -> Column:
        value = F.col(element.column).cast("decimal(12,1)").cast("string")
        value_text = F.coalesce(
            F.concat(value, F.lit(f" {element.unit}")), F.lit("unavailable")
        )
        suffix = F.when(F.col(element.trace_column), " (trace).").otherwise(".")
        return F.when(
            is_expected(element),
            F.concat(F.lit(f"{element.description}: "), value_text, suffix),
        )

    header = F.concat(
        "station_id", F.lit(" on "), F.col("obs_date").cast("string"), F.lit(".")
    )
    return daily_df.select(
        *STATION_DAY_KEY,
        F.concat_ws(" ", header, *map(render_sentence, elements)).alias("narrative"),
    )
