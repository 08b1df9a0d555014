"""Cast raw string tables to typed staging tables. Staging keeps duplicates and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import with_column_no_pushdown
from skyledger.functions.parsing import (
    blank_to_null,
    date_range_prefilter,
    parse_date,
    parse_double,
    parse_int,
)
from skyledger.window import DateWindow

# The source's sentinel values for a missing reading, an unknown elevation and a trace amount.
MISSING_VALUE = -9999
UNKNOWN_ELEVATION = -999.9
TRACE_FLAG = "T"


def cast_observations(raw_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Cast raw readings to typed columns; ``obs_date`` is null if it cannot be parsed.

    Preserves ``passthrough_cols`` and, if present, ``landed_at``.
    """
    qflag = blank_to_null(F.col("q_flag"))
    with_date = with_column_no_pushdown(
        raw_df, "obs_date", parse_date(F.col("observation_date"))
    )
    return with_date.select(
        "station_id",
        "obs_date",
        "element",
        F.nullif(parse_int(F.col("value")), F.lit(MISSING_VALUE)).alias("value"),
        blank_to_null(F.col("m_flag")).alias("mflag"),
        qflag.alias("qflag"),
        blank_to_null(F.col("s_flag")).alias("sflag"),
        qflag.isNull().alias("passed_qa"),
        *({"landed_at"} & set(raw_df.columns)),
        *passthrough_cols,
    )


def stage_observations(
    raw_df: DataFrame, window: DateWindow, *passthrough_cols: Column | str
) -> DataFrame:
    """Return typed readings within the date window."""
    candidates = raw_df.filter(
        date_range_prefilter(F.col("observation_date"), window.start, window.end)
    )
    return cast_observations(candidates, *passthrough_cols).filter(window.contains())


def has_invalid_date() -> Column:
    """Return a predicate matching raw readings whose date cannot be parsed."""
    return parse_date(F.col("observation_date")).isNull()


def stage_stations(raw_df: DataFrame) -> DataFrame:
    """Return the station catalogue with numeric coordinates. Out-of-range coordinates are preserved."""
    return raw_df.select(
        "station_id",
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
        F.nullif(parse_double(F.col("elevation")), F.lit(UNKNOWN_ELEVATION)).alias(
            "elevation_m"
        ),
        "state",
        "station_name",
        "wmo_id",
    )


def stage_inventory(raw_df: DataFrame) -> DataFrame:
    """Parse the reporting year range for each station and element. Reversed ranges are not corrected."""
    year_cols = (
        parse_int(F.col(name)).alias(name) for name in ("first_year", "last_year")
    )
    return raw_df.select("station_id", "element", *year_cols)


def stage_countries(raw_df: DataFrame) -> DataFrame:
    """Select country codes and names."""
    return raw_df.select("country_code", "country_name")
