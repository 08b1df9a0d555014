"""Deduplicate, enrich and validate the station catalogue and target list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import all_not_null, matching_labels
from skyledger.functions.prose import ascii_lower
from skyledger.keys import STATION_ELEMENT_KEY
from skyledger.operators.elements import Element, is_listed
from skyledger.operators.joins import join_lookup, filter_by_stations
from skyledger.operators.ordering import first_per_group
from skyledger.window import DateWindow

STATION_DETAILS = ["station_name", "latitude", "longitude", "elevation_m"]


def deduplicate_targets(target_list: DataFrame) -> DataFrame:
    """Return one row per target station, keeping the first city in code point order."""
    return (
        target_list.filter(all_not_null("station_id"))
        .groupBy("station_id")
        .agg(F.min("city").alias("city"))
    )


def deduplicate_stations(stations: DataFrame) -> DataFrame:
    """Keep one catalogue row per station and add a ``located`` flag for valid coordinates."""
    details = stations.filter(all_not_null("station_id")).select(
        "station_id", *STATION_DETAILS
    )
    deduplicated = first_per_group(
        details, ["station_id"], [F.asc_nulls_last(name) for name in STATION_DETAILS]
    )
    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    return deduplicated.withColumn(
        "located", F.coalesce(has_valid_coordinates, F.lit(False))
    )


def country_code() -> Column:
    """Extract the country code from the first two characters of ``station_id``."""
    return F.substring("station_id", 1, 2).alias("country_code")


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` by ``country_code``, using the first in code point order if there are several."""
    country_names = countries.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )
    return join_lookup(df, country_names, ["country_code"])


def build_station_directory(catalogue: DataFrame, countries: DataFrame) -> DataFrame:
    """Enrich the deduplicated station catalogue with country codes and names."""
    enriched = with_country_name(catalogue.select("*", country_code()), countries)
    return enriched.select(
        "station_id", *STATION_DETAILS, "country_code", "country_name", "located"
    )


def station_elements(
    inventory: DataFrame,
    target_list: DataFrame,
    elements: Sequence[Element],
    window: DateWindow,
) -> DataFrame:
    """For each target station, return the ``elements`` whose inventory years overlap the date window."""
    overlaps_window = (F.col("last_year") >= window.start.year) & (
        F.col("first_year") <= window.end.year
    )
    expected = (
        inventory.filter(is_listed(elements) & overlaps_window)
        .select(*STATION_ELEMENT_KEY)
        .distinct()
    )
    return filter_by_stations(expected, target_list)


def with_expected_elements(df: DataFrame, expected: DataFrame) -> DataFrame:
    """Add ``elements``, a sorted array of the station's expected element names in lower case.

    The array size is bounded by the configured element list.
    """
    element_names = F.sort_array(F.collect_set(ascii_lower(F.col("element"))))
    elements_by_station = expected.groupBy("station_id").agg(
        element_names.alias("elements")
    )
    joined = df.join(elements_by_station, "station_id", "left")
    return joined.withColumn("elements", F.coalesce("elements", F.array()))


def find_target_list_problems(
    target_list: DataFrame, stations: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return one row per target ID and problem that would cause duplicate, dropped or empty rows."""
    targets = target_list.groupBy("station_id").agg(
        F.count("*").alias("list_rows"),
        F.min("city").alias("first_city"),
        F.max("city").alias("last_city"),
    )
    for flag_col, reference_df in (("catalogued", stations), ("expects", expected)):
        station_ids = reference_df.select(
            "station_id", F.lit(True).alias(flag_col)
        ).distinct()
        targets = targets.join(station_ids, "station_id", "left")
    problem_labels = matching_labels(
        {
            "repeated": F.col("list_rows") > 1,
            "several_cities": F.col("first_city") != F.col("last_city"),
            "no_city": F.isnull("first_city"),
            "not_in_catalogue": F.isnull("catalogued"),
            "no_expected_element": F.isnull("expects"),
        }
    )
    problems = F.when(all_not_null("station_id"), problem_labels).otherwise(
        F.array(F.lit("null_id"))
    )
    return targets.select(
        "station_id", F.explode(problems).alias("problem"), "list_rows"
    )
