"""Audit reports on how input rows were handled in staging and the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import all_not_null
from skyledger.functions.parsing import blank_to_null, parse_int
from skyledger.keys import READING_KEY, STATION_ELEMENT_KEY
from skyledger.operators.assertions import find_duplicate_keys
from skyledger.operators.elements import Element, is_listed
from skyledger.operators.joins import join_lookup, filter_by_stations
from skyledger.operators.sizing import estimate_task_count
from skyledger.operators.staging import MISSING_VALUE, TRACE_FLAG
from skyledger.window import DateWindow


def find_duplicate_stations(stations: DataFrame) -> DataFrame:
    """Ids that the catalogue holds more than once, with how many different lines they have."""
    variants = (
        stations.filter(all_not_null("station_id")).groupBy(*stations.columns).count()
    )
    id_counts = variants.groupBy("station_id").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    return id_counts.filter(F.col("row_count") > 1)


def find_duplicate_readings(staged: DataFrame) -> DataFrame:
    """Readings delivered more than once, and whether their values conflict."""
    duplicates = find_duplicate_keys(
        staged,
        READING_KEY,
        F.count_if(~F.col("passed_qa")).alias("flagged_rows"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return duplicates.withColumn("conflicting", F.col("distinct_values") > 1)


def with_passed_value(
    flagged: DataFrame, passed: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``passed_value``: the maximum value that passed QA for the same station, day and element.

    The flagged keys are the build side of a shuffle hash join, split across ``num_partitions``.
    The much larger ``passed`` side is streamed rather than held in memory.
    """
    num_partitions = num_partitions or estimate_task_count(
        flagged.select(*READING_KEY).union(passed.select(*READING_KEY))
    )
    flagged_keys = (
        flagged.select(*READING_KEY)
        .repartition(num_partitions, *READING_KEY)
        .distinct()
    )
    candidates = passed.repartition(num_partitions, *READING_KEY).join(
        flagged_keys.hint("shuffle_hash"), READING_KEY
    )
    max_values = candidates.groupBy(*READING_KEY).agg(
        F.max("value").alias("passed_value")
    )
    return join_lookup(flagged, max_values, READING_KEY)


def missing_value_audit(staged: DataFrame) -> DataFrame:
    """Count rows per element by missing-value category. ``staged`` must include the raw text as ``raw_value``."""
    raw_value = F.col("raw_value")
    value = F.col("value")
    category = (
        F.when(value > MISSING_VALUE, "usable")
        .when(value.isNotNull(), "surviving")
        .when(blank_to_null(raw_value).isNull(), "blank")
        .when(parse_int(raw_value) == MISSING_VALUE, "marker")
        .otherwise("unreadable")
    )
    categories = ("blank", "marker", "unreadable", "surviving", "usable")
    counts = (
        F.count_if(F.col("kind") == name).alias(f"{name}_rows") for name in categories
    )
    return staged.withColumn("kind", category).groupBy("element").agg(*counts)


def count_row_outcomes(
    history: DataFrame,
    targets: DataFrame,
    elements: Sequence[Element],
    window: DateWindow,
) -> DataFrame:
    """Count each station's readings by their first exclusion reason, or as 'kept' if none applies.

    Target membership depends only on the station, so it is joined after aggregation.
    """
    row_outcome = (
        F.when(F.isnull("obs_date"), "unreadable_date")
        .when(~window.contains(), "outside_window")
        .when(~F.col("passed_qa"), "failed_qa")
        .when(is_listed(elements), "kept")
        .otherwise("unlisted_element")
    )
    counts = history.groupBy("station_id", row_outcome.alias("fate")).count()
    joined = counts.join(
        targets.select("station_id", F.lit(True).alias("target")), "station_id", "left"
    )
    is_non_target = F.isnull("target") & F.col("fate").isin("kept", "unlisted_element")
    outcome = F.when(is_non_target, "not_target").otherwise(F.col("fate"))
    return joined.groupBy("station_id", outcome.alias("fate")).agg(
        F.sum("count").alias("row_count")
    )


def find_unnormalized_keys(
    staged: DataFrame, targets: DataFrame, elements: Sequence[Element]
) -> DataFrame:
    """Summarize readings that passed QA and would be published if their keys were trimmed and uppercased."""
    raw_keys = (
        staged.filter(F.col("passed_qa") & all_not_null(*STATION_ELEMENT_KEY))
        .groupBy(
            F.col("station_id").alias("sent_station_id"),
            F.col("element").alias("sent_element"),
        )
        .agg(
            F.count("*").alias("lost_rows"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
        )
    )
    # An ID that already matches a target exactly is not normalized, even if it looks malformed.
    target_ids = targets.select(
        "station_id", F.col("station_id").alias("sent_station_id")
    )
    normalized = raw_keys.join(target_ids, "sent_station_id", "left").withColumns(
        {
            "station_id": F.coalesce("station_id", F.upper(F.trim("sent_station_id"))),
            "element": F.upper(F.trim("sent_element")),
        }
    )
    key_changed = (F.col("station_id") != F.col("sent_station_id")) | (
        F.col("element") != F.col("sent_element")
    )
    dropped_keys = filter_by_stations(
        normalized.filter(key_changed & is_listed(elements)), targets
    )
    return dropped_keys.select(*STATION_ELEMENT_KEY, *raw_keys.columns)


def flag_rates(staged: DataFrame) -> DataFrame:
    """Summarize flagged and trace readings by element and feed, with subtotals and a grand total.

    The cube runs on pre-aggregated counts; running it on the readings would expand every row fourfold.
    """
    counts = {
        "row_count": F.count("*"),
        "flagged_rows": F.count_if(~F.col("passed_qa")),
        "trace_rows": F.count_if(F.col("mflag") == TRACE_FLAG),
    }
    level = F.lit(["element_feed", "element", "feed", "total"])[
        F.grouping_id().cast("int")
    ]
    base_counts = staged.groupBy("element", "sflag").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    cube = base_counts.cube("element", "sflag").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in counts)
    )
    flagged_share = F.col("flagged_rows") / F.col("row_count")
    return cube.select(
        "level", "element", "sflag", *counts, flagged_share.alias("flagged_share")
    )


def yearly_summary(readings: DataFrame) -> DataFrame:
    """Compute control totals of typed readings per year and element."""
    return readings.groupBy(F.year("obs_date").alias("obs_year"), "element").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("passed_qa")).alias("flagged_rows"),
        F.count("value").alias("value_count"),
        F.sum("value").alias("value_sum"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
    )


def count_non_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with the table's row count and the column's non-null count."""
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def landing_report(history: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Count rows, unparseable dates, flagged rows and late arrivals per landing date. Supports streaming input."""
    landing_date = F.to_date("landed_at")
    delay = F.datediff(landing_date, "obs_date")
    return history.groupBy(landing_date.alias("landing_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("obs_date")).alias("unreadable_dates"),
        F.count("qflag").alias("flagged_rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )
