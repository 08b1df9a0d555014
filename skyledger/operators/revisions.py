"""Deduplication, upserts and revision history for resent or corrected readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import all_of, all_not_null
from skyledger.keys import READING_KEY, STATION_DAY_KEY
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import (
    first_per_group,
    with_lead_value,
    with_global_position,
)

CONTENT_COLUMNS = ["value", "mflag", "qflag", "sflag"]


def _tiebreak_order() -> list[Column]:
    """Return the sort order for rows with the same timestamp: value descending, then flags ascending."""
    return [
        F.desc_nulls_last("value"),
        *map(F.asc_nulls_first, ("qflag", "mflag", "sflag")),
    ]


def get_latest_readings(
    staged: DataFrame, arrival_col: str = "landed_at", divided_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each station, day and element, even if its value is flagged or null.

    If the input is already partitioned by columns derived from the key, pass them as
    ``divided_by`` to avoid another shuffle.
    """
    readings = staged.filter(all_not_null("station_id", "element")).select(
        *READING_KEY, *CONTENT_COLUMNS, arrival_col, *divided_by
    )
    return first_per_group(
        readings, [*READING_KEY, *divided_by], [F.desc(arrival_col), *_tiebreak_order()]
    ).drop(*divided_by)


def init_merge_state(readings: DataFrame) -> DataFrame:
    """Build the initial merge target for :func:`build_upsert_rows`. Expects one row per key."""
    return readings.select(
        *READING_KEY,
        *CONTENT_COLUMNS,
        F.lit("untouched").alias("outcome"),
        F.lit(-1).alias("merge_no"),
    )


def build_upsert_rows(
    stored: DataFrame, updates: DataFrame, merge_no: int
) -> DataFrame:
    """Build the rows to upsert into the stored readings. Expects one row per key in ``updates``.

    Each row records the last merge that touched it and its ``outcome``, so merge results can be
    reported without comparing the tables again.
    """
    old = F.col("old")
    is_unchanged = all_of(
        old[name].eqNullSafe(F.col(name)) for name in ("value", "mflag", "qflag")
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(is_unchanged, "confirmed")
        .otherwise("updated")
    )
    joined = updates.join(
        stored.select(*READING_KEY, F.struct(*CONTENT_COLUMNS).alias("old")),
        READING_KEY,
        "left",
    )
    return joined.select(
        *READING_KEY,
        *CONTENT_COLUMNS,
        outcome.alias("outcome"),
        F.lit(merge_no).alias("merge_no"),
    )


def get_merge_outcomes(stored: DataFrame, merge_no: int) -> DataFrame:
    """Return every stored reading with its outcome in the latest merge, identified by ``merge_no``."""
    outcome = F.when(F.col("merge_no") == merge_no, F.col("outcome")).otherwise(
        "untouched"
    )
    return stored.select(*READING_KEY, *CONTENT_COLUMNS, outcome.alias("outcome"))


def find_ignored_corrections(staged: DataFrame) -> DataFrame:
    """Find readings whose maximum QA-passed value was superseded by the latest source row.

    Corrections are classified as 'flagged', 'withdrawn' or 'lowered'. The latest row is chosen
    as in :func:`get_latest_readings`.
    """
    latest_row = F.max(F.struct("landed_at", "value", "passed_qa"))
    published_value = F.max(F.when(F.col("passed_qa"), F.col("value")))
    readings = staged.groupBy(*READING_KEY).agg(
        published_value.alias("published_value"), latest_row.alias("last")
    )
    correction = (
        F.when(~F.col("last.passed_qa"), "flagged")
        .when(F.isnull("last.value"), "withdrawn")
        .when(F.col("last.value") < F.col("published_value"), "lowered")
    )
    return readings.select(
        *READING_KEY,
        "published_value",
        F.col("last.value").alias("latest_value"),
        F.col("last.landed_at").alias("corrected_at"),
        correction.alias("correction"),
    ).filter(all_not_null("published_value", "correction"))


def compute_settling_times(converted: DataFrame) -> DataFrame:
    """Compute per-station statistics on the delay, in days, until a day's values were final.

    ``converted`` must include ``landed_at``. A reading settles when its maximum value first
    arrives, and a day settles when its last reading does.
    """
    settled_at = F.min(F.struct(-F.col("value_converted"), "landed_at"))["landed_at"]
    daily_delays = (
        converted.filter(all_not_null("value_converted"))
        .groupBy(*READING_KEY)
        .agg(settled_at.alias("settled_at"))
        .repartition("station_id")
        .groupBy(*STATION_DAY_KEY)
        .agg(F.datediff(F.max("settled_at"), "obs_date").alias("wait"))
    )
    percentiles = (
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY wait)")
        .cast("int")
        .alias(name)
        for name, quantile in (("median_wait_days", 0.5), ("p95_wait_days", 0.95))
    )
    return daily_delays.groupBy("station_id").agg(
        F.count("*").alias("days"),
        *percentiles,
        F.max("wait").alias("longest_wait_days"),
    )


def build_revision_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of readings whose value or quality flag changed.

    Most readings never change, so an aggregation filters them out before any sorting. A relay can
    resend or revise one reading indefinitely, which would skew a window partitioned by reading.
    Arrivals and then versions are given global row numbers instead.
    """
    readings = staged.filter(all_not_null("station_id", "element")).select(
        *READING_KEY, "value", "qflag", "landed_at"
    )
    has_single_value = (F.count("value") == 0) | (
        (F.count("value") == F.count("*")) & (F.min("value") == F.max("value"))
    )
    is_unchanged = (F.count("*") == 1) | (has_single_value & (F.count("qflag") == 0))
    candidate_keys = (
        readings.groupBy(*READING_KEY)
        .agg(is_unchanged.alias("settled"))
        .filter(~F.col("settled"))
    )
    candidates = join_lookup(readings, candidate_keys, READING_KEY, "left_semi")
    sort_cols = [*READING_KEY, "landed_at"]
    content = F.struct(*READING_KEY, "value", "qflag")
    # A struct key forces a new shuffle. Otherwise Spark would reuse the join's partitioning by reading.
    deduplicated = first_per_group(
        candidates.withColumn("moment", F.struct(*sort_cols)),
        ["moment"],
        _tiebreak_order()[:2],
    )

    arrivals = with_lead_value(
        with_global_position(deduplicated.drop("moment"), sort_cols),
        content,
        -1,
        "before",
    )
    versions = with_global_position(
        arrivals.filter(~content.eqNullSafe(F.col("before"))).select(*readings.columns),
        sort_cols,
    )
    position, first_position, last_position = map(F.col, ("position", "first", "last"))
    position_bounds = versions.groupBy(*READING_KEY).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    with_next_landing = with_lead_value(versions, F.col("landed_at"), 1, "next_landing")
    return join_lookup(
        with_next_landing,
        position_bounds.filter(first_position < last_position),
        READING_KEY,
        "inner",
    ).select(
        *READING_KEY,
        (position - first_position + 1).cast("int").alias("version_no"),
        "value",
        "qflag",
        F.col("landed_at").alias("valid_from"),
        F.when(position < last_position, F.col("next_landing")).alias("valid_to"),
    )
