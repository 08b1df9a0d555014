"""Backlog of station-days that need a narrative, derived from the tables without separate tracking state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import all_not_null
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators.ordering import with_global_position
from skyledger.sources.workspace import materialize

BATCH_SIZE = 25


def get_pending_days(days: DataFrame, narratives: DataFrame) -> DataFrame:
    """Return the days that have no narrative, preserving column order."""
    return days.join(narratives, STATION_DAY_KEY, "left_anti").select(*days.columns)


def get_first_batch(days: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the first ``batch_size`` days by station and date. Spark runs this as a top-k, not a full sort."""
    return days.orderBy(*STATION_DAY_KEY).limit(batch_size)


def with_batches(days: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a 0-based ``batch_id`` and a 1-based ``batch_position``, ordered by station and date."""
    return _assign_batches(with_global_position(days, STATION_DAY_KEY), batch_size)


def with_station_batches(
    days: DataFrame, stations: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Inner-join ``days`` to ``stations`` and assign batches as in :func:`with_batches`.

    Only the stations are sorted globally. The days are shuffled once to join their station's row,
    which holds its starting offset: the number of days of all preceding stations.
    """
    days = materialize(days)
    day_counts = stations.join(days.groupBy("station_id").count(), "station_id")
    offsets = with_global_position(
        day_counts, ["station_id"], "start", width="count"
    ).drop("count")
    position = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
        - 1
    )
    return _assign_batches(
        days.join(offsets, "station_id").withColumn("position", position).drop("start"),
        batch_size,
    )


def _assign_batches(indexed: DataFrame, batch_size: int) -> DataFrame:
    if batch_size < 1:
        raise ValueError("a batch must hold at least one row")
    batch_columns = {
        "batch_id": F.call_function("div", F.col("position"), F.lit(batch_size)),
        "batch_position": (F.col("position") % batch_size + 1).cast("int"),
    }
    return indexed.withColumns(batch_columns).drop("position")


def parity(days: DataFrame, narratives: DataFrame | None) -> DataFrame:
    """Return one row comparing the tables' row counts. ``narratives`` is None if that table does not exist."""
    tagged = days.select(F.lit(True).alias("daily"))
    narrative_rows = F.lit(None).cast("bigint")
    if narratives is not None:
        tagged = tagged.union(narratives.select(F.lit(False)))
        narrative_rows = F.count_if(~F.col("daily"))
    counts = tagged.agg(
        F.count_if("daily").alias("daily_rows"), narrative_rows.alias("narrative_rows")
    )
    status = (
        F.when(F.isnull("narrative_rows"), "NOT_GENERATED")
        .when(F.col("narrative_rows") == F.col("daily_rows"), "OK")
        .otherwise("MISMATCH")
    )
    return counts.withColumn("parity", status)


def reconcile_keys(days: DataFrame, narratives: DataFrame) -> DataFrame:
    """Count each station's days found in both tables, only the daily table, or only the narrative table."""
    daily_keys = days.select(*STATION_DAY_KEY, F.lit(True).alias("published"))
    narrative_keys = narratives.select(*STATION_DAY_KEY, F.lit(True).alias("narrated"))
    is_matched = all_not_null("published", "narrated")
    return (
        daily_keys.join(narrative_keys, STATION_DAY_KEY, "full")
        .groupBy("station_id")
        .agg(
            F.count_if(is_matched).alias("matched_days"),
            F.count_if(F.isnull("narrated")).alias("pending_days"),
            F.count_if(F.isnull("published")).alias("orphan_narratives"),
            F.min(F.when(F.isnull("narrated"), F.col("obs_date"))).alias(
                "first_pending_day"
            ),
            F.bool_and(is_matched).alias("in_sync"),
        )
    )


def summarize_progress(
    days: DataFrame, before: DataFrame, at_stop: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each station's backlog at three snapshots of the narrative table, and its inserted row count.

    Inserts are counted from the table itself, so a duplicate key shows up as a mismatch between
    the inserted count and the decrease in the backlog.
    """
    snapshots = {"before": before, "at_stop": at_stop, "after": after}
    counts = days.select(*STATION_DAY_KEY)
    for name, narratives in snapshots.items():
        counts = counts.join(
            narratives.groupBy(*STATION_DAY_KEY).agg(F.count("*").alias(name)),
            STATION_DAY_KEY,
            "left",
        )
    return (
        counts.fillna(0)
        .groupBy("station_id")
        .agg(
            *(
                F.count_if(F.col(name) == 0).alias(f"pending_{name}")
                for name in snapshots
            ),
            F.sum(F.col("after") - F.col("before")).alias("inserted"),
        )
    )
