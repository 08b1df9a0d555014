"""Streaming jobs that consume the ``observations`` input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import all_not_null
from skyledger.operators import audits, daily, merging, silences, staging
from skyledger.plans.layers import Layers
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import StoredTable, Warehouse
from skyledger.streaming.files import Pace, write_table_stream, read_table_stream
from skyledger.window import DEFAULT_WINDOW, DateWindow


def stream_land_observations(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stage and deduplicate incoming readings, appending new ones to ``distinct_observations``.

    Rows missing a station, an element or a valid date are written unchanged to ``unkeyed_observations``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    unkeyed_table = warehouse.table("unkeyed_observations")
    has_keys = all_not_null("station_id", "element")

    def write_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > unkeyed_table.last_batch():
            unkeyed_table.append(
                batch_df.filter(~has_keys | staging.has_invalid_date()), batch_id
            )
        staged_df = (
            staging.stage_observations(batch_df.filter(has_keys), window)
            .drop("landed_at")
            .distinct()
        )
        merging.insert_missing_rows(table, staged_df, staged_df.columns)

    readings_df = read_table_stream(spark, data, "observations", pace)
    return write_table_stream(
        warehouse, "distinct_observations", readings_df, write_batch, pace
    )


def stream_daily_weather(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``daily_weather`` by upserting only the days that each micro-batch changes."""
    layers = Layers(spark, data, window)

    def write_batch(table: StoredTable, batch_df: DataFrame, _: int) -> None:
        merging.upsert_daily_rows(
            table, layers.daily_of(staging.stage_observations(batch_df, window))
        )

    readings_df = read_table_stream(spark, data, "observations", pace)
    return write_table_stream(
        Warehouse(spark, warehouse_dir), "daily_weather", readings_df, write_batch, pace
    )


def stream_quality_summary(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each group's counts and latest landing time in ``running_quality_summary``.

    The stream emits running totals rather than increments, so writes are idempotent. Only updated
    groups are written. Only this stream writes the table, so batch builds can run between its runs.
    """

    def write_batch(table: StoredTable, updates_df: DataFrame, _: int) -> None:
        table.amend(updates_df, daily.QUALITY_KEY)

    staged_df = staging.stage_observations(
        read_table_stream(spark, data, "observations", pace), window
    )
    summary_df = daily.quality_summary(
        staged_df, F.max("landed_at").alias("last_landed_at")
    )
    return write_table_stream(
        Warehouse(spark, warehouse_dir),
        "running_quality_summary",
        summary_df,
        write_batch,
        pace,
        "update",
    )


def stream_load_report(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``load_report`` with total, unparseable, flagged and late row counts per landing day."""

    def write_batch(table: StoredTable, full_report_df: DataFrame, _: int) -> None:
        table.replace(full_report_df)

    report_df = audits.landing_report(
        staging.cast_observations(read_table_stream(spark, data, "observations", pace))
    )
    return write_table_stream(
        Warehouse(spark, warehouse_dir),
        "load_report",
        report_df,
        write_batch,
        pace,
        "complete",
    )


def stream_station_silences(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
    quiet_days: int = 35,
) -> DataFrame:
    """Maintain ``station_silences`` with the start and end of target stations' reporting gaps over ``quiet_days``.

    The only state is ``active_periods``, a few rows per station. Gaps are recomputed from it, so an
    out-of-order file still shortens or closes the gap that it falls into.
    """
    layers = Layers(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    periods_table = warehouse.table("active_periods")

    def write_batch(table: StoredTable, batch_df: DataFrame, _: int) -> None:
        spans_df = silences.compute_landing_spans(batch_df, quiet_days)
        if periods_table.exists():
            spans_df = spans_df.unionByName(periods_table.read())
        periods_table.replace(silences.merge_spans(spans_df, quiet_days))
        table.replace(
            silences.find_reporting_gaps(
                periods_table.read(), layers.target_list, quiet_days
            )
        )

    landings_df = read_table_stream(spark, data, "observations", pace).select(
        "station_id", "landed_at"
    )
    return write_table_stream(
        warehouse, "station_silences", landings_df, write_batch, pace
    )
