"""Incremental maintenance of stored tables. Every operation is safe to interrupt and rerun."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_start
from skyledger.keys import READING_KEY, STATION_DAY_KEY
from skyledger.operators import merging, revisions
from skyledger.operators.daily import convert_units
from skyledger.operators.elements import is_listed
from skyledger.operators.joins import (
    filter_by_stations,
    unmatched_station_ids,
    union_all,
)
from skyledger.operators.sizing import TASK_COLUMN
from skyledger.operators.staging import stage_observations
from skyledger.plans.ingest import reject_malformed_files
from skyledger.plans.layers import Layers
from skyledger.session import run_concurrently
from skyledger.sources.inputs import Data
from skyledger.sources.layouts import load_layouts
from skyledger.sources.tables import create_literal_table
from skyledger.sources.text_files import parse_csv_records
from skyledger.sources.warehouse import Warehouse
from skyledger.sources.workspace import materialize
from skyledger.window import DEFAULT_WINDOW, DateWindow

log = logging.getLogger(__name__)


def merge_loads(
    spark: SparkSession,
    data: Data,
    loads: Mapping[str, DataFrame],
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Upsert loads of raw readings into ``daily_weather`` in order, including late-arriving readings.

    Each load is identified by a name, such as its path, which is committed together with its rows.
    An interrupted run therefore resumes at the unfinished load, and a later call can pass merged
    loads, new ones or both. If this function created the table, ``first_load`` and ``last_load``
    hold the first and last load that contributed to each day, numbered from 1 across all calls.
    """
    layers = Layers(spark, data, window)
    table = Warehouse(spark, warehouse_dir).table("daily_weather")
    for name, readings in loads.items():
        merged_loads = table.notes().get("loads", [])
        if name in merged_loads:
            log.info("load %s is merged already", name)
            continue
        load_columns = dict.fromkeys(merging.LOAD_COLUMNS, F.lit(len(merged_loads) + 1))
        daily_df = layers.daily_of(stage_observations(readings, window)).withColumns(
            load_columns
        )
        merging.upsert_daily_rows(table, daily_df, loads=[*merged_loads, name])
    return table.read()


def backfill(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str,
    days: DateWindow,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Rebuild a date range of ``daily_weather`` from the readings, leaving other dates unchanged."""
    layers = Layers(spark, data, window)
    table = Warehouse(spark, warehouse_dir).table("daily_weather")
    readings = Layers(spark, data, days).staged.filter(window.contains())
    return merging.overwrite_days(table, layers.daily_of(readings), days).read()


def onboard_new_stations(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Add every catalogued station with readings to the targets and load its rows into ``daily_weather``.

    Returns the stored table, with ``is_new`` marking stations that are not in the input target list.
    """
    layers = Layers(spark, data, window)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("daily_weather").exists():
        warehouse.table("daily_weather").replace(layers.daily)
    unlisted_ids = unmatched_station_ids(layers.staged, layers.target_list)
    new_targets = filter_by_stations(layers.catalogue, unlisted_ids).select(
        F.col("station_name").alias("city"), "station_id"
    )
    stored = add_targets(layers, warehouse, new_targets)
    input_targets = layers.targets.select("station_id", F.lit(False).alias("is_new"))
    return stored.join(input_targets, "station_id", "left").select(
        *stored.columns, F.isnull("is_new").alias("is_new")
    )


def add_targets(
    layers: Layers, warehouse: Warehouse, new_targets: DataFrame
) -> DataFrame:
    """Store the target list with (city, station_id) additions, and their days in ``daily_weather``.

    Only stations that the table lacks are computed, unless one brings an element that nobody was
    expected to report before: that is a new column for all stations, and means a rebuild.
    """
    updated_targets = (
        warehouse.table("target_stations")
        .replace(layers.target_list.unionByName(new_targets))
        .read()
    )
    updated_layers = layers.using(target_stations=updated_targets)
    table = warehouse.table("daily_weather")
    stored = table.read()
    daily_df = updated_layers.daily_of(updated_layers.staged)
    if not merging.has_same_metrics(stored, daily_df):
        return table.replace(daily_df).read()
    missing_ids = materialize(
        unmatched_station_ids(
            unmatched_station_ids(updated_targets, layers.target_list), stored
        )
    )
    return table.append(
        merging.align_to_stored_schema(
            stored, filter_by_stations(daily_df, missing_ids)
        )
    ).read()


def latest_observations(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Deduplicate re-sent and corrected readings, keeping the latest per station, day and element."""
    return revisions.get_latest_readings(Layers(spark, data, window).landings)


def merge_observation_updates(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Upsert newly delivered files into ``current_observations`` and return the merge outcome per key.

    File paths sort in delivery order, so updates to the same key are deduplicated by greatest path.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("current_observations")
    if not table.exists():
        table.replace_reduced(
            Layers(spark, data, window).landings,
            STATION_DAY_KEY,
            lambda readings: revisions.init_merge_state(
                revisions.get_latest_readings(readings, divided_by=[TASK_COLUMN])
            ),
        )
    lines = Layers(spark, data).source("observation_lines")
    valid_records = reject_malformed_files(
        parse_csv_records(lines, load_layouts()["observations"]), warehouse, "updates"
    )
    latest_readings = revisions.get_latest_readings(
        stage_observations(valid_records, window, "file_path"), "file_path"
    )
    updates, stored = merging.prepare_merge_inputs(
        table, latest_readings.drop("file_path"), READING_KEY
    )
    batch_id = table.last_batch() + 1
    table.amend(
        revisions.build_upsert_rows(stored, updates, batch_id), READING_KEY, batch_id
    )
    return revisions.get_merge_outcomes(table.read(), batch_id)


def observation_revisions(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return every version of each reading the source revised, with its validity period."""
    return revisions.build_revision_history(Layers(spark, data, window).landings)


def overruled_corrections(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find published values that the source has since lowered, withdrawn or flagged.

    The daily table keeps each reading's maximum value that passed QA, so it ignores these corrections.
    Values are in the source's units.
    """
    layers = Layers(spark, data, window)
    ignored_corrections = revisions.find_ignored_corrections(
        layers.landings.filter(is_listed(layers.elements))
    )
    return filter_by_stations(ignored_corrections, layers.target_list)


def settling_times(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure how long each target's daily values take to stabilise, to decide when to generate narratives."""
    layers = Layers(spark, data, window)
    settling_df = revisions.compute_settling_times(
        convert_units(layers.landings, layers.elements, "landed_at")
    )
    return filter_by_stations(settling_df, layers.target_list)


def compact_table(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> DataFrame:
    """Compact a stored table and return its unused folders.

    Nothing is deleted here. The listed folders can be removed once no running job reads them.
    """
    table = Warehouse(spark, warehouse_dir).table(table_name).compact()
    return create_literal_table(
        spark, [(folder,) for folder in table.unused_folders()], "unused_folder string"
    )


def compact_stored_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact ``daily_weather`` and ``narratives``, purge superseded rows, and return monthly statistics.

    ``held_before`` and ``held_after`` count each month's physical rows, including superseded ones.
    Only folders written by this process are removed, so call this at the end of a series of merges.
    Unused folders from other runs are logged as a warning and can be listed with ``compact_table``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    month = month_start("obs_date").alias("observation_month")

    def compact_and_report(name: str) -> DataFrame:
        table = warehouse.table(name)
        physical_rows, files_before = table.held()
        counts_before = materialize(
            physical_rows.groupBy(month).agg(F.count("*").alias("held_before"))
        )
        if remaining_folders := table.compact().remove_superseded():
            log.warning(
                "%s has %d unused folders of other runs, which compact_table lists",
                name,
                len(remaining_folders),
            )
        physical_rows, files_after = table.held()
        counts_after = physical_rows.groupBy(month).agg(
            F.count("*").alias("held_after")
        )
        aggregates = F.count("*").alias("row_count"), F.count_distinct(
            "station_id"
        ).alias("stations")
        physical_counts = counts_before.join(counts_after, "observation_month")
        monthly_stats = (
            table.read()
            .groupBy(month)
            .agg(*aggregates)
            .join(physical_counts, "observation_month")
        )
        file_counts = {
            "files_before": F.lit(files_before).cast("long"),
            "files_after": F.lit(files_after).cast("long"),
        }
        return monthly_stats.select(F.lit(name).alias("table_name"), "*").withColumns(
            file_counts
        )

    existing_tables = [
        name
        for name in ("daily_weather", "narratives")
        if warehouse.table(name).exists()
    ]
    if not existing_tables:
        raise FileNotFoundError(
            f"{warehouse.path} has neither daily_weather nor narratives"
        )
    return union_all(
        run_concurrently(
            spark, *(partial(compact_and_report, name) for name in existing_tables)
        )
    )
