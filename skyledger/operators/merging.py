"""Key-based merges into stored tables that are idempotent and safe to interrupt.

The stored side is pruned to a batch's months, stations and keys before any shuffle, and
only new or changed rows are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import with_column_no_pushdown
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators.daily import metric_columns
from skyledger.operators.joins import null_safe_anti_join, build_key_prefilter
from skyledger.session import run_concurrently
from skyledger.sources.warehouse import StoredTable
from skyledger.sources.workspace import materialize
from skyledger.window import DateWindow

# These columns exist only in daily tables created by incremental loads.
LOAD_COLUMNS = ("first_load", "last_load")


def insert_missing_rows(
    table: StoredTable, df: DataFrame, keys: Sequence[str], batch_id: int = -1
) -> StoredTable:
    """Insert rows with new keys, leaving existing rows unchanged. ``df`` must be unique on ``keys``."""
    if not table.exists():
        return table.append(df, batch_id)
    df, stored = prepare_merge_inputs(table, df, keys)
    return table.append(null_safe_anti_join(df, stored, keys), batch_id)


def upsert_daily_rows(
    table: StoredTable, daily_df: DataFrame, **metadata: object
) -> StoredTable:
    """Upsert the daily rows from a batch of readings into the stored daily table."""
    if not table.exists():
        return table.replace(daily_df, **metadata)
    return table.amend(
        find_changed_days(table, daily_df).drop("before"), STATION_DAY_KEY, **metadata
    )


def find_changed_days(table: StoredTable, daily_df: DataFrame) -> DataFrame:
    """Return the rows a merge would insert or update, with the stored row as ``before`` (null for inserts).

    Values and trace flags are maxima, so taking the greater of the stored and new value is
    equivalent to aggregating all readings together.
    """
    daily_df, stored = prepare_merge_inputs(table, daily_df, STATION_DAY_KEY)
    merge_funcs = {name: F.greatest for name in metric_columns(stored)} | {
        "first_load": F.least
    }
    merged_columns = (
        merge_funcs.get(name, F.coalesce)(F.col(name), F.col("before")[name]).alias(
            name
        )
        for name in stored.columns
    )
    previous = stored.select(
        *STATION_DAY_KEY, F.struct(*stored.columns).alias("before")
    )
    merged = (
        align_to_stored_schema(stored, daily_df)
        .join(previous, STATION_DAY_KEY, "left")
        .select(*merged_columns, "before")
    )
    # A plain filter on this many computed columns would make Catalyst infer exponentially many constraints.
    compared = with_column_no_pushdown(
        merged, "same", F.struct(*stored.columns).eqNullSafe(F.col("before"))
    )
    return compared.filter(~F.col("same")).drop("same")


def increment_counts(
    table: StoredTable, counts: DataFrame, keys: Sequence[str], **metadata: object
) -> StoredTable:
    """Increment the stored counts. This is the only non-idempotent merge, so ``metadata`` should record that it ran."""
    counts, stored = prepare_merge_inputs(table, counts, keys)
    combined = counts.withColumn("is_new", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    totals = combined.groupBy(*keys).agg(*sums, F.bool_or("is_new").alias("is_new"))
    return table.amend(
        totals.filter("is_new").select(*stored.columns), keys, **metadata
    )


def overwrite_days(
    table: StoredTable, df: DataFrame, window: DateWindow
) -> StoredTable:
    """Overwrite the stored rows within ``window`` with those from ``df``, leaving other dates unchanged."""
    partitions = table.partitioning.covering(window) if table.partitioning else None
    outside_window = table.read(partitions).filter(~window.contains())
    return table.replace(
        outside_window.unionByName(
            align_to_stored_schema(outside_window, df.filter(window.contains()))
        ),
        partitions,
    )


def has_same_metrics(stored: DataFrame, daily_df: DataFrame) -> bool:
    """Return whether two daily DataFrames have the same columns, ignoring load numbers."""
    return set(stored.columns) ^ set(daily_df.columns) <= set(LOAD_COLUMNS)


def align_to_stored_schema(stored: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Select the stored table's columns from ``daily_df``, filling missing load numbers with null."""
    if not has_same_metrics(stored, daily_df):
        raise ValueError(
            "the stored daily table has other columns; rebuild it as a whole"
        )
    missing_columns = {
        name: F.lit(None).cast("int")
        for name in LOAD_COLUMNS
        if name not in daily_df.columns
    }
    return daily_df.withColumns(missing_columns).select(*stored.columns)


def prepare_merge_inputs(
    table: StoredTable, df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` materialized for cheap reuse, and a subset of the table that includes all matching keys."""
    df = materialize(df)
    partitions, prefilter = run_concurrently(
        table.spark,
        lambda: table.partitions_of(df),
        lambda: build_key_prefilter(df, keys),
    )
    return df, table.read(partitions, prefilter)
