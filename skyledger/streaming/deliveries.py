"""Streaming ingestion of raw source files from a landing directory.

Each file name is read once, so a corrected file needs a new name. Each table commits its last micro-batch ID
atomically with its rows, so a batch replayed after a failure performs only the unfinished writes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import matching_labels
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import daily, merging
from skyledger.operators.elements import Element
from skyledger.operators.staging import stage_observations
from skyledger.plans import narration, publish
from skyledger.plans.layers import Layers
from skyledger.session import run_concurrently
from skyledger.sources import text_files
from skyledger.sources.inputs import Data
from skyledger.sources.layouts import CsvLayout, Layouts, load_layouts
from skyledger.sources.warehouse import StoredTable, Warehouse
from skyledger.sources.workspace import scratch_copy
from skyledger.streaming.files import Pace, write_table_stream
from skyledger.window import DEFAULT_WINDOW, DateWindow


def stream_load_observation_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    layouts: Layouts | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally append newly landed gzip CSV files to ``delivered_observations``.

    Rows keep their ``file_path`` and the file timestamp as ``landed_at``, so correction jobs can also
    read from this table. A file with any wrong field count is rejected entirely and listed in
    ``refused_deliveries``. Only this stream writes the two tables, so full loads can run between its runs.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    layout = (layouts or load_layouts())["observations"]

    def write_batch(table: StoredTable, lines: DataFrame, number: int) -> None:
        with _stage_valid_readings(
            lines, layout, warehouse.table("refused_deliveries"), number
        ) as readings_df:
            if _is_batch_pending(table, number):
                table.append(readings_df, delivery=number)

    lines = text_files.stream_csv_lines(
        spark, landing_dir, layout, **pace.source_options()
    )
    return write_table_stream(
        warehouse, "delivered_observations", lines, write_batch, pace
    )


def publish_deliveries(
    spark: SparkSession,
    data: Data,
    landing_dir: str,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    layouts: Layouts | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply newly delivered files to the raw readings, published tables and narratives.

    ``landing_dir`` must contain only files that no full load has read. Missing tables are first bootstrapped
    from the inputs. Each changed day is logged in ``day_changes`` and gets a template narrative; malformed
    files are listed in ``unpublished_files``. Complete an interrupted run before rebuilding the tables.

    Returns every day that deliveries have 'added' or 'revised' so far, with its changed elements,
    its original narrative and its current narrative.
    """
    layers = Layers(spark, data, window)
    warehouse = Warehouse(spark, warehouse_dir)
    layout = (layouts or load_layouts())["observations"]
    initializers = {
        "raw_observations": lambda: warehouse.table("raw_observations").replace(
            layers.source("observations")
        ),
        "daily_weather": lambda: publish.publish_daily(layers, warehouse),
        "quality_summary": lambda: publish.publish_quality(layers, warehouse),
        "narratives": lambda: narration.get_narrative_table(layers, warehouse),
    }
    run_concurrently(
        spark,
        *(
            init
            for name, init in initializers.items()
            if not warehouse.table(name).exists()
        ),
    )

    def write_batch(_: StoredTable, lines: DataFrame, number: int) -> None:
        with _stage_valid_readings(
            lines, layout, warehouse.table("unpublished_files"), number
        ) as readings_df:
            delivery = _DeliveryBatch(layers, warehouse, readings_df, number)
            run_concurrently(
                spark, delivery.add_readings, delivery.add_flags, delivery.change_days
            )

    lines = text_files.stream_csv_lines(
        spark, landing_dir, layout, **pace.source_options()
    )
    # Values increase monotonically, so a delivery never reverts an earlier change.
    grouped_changes = write_table_stream(
        warehouse, "day_changes", lines, write_batch, pace
    ).groupBy(*STATION_DAY_KEY)
    changes_df = grouped_changes.agg(
        F.min_by("change", "delivery").alias("change"),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("changed_elements")))
        ).alias("changed_elements"),
        F.min_by("old_narrative", "delivery").alias("old_narrative"),
    )
    return changes_df.join(
        warehouse.table("narratives").read().select(*STATION_DAY_KEY, "narrative"),
        STATION_DAY_KEY,
        "left",
    )


class _DeliveryBatch:
    """Applies one micro-batch of raw readings to the warehouse as three independent updates."""

    def __init__(
        self, layers: Layers, warehouse: Warehouse, readings_df: DataFrame, number: int
    ) -> None:
        self._layers = layers
        self._warehouse = warehouse
        self._readings = readings_df
        self._number = number
        self._staged = stage_observations(readings_df, layers.window)

    def add_readings(self) -> None:
        if _is_batch_pending(
            raw_table := self._warehouse.table("raw_observations"), self._number
        ):
            raw_table.append(
                self._readings.select(*raw_table.read().columns), delivery=self._number
            )

    def add_flags(self) -> None:
        if _is_batch_pending(
            summary_table := self._warehouse.table("quality_summary"), self._number
        ):
            merging.increment_counts(
                summary_table,
                daily.quality_summary(self._staged),
                daily.QUALITY_KEY,
                delivery=self._number,
            )

    def change_days(self) -> None:
        """Log and upsert changed days. ``daily_weather`` is written last so a retry detects the same changes."""
        change_log, narrative_table, daily_table = map(
            self._warehouse.table, ("day_changes", "narratives", "daily_weather")
        )
        changed_df = merging.find_changed_days(
            daily_table, self._layers.daily_of(self._staged)
        )
        changed_df, old_narratives_df = merging.prepare_merge_inputs(
            narrative_table, changed_df, STATION_DAY_KEY
        )
        if _is_batch_pending(change_log, self._number):
            change_log.append(
                self._described(changed_df, old_narratives_df), delivery=self._number
            )
        if not changed_df.isEmpty():
            narrative_table.amend(
                narration.to_narrative_rows(
                    narration.render_template_texts(self._layers, changed_df)
                ),
                STATION_DAY_KEY,
            )
            daily_table.amend(changed_df.drop("before"), STATION_DAY_KEY)

    def _described(
        self, changed_df: DataFrame, old_narratives_df: DataFrame
    ) -> DataFrame:
        def has_changed(element: Element) -> Column:
            same_value, same_trace = (
                F.col(name).eqNullSafe(F.col("before")[name])
                for name in (element.column, element.trace_column)
            )
            return ~(same_value & same_trace)

        return changed_df.join(old_narratives_df, STATION_DAY_KEY, "left").select(
            *STATION_DAY_KEY,
            F.lit(self._number).alias("delivery"),
            F.when(F.isnull("before"), "added").otherwise("revised").alias("change"),
            matching_labels(
                {element.name: has_changed(element) for element in self._layers.columns}
            ).alias("changed_elements"),
            F.col("narrative").alias("old_narrative"),
        )


@contextmanager
def _stage_valid_readings(
    lines: DataFrame, layout: CsvLayout, refused: StoredTable, number: int
) -> Iterator[DataFrame]:
    """Yield a micro-batch's records, excluding malformed files. Lines are rebalanced and parsed only once."""
    with scratch_copy(
        text_files.parse_csv_records(lines.hint("rebalance"), layout)
    ) as records_df:
        if _is_batch_pending(refused, number):
            refused.append(text_files.find_malformed_files(records_df), delivery=number)
        yield records_df.join(refused.read(), "file_path", "left_anti").drop("ragged")


def _is_batch_pending(table: StoredTable, number: int) -> bool:
    return table.notes().get("delivery", number - 1) < number
