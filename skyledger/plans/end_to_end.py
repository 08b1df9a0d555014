"""End-to-end pipeline, from source files to tested tables with narratives.

Each stage is idempotent and reads only the stored output of earlier stages, so an interrupted run
can be restarted from the beginning or from any stage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import RunConfig
from skyledger.operators import backlog, coverage
from skyledger.plans import ingest, landing, live, narration, publish, quality
from skyledger.plans.layers import Layers
from skyledger.session import run_concurrently
from skyledger.sources.inputs import SEED_TABLES, RAW_TABLES, Inputs
from skyledger.sources.layouts import load_layouts
from skyledger.sources.warehouse import Warehouse
from skyledger.sources.workspace import new_scratch_path
from skyledger.window import DEFAULT_WINDOW, DateWindow

log = logging.getLogger(__name__)

STAGES = ("land", "load", "build", "test", "narrate")


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Run all pipeline stages and return a summary of the stored data for each target station."""
    landing_dir = landing_dir or new_scratch_path(spark, "landing")
    warehouse_dir = Warehouse(spark, warehouse_dir).path
    run = PipelineRun(
        spark,
        RunConfig(
            data_dir=data_dir,
            landing_dir=landing_dir,
            warehouse_dir=warehouse_dir,
            window=window,
        ),
    )
    run.execute()
    return run.summary()


class PipelineRun:
    """A configured pipeline run, with methods to execute its stages and report on their output."""

    def __init__(self, spark: SparkSession, config: RunConfig) -> None:
        self.spark = spark
        self.config = config
        self.warehouse = Warehouse(spark, config.warehouse_dir)
        self._layouts = load_layouts(config.layouts_file)
        if not config.archive_url:
            # These files are written from table rows, whose fields may contain line breaks.
            self._layouts["observations"] = replace(
                self._layouts["observations"], escaped_breaks=True
            )
        self._archive = Layers(
            spark,
            Inputs(config.data_dir or config.lists_dir, config.lists_dir),
            config.window,
        )

    def execute(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages in pipeline order."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"no stage is called {sorted(unknown)}; choose from {STAGES}"
            )
        for stage in sorted(stages, key=STAGES.index):
            log.info("stage %s", stage)
            getattr(self, stage)()

    def land(self) -> None:
        """Fetch the source files missing from the landing directory."""
        url = self.config.archive_url
        landing_dir = self.config.landing_dir
        if url:
            landing.download_source_files(
                self.spark, self._archive.inputs, url, landing_dir, self._layouts
            )
        else:
            landing.land_files(self._archive, landing_dir, self._layouts)

    def load(self) -> None:
        """Overwrite the raw tables with the contents of the landed files."""
        ingest.load_raw_tables(
            self.spark, self.config.landing_dir, self.warehouse.path, self._layouts
        )
        vars(self).pop("_layers", None)

    def build(self) -> None:
        """Snapshot both seed tables, then overwrite the daily table and the quality summary.

        Afterwards the warehouse contains every input its layers depend on.
        """
        seed_writes = (
            partial(self.warehouse.table(name).replace, self._archive.source(name))
            for name in SEED_TABLES
        )
        run_concurrently(self.spark, *seed_writes)
        self._layers = self._layers_from(*RAW_TABLES, *SEED_TABLES)
        run_concurrently(
            self.spark,
            lambda: publish.publish_daily(self._layers, self.warehouse),
            lambda: publish.publish_quality(self._layers, self.warehouse),
        )

    def test(self) -> None:
        """Run the data tests and record the results, raising on failure if ``stop_on_failed_tests`` is set."""
        daily = self._stored("daily_weather")
        suite = self.config.suite_file or quality.STANDARD_SUITE
        quality.record_data_tests(
            self._layers, daily, self.warehouse, self.config.stop_on_failed_tests, suite
        )

    def narrate(self) -> None:
        """Generate and store a narrative for each pending day."""
        config = self.config
        daily = self._stored("daily_weather")
        if config.text_model is None:
            narration.store_templates(self._layers, daily, self.warehouse)
        else:
            live.store_model_texts(
                self._layers,
                daily,
                self.warehouse,
                config.text_model,
                config.call_policy,
                config.batch_size,
            )

    def parity(self) -> DataFrame:
        """Report whether the stored narrative count matches the daily table's row count."""
        narratives = self.warehouse.table("narratives")
        return backlog.parity(
            self._stored("daily_weather"),
            narratives.read() if narratives.exists() else None,
        )

    def coverage(self) -> DataFrame:
        """Return the stored daily table's coverage by city."""
        return coverage.coverage_by_city(
            coverage.station_spans(self._stored("daily_weather"), "city")
        )

    def summary(self) -> DataFrame:
        """Return row counts from the stored tables for each target station."""
        narratives = self._stored("narratives")
        metrics = {
            "raw_rows": (self._stored("raw_observations"), F.count("*")),
            "flagged_rows": (self._stored("quality_summary"), F.sum("flagged_rows")),
            "days": (self._stored("daily_weather"), F.count("*")),
            "new_narratives": (
                backlog.get_pending_days(narratives, self._archive.narratives),
                F.count("*"),
            ),
            "total_narratives": (narratives, F.count("*")),
        }
        summary = self._archive.targets.select("station_id")
        for name, (df, agg_expr) in metrics.items():
            summary = summary.join(
                df.groupBy("station_id").agg(agg_expr.alias(name)), "station_id", "left"
            )
        return summary.fillna(0)

    @cached_property
    def _layers(self) -> Layers:
        return self._layers_from(*RAW_TABLES)

    def _layers_from(self, *table_names: str) -> Layers:
        inputs = replace(
            self._archive.inputs, warehouse_dir=self.warehouse.path, stored=table_names
        )
        return Layers(self.spark, inputs, self.config.window)

    def _stored(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read()
