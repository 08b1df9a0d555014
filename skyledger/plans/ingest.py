"""Load landed source files into raw tables with string-typed columns."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.audits import count_non_nulls
from skyledger.operators.joins import union_all
from skyledger.plans.layers import Layers
from skyledger.session import run_concurrently
from skyledger.sources import text_files
from skyledger.sources.inputs import Data
from skyledger.sources.layouts import CsvLayout, FixedWidthLayout, Layouts, load_layouts
from skyledger.sources.warehouse import Warehouse
from skyledger.sources.workspace import scratch_copy

log = logging.getLogger(__name__)


def load_raw_tables(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    layouts: Layouts | None = None,
) -> DataFrame:
    """Load the landed files into one string-typed table per layout and return non-null counts per column."""
    warehouse = Warehouse(spark, warehouse_dir)

    def load_table(name: str, layout: CsvLayout | FixedWidthLayout) -> DataFrame:
        table = warehouse.table(f"raw_{name}")
        if isinstance(layout, CsvLayout):
            _load_csv(
                text_files.read_csv_records(spark, landing_dir, layout), warehouse, name
            )
        else:
            table.replace(text_files.read_fixed_width(spark, landing_dir, layout))
        return count_non_nulls(table.read(), name)

    load_tasks = (
        partial(load_table, name, layout)
        for name, layout in (layouts or load_layouts()).items()
    )
    return union_all(run_concurrently(spark, *load_tasks))


def load_observation_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    layouts: Layouts | None = None,
) -> DataFrame:
    """Load landed gzip CSV files into ``loaded_observations``, rejecting any file with a malformed line."""
    layout = (layouts or load_layouts())["observations"]
    warehouse = Warehouse(spark, warehouse_dir)
    with _stage_valid_records(
        text_files.read_csv_records(spark, landing_dir, layout),
        warehouse,
        "observations",
    ) as valid_records:
        return warehouse.table("loaded_observations").replace(valid_records).read()


def _load_csv(records: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Write records directly to ``raw_<name>``, re-reading and filtering the files only if a line is malformed."""
    table = warehouse.table(f"raw_{name}")
    if table.replace_unless(records.drop("file_path"), "ragged"):
        warehouse.table(f"refused_{name}").replace(
            text_files.find_malformed_files(records.limit(0))
        )
        return
    with _stage_valid_records(records, warehouse, name) as valid_records:
        table.replace(valid_records.drop("file_path"))


@contextmanager
def _stage_valid_records(
    records: DataFrame, warehouse: Warehouse, name: str
) -> Iterator[DataFrame]:
    """Yield the records of valid files, using a scratch copy so each file is decompressed and parsed once."""
    with scratch_copy(records) as staged_records:
        yield reject_malformed_files(staged_records, warehouse, name)


def reject_malformed_files(
    records: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Return the CSV records of valid files. Malformed files are logged and listed in ``refused_<name>``."""
    rejected_files = (
        warehouse.table(f"refused_{name}")
        .replace(text_files.find_malformed_files(records))
        .read()
    )
    if count := rejected_files.count():
        log.warning(
            "refused %d files with ragged lines; see refused_%s in %s",
            count,
            name,
            warehouse.path,
        )
        records = records.join(rejected_files, "file_path", "left_anti")
    return records.drop("ragged")


def validate_observation_files(spark: SparkSession, data: Data) -> DataFrame:
    """Report whether each delivered file can be loaded, and the location of its first error."""
    lines = Layers(spark, data).source("observation_lines")
    return text_files.validate_csv_lines(lines, load_layouts()["observations"])


def load_station_file(
    spark: SparkSession, data: Data, layout: FixedWidthLayout | None = None
) -> DataFrame:
    """Parse a fixed-width file, by default the station catalogue, into raw string columns."""
    layout = layout or load_layouts()["stations"]
    return text_files.parse_fixed_width(
        Layers(spark, data).source(layout.lines_table), layout
    )
