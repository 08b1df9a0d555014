"""Declarative data quality tests and audits of the input data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.keys import READING_KEY, STATION_DAY_KEY
from skyledger.operators import assertions, audits
from skyledger.operators.staging import stage_observations, cast_observations
from skyledger.operators.stations import find_target_list_problems
from skyledger.plans.layers import Layers
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import Warehouse
from skyledger.window import DEFAULT_WINDOW, DateWindow

log = logging.getLogger(__name__)

STANDARD_SUITE = Path(__file__).parent / "suites" / "standard.toml"
EXTENDED_SUITE = STANDARD_SUITE.with_stem("extended")


class DataTestsFailed(Exception):
    """Raised when data tests fail. ``report`` holds the full report, which has already been stored."""

    def __init__(self, failed: Sequence[str], report: DataFrame) -> None:
        super().__init__(f"data tests failed: {', '.join(failed)}")
        self.failed = failed
        self.report = report


def run_data_tests(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Run the standard suite on the staged and daily tables and report failures per test."""
    return run_configured_tests(
        spark, data, warehouse_dir, window, strict, STANDARD_SUITE
    )


def run_configured_tests(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    strict: bool = False,
    suite_file: str | Path = EXTENDED_SUITE,
) -> DataFrame:
    """Run the data tests defined in a TOML file and report failures per test.

    The default extended suite is stricter than the standard one and demonstrates every test type.
    """
    layers = Layers(spark, data, window)
    return record_data_tests(
        layers, layers.daily, Warehouse(spark, warehouse_dir), strict, suite_file
    )


def record_data_tests(
    layers: Layers,
    daily_df: DataFrame,
    warehouse: Warehouse,
    strict: bool,
    suite_file: str | Path,
) -> DataFrame:
    """Run the suite and store the report as ``data_tests``. Failures are logged, or raised if ``strict``."""
    tables = layers.views() | {
        "target_stations": layers.target_list,
        "daily_weather": daily_df,
    }
    tests = list(assertions.load_suite(suite_file).values())
    report = (
        warehouse.table("data_tests")
        .replace(assertions.run_tests(tests, tables))
        .read()
    )
    if failed_tests := sorted(
        row.test_name for row in report.filter(F.col("status") == "fail").collect()
    ):
        error = DataTestsFailed(failed_tests, report)
        if strict:
            raise error
        log.warning("%s", error)
    return report


def failing_observation_rows(
    spark: SparkSession,
    data: Data,
    window: DateWindow = DEFAULT_WINDOW,
    suite_file: str | Path = STANDARD_SUITE,
) -> DataFrame:
    """Return the staged readings that fail the suite, with one row per reading and failed test."""
    tests = [
        test
        for test in assertions.load_suite(suite_file).values()
        if test.table == "stage_observations"
    ]
    failing_rows = assertions.find_failing_rows(
        Layers(spark, data, window).staged, tests
    )
    return failing_rows.select("test_name", *READING_KEY, "value")


def tmax_out_of_range(
    spark: SparkSession,
    data: Data,
    window: DateWindow = DEFAULT_WINDOW,
    suite_file: str | Path = STANDARD_SUITE,
) -> DataFrame:
    """Return the published days whose maximum temperature is outside the accepted range."""
    layers = Layers(spark, data, window)
    failing_rows = layers.day_values_of("tmax").filter(
        assertions.load_suite(suite_file)["daily_tmax_range"].fails_when
    )
    return failing_rows.join(layers.targets, "station_id").select(
        *STATION_DAY_KEY, "city", "tmax"
    )


def tmax_below_tmin(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the published days whose maximum temperature is below their minimum."""
    daily_df = Layers(spark, data, window).day_values_of("tmax", "tmin")
    return daily_df.filter(F.col("tmax") < F.col("tmin")).select(
        *STATION_DAY_KEY, "tmax", "tmin"
    )


def check_target_list(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find entries in the manually maintained lists that would cause duplicate, missing or blank published rows.

    Pass inputs with a ``lists_dir`` to validate edited CSV lists before they are used. An invalid
    element list raises an error instead of being reported.
    """
    layers = Layers(spark, data, window)
    return find_target_list_problems(
        layers.target_list, layers.stations, layers.expected
    )


def duplicate_stations(spark: SparkSession, data: Data) -> DataFrame:
    """Find ids that the catalogue holds more than once, and whether their lines disagree."""
    return audits.find_duplicate_stations(Layers(spark, data).stations)


def duplicate_observation_keys(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find readings delivered more than once, which the daily table merges without a word."""
    return audits.find_duplicate_readings(Layers(spark, data, window).staged)


def missing_value_audit(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report per element why raw values became null and whether any missing-value sentinels remain."""
    raw_readings = Layers(spark, data).source("observations")
    return audits.missing_value_audit(
        stage_observations(raw_readings, window, F.col("value").alias("raw_value"))
    )


def reconcile_raw_rows(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count all raw readings by outcome: included in the daily table, or excluded with a reason."""
    layers = Layers(spark, data, window)
    return audits.count_row_outcomes(
        cast_observations(layers.source("observations")),
        layers.targets,
        layers.elements,
        window,
    )


def misspelt_keys(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find readings dropped only because their station or element key is padded or lowercase."""
    layers = Layers(spark, data, window)
    return audits.find_unnormalized_keys(layers.staged, layers.targets, layers.elements)


def flag_rates(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the rates of flagged and trace readings by element and feed."""
    return audits.flag_rates(Layers(spark, data, window).staged)
