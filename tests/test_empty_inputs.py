"""Tests that jobs handle empty input tables and lists without failing or returning spurious rows."""

import inspect

import pytest

from skyledger.cli import discover_jobs
from skyledger.sources.tables import SCHEMAS
from tests.builders import write_tables

EMPTY_INPUT_ROW_COUNTS = {
    "land_source_files": 3,
    "run_data_tests": 12,
    "run_configured_tests": 17,
    "verify_parity": 1,
}


def requires_only_spark_and_data(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data",
    ]


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("nothing"), **{name: [] for name in SCHEMAS}
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if requires_only_spark_and_data(job)
    ],
)
def test_job_handles_empty_inputs(spark, nothing, name):
    assert len(
        discover_jobs()[name](spark, nothing).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
