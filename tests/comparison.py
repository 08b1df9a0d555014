"""Helpers for comparing job output with DuckDB reference results and inspecting query plans."""

from __future__ import annotations

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def sample_data(size: str) -> str:
    """Return the sample data directory for ``size``, skipping the test if ``TEST_DATA_DIR`` is unset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect`` it includes the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
