"""Schemas and readers for the input tables. Each is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.filesystem import Folder
from skyledger.sources.formats import STRICT_CSV_READ_OPTIONS

_LINE_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "observations": (
        "station_id string, observation_date string, element string, value string, m_flag string,"
        " q_flag string, s_flag string, observation_time string, landed_at timestamp_ntz"
    ),
    "observation_lines": f"file_path string, {_LINE_SCHEMA}",
    "station_lines": _LINE_SCHEMA,
    "inventory_lines": _LINE_SCHEMA,
    "country_lines": _LINE_SCHEMA,
    "target_stations": "city string, station_id string",
    "element_config": "element string, scale_divisor int, unit string, description string",
    "landed_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "narratives": (
        "station_id string, obs_date date, narrative string, model_name string,"
        " generated_at timestamp_ntz"
    ),
    "narrative_drafts": "station_id string, obs_date date, narrative string",
    "narrative_calls": (
        "call_id bigint, run_id bigint, model_name string, called_at timestamp_ntz,"
        " sent_keys array<struct<station_id: string, obs_date: string>>, error_text string,"
        " response_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named input table exists in ``data_dir``."""
    return Folder(spark, data_dir).exists(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_with_header(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV with an input table's declared schema, failing on a mismatched header or malformed field."""
    return (
        spark.read.schema(SCHEMAS[name])
        .options(**STRICT_CSV_READ_OPTIONS)
        .csv(str(path))
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame embedded in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
