"""Builders for small input tables. All stations, readings and texts in the tests are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.tables import SCHEMAS

ELEMENTS = [
    ("TMAX", 10, "celsius", "High"),
    ("TMIN", 10, "celsius", "Low"),
    ("TAVG", 10, "celsius", "Mean"),
    ("PRCP", 10, "mm", "Rain"),
    ("SNOW", 1, "mm", "Snow"),
    ("SNWD", 1, "mm", "Depth"),
    ("AWND", 10, "m/s", "Wind"),
]
ALDER = "XAA00000001"
BIRCH = "XAA00000002"
CEDAR = "XBA00000003"
DEFAULT_LANDED_AT = datetime(2024, 4, 1)


class Stopped(Exception):
    """Raised to simulate a job failure."""


def make_reading(
    station_id,
    day,
    element,
    value,
    m_flag=None,
    q_flag=None,
    s_flag=None,
    landed=DEFAULT_LANDED_AT,
) -> tuple:
    """Build an ``observations`` row."""
    date_str = day.strftime("%Y%m%d") if isinstance(day, date) else day
    return (
        station_id,
        date_str,
        element,
        None if value is None else str(value),
        m_flag,
        q_flag,
        s_flag,
        None,
        landed,
    )


def make_station_line(
    station_id,
    latitude="10.0",
    longitude="20.0",
    elevation="5.0",
    name="FIELD",
    state="",
) -> str:
    """Build a fixed-width station catalog line."""
    return f"{station_id:<11} {latitude:>8} {longitude:>9} {elevation:>6} {state:<2} {name:<30}"


def make_inventory_line(station_id, element, first_year=2000, last_year=2025) -> str:
    """Build a fixed-width inventory line."""
    return f"{station_id:<11} {'10.0':>8} {'20.0':>9} {element:<4} {first_year:>4} {last_year:>4}"


def make_item(station_id, day, narrative="Fine.") -> dict:
    """Build one item of an LLM response."""
    return {"station_id": station_id, "obs_date": day, "narrative": narrative}


def make_call(
    call_id, keys, response, at=None, run=1, model="writer", error=None
) -> tuple:
    """Build a ``narrative_calls`` row. A list response is serialized as JSON."""
    request_keys = [key and {"station_id": key[0], "obs_date": key[1]} for key in keys]
    response_text = json.dumps(response) if isinstance(response, list) else response
    return (
        call_id,
        run,
        model,
        at or datetime(2024, 6, 1),
        request_keys,
        error,
        response_text,
    )


def write_rows(path: Path, table_name: str, rows: Sequence) -> None:
    """Write input table rows as one Parquet file. Plain strings are paired with their line numbers."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        (line_number, row) if isinstance(row, str) else row
        for line_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in records], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Sequence | None) -> str:
    """Write all input tables, using defaults for those not given and skipping those set to None."""
    defaults = {
        "element_config": ELEMENTS,
        "target_stations": [("Alderton", ALDER), ("Birchwood", BIRCH)],
        "station_lines": [
            make_station_line(ALDER, name="ALDER FIELD"),
            make_station_line(BIRCH, name="BIRCH HILL"),
        ],
        "inventory_lines": [
            make_inventory_line(*pair)
            for pair in ((ALDER, "TMAX"), (ALDER, "PRCP"), (BIRCH, "TMAX"))
        ],
    }
    for name in SCHEMAS:
        rows = (defaults | tables).get(name, [])
        if rows is not None:
            write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def write_text_file(path: Path, lines: list[str]) -> None:
    """Write a text file, gzip-compressed if the path ends in ``.gz``."""
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
