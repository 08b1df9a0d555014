"""Tests for loading landed files into raw tables."""

import pytest

from skyledger.crosscheck import build_crosscheck_sql
from skyledger.plans import ingest
from skyledger.sources import text_files
from skyledger.sources.layouts import FixedWidthLayout, load_layouts
from skyledger.sources.tables import create_literal_table
from skyledger.sources.text_files import parse_fixed_width
from skyledger.streaming.deliveries import stream_load_observation_files
from tests.builders import (
    ALDER,
    write_text_file,
    collect_sorted_rows,
    make_station_line,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.messy import generate_messy_tables


def test_loaded_observation_files_match_reference_sql(
    spark, messy, tmp_path, warehouse
):
    files = {}
    for path, _, line in generate_messy_tables()["observation_lines"]:
        files.setdefault(path, []).append(line)
    for path, lines in files.items():
        write_text_file(tmp_path / "observations" / path, lines)
    write_text_file(tmp_path / "observations" / "unfinished.csv.gz.tmp", ["a,b"])

    loaded_df = ingest.load_observation_files(spark, str(tmp_path), warehouse.path)

    assert_same_rows(
        loaded_df, run_sql(build_crosscheck_sql("delivered_readings"), messy)
    )
    assert collect_sorted_rows(
        warehouse.table("refused_observations").read(), "file_path", "ragged_lines"
    ) == [
        ("2024-10-21/short.csv.gz", 2),
        ("2024-10-21/spaces.csv.gz", 1),
    ]


@pytest.mark.parametrize("fields", [9, 40_000, 1_100_000])
def test_rejects_only_the_file_with_too_many_fields(spark, tmp_path, warehouse, fields):
    write_text_file(
        tmp_path / "observations/good.csv.gz", [f"{ALDER},20230105,TMAX,1,,,,"]
    )
    write_text_file(
        tmp_path / "observations/wide.csv.gz",
        [f"{ALDER},20230105,TMAX,2,,,,", "," * (fields - 1)],
    )
    assert collect_sorted_rows(
        ingest.load_observation_files(spark, str(tmp_path), warehouse.path), "value"
    ) == [("1",)]
    assert collect_sorted_rows(
        warehouse.table("refused_observations").read(), "file_path"
    ) == [("wide.csv.gz",)]


@pytest.mark.parametrize("carriage_return", ["", "\r"], ids=["LF", "CRLF"])
def test_batch_loader_stream_and_validator_agree_on_malformed_files(
    spark, tmp_path, monkeypatch, carriage_return
):
    # The unclosed quotes and wrong field counts are intentional.
    valid_line = f"{ALDER},20230105,TMAX,1,,,,0700"
    unclosed_quote_line = f'{ALDER},20230105,TMAX,1,,,,"0700'
    files = {
        "sound.csv.gz": [valid_line],
        "stray.csv.gz": [unclosed_quote_line, *[valid_line] * 5],
        "hidden.csv.gz": [unclosed_quote_line, *[valid_line] * 5, "short,line"],
        "wide.csv.gz": [valid_line, "," * 39_999],
    }
    for name, lines in files.items():
        write_text_file(
            tmp_path / "observations" / name, [line + carriage_return for line in lines]
        )
    monkeypatch.setattr(
        text_files,
        "LARGE_FILE_BYTES",
        (tmp_path / "observations/sound.csv.gz").stat().st_size,
    )
    expected = [
        ("sound.csv.gz", "0700"),
        ("stray.csv.gz", '"0700'),
        *[("stray.csv.gz", "0700")] * 5,
    ]
    for load in (ingest.load_observation_files, stream_load_observation_files):
        assert (
            collect_sorted_rows(
                load(spark, str(tmp_path)), "file_path", "observation_time"
            )
            == expected
        )
    line_rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines)
    ]
    validation_df = ingest.validate_observation_files(
        spark, write_tables(tmp_path / "data", observation_lines=line_rows)
    )
    assert collect_sorted_rows(
        validation_df.filter("status = 'accepted'"), "line_count"
    ) == [(1,), (6,)]


def test_reload_overwrites_raw_tables(spark, tmp_path, warehouse):
    write_text_file(
        tmp_path / "metadata/stations.txt",
        [make_station_line(ALDER, state="NA"), " \t", ALDER],
    )
    write_text_file(tmp_path / "metadata/inventory.txt", [])
    write_text_file(tmp_path / "metadata/countries.txt", ["NA North"])
    write_text_file(
        tmp_path / "observations/good.csv.gz", [f"{ALDER},junk,TMAX,,,,,", ""] * 2
    )
    write_text_file(
        tmp_path / "observations/ragged.csv.gz",
        [f"{ALDER},20230105,TMAX,1,,,,", "cut off"],
    )
    for _ in range(2):
        report_df = ingest.load_raw_tables(spark, str(tmp_path), warehouse.path)
        counts = {
            (table, column): (row_count, non_null_count)
            for table, column, row_count, non_null_count in report_df.collect()
        }
        assert len(counts) == 25
        assert counts["stations", "state"] == (2, 1)
        assert counts["inventory", "element"] == (0, 0)
        assert counts["countries", "country_code"] == (1, 1)
        assert counts["observations", "value"] == (2, 0)


def test_layouts_are_loaded_from_config(spark, tmp_path, warehouse):
    (tmp_path / "layouts.toml").write_text(
        '[states]\nformat = "fixed_width"\nfiles = "metadata/states.txt"\nfields = {code = [1, 2], name = [4, 8]}'
    )
    write_text_file(tmp_path / "metadata/states.txt", ["ÖS Österland"])
    ingest.load_raw_tables(
        spark,
        str(tmp_path),
        warehouse.path,
        load_layouts(str(tmp_path / "layouts.toml")),
    )
    assert collect_sorted_rows(warehouse.table("raw_states").read()) == [
        ("ÖS", "Öster")
    ]


def test_only_configured_null_tokens_are_parsed_as_null(spark):
    lines_df = create_literal_table(
        spark, [("NA",), ("N/A",), ("\tXA",)], "line string"
    )
    assert collect_sorted_rows(
        parse_fixed_width(lines_df, FixedWidthLayout("", {"code": (1, 3)}))
    ) == [("N/A",), ("NA",), ("XA",)]
    layout = FixedWidthLayout("", {"code": (1, 3)}, null_tokens=["N/A"])
    assert collect_sorted_rows(parse_fixed_width(lines_df, layout)) == [
        (None,),
        ("NA",),
        ("XA",),
    ]


def test_layout_rejects_field_end_before_start():
    with pytest.raises(ValueError, match="positions"):
        FixedWidthLayout("", {"code": (3, 2)})
