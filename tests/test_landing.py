"""Tests for landing source files from the input tables and from a remote archive."""

import csv
import gzip
import io
import urllib.request
from datetime import date

import pyarrow.fs
import pytest

from skyledger.plans import ingest
from skyledger.plans.landing import (
    DownloadsFailed,
    download_source_files,
    land_source_files,
)
from skyledger.sources import named_files
from skyledger.sources.layouts import CsvLayout, FixedWidthLayout
from tests.builders import (
    ALDER,
    BIRCH,
    CEDAR,
    DEFAULT_LANDED_AT,
    read_folder_contents,
    write_text_file,
    make_reading,
    collect_sorted_rows,
    write_tables,
)

DAY = date(2023, 1, 5)


def test_landed_files_match_input_tables(spark, tmp_path):
    readings = [
        make_reading(ALDER, DAY, "TMAX", 'say "1,5"'),
        make_reading(ALDER, "junk", None, " 7"),
    ] * 2
    data_dir = write_tables(
        tmp_path / "data",
        observations=[
            *readings,
            make_reading(CEDAR, DAY, "TMAX", 1),
            make_reading(ALDER.lower(), DAY, "TMAX", 1),
        ],
        country_lines=[
            (900_000, "XC Last"),
            (5, ""),
            (-3, "XA Ñandia"),
            (100_001, "XB Middle"),
        ],
    )
    report_df = land_source_files(spark, data_dir, str(tmp_path / "landing"))
    files = read_folder_contents(tmp_path / "landing")

    assert collect_sorted_rows(report_df) == [
        ("metadata/countries.txt", "fetch", 4),
        ("metadata/inventory.txt", "fetch", 3),
        ("metadata/stations.txt", "fetch", 2),
        (f"observations/{ALDER}.csv.gz", "fetch", 4),
        (f"observations/{BIRCH}.csv.gz", "fetch", 0),
    ]
    assert sorted(files) == [row[0] for row in collect_sorted_rows(report_df)]
    assert (
        files["metadata/countries.txt"].decode() == "XA Ñandia\n\nXB Middle\nXC Last\n"
    )
    assert gzip.decompress(files[f"observations/{BIRCH}.csv.gz"]) == b""
    lines = gzip.decompress(files[f"observations/{ALDER}.csv.gz"]).decode().splitlines()
    assert sorted(csv.reader(lines)) == sorted(
        [field or "" for field in row[:8]] for row in readings
    )


def test_landing_writes_only_missing_files(spark, tmp_path):
    listed_paths = [
        "metadata/stations.txt",
        f"observations/{BIRCH}.csv.gz.tmp",
        f"observations/{BIRCH.lower()}.csv.gz",
    ]
    data_dir = write_tables(
        tmp_path / "data",
        landed_files=[(path, 0, DEFAULT_LANDED_AT) for path in listed_paths],
    )
    landing_dir = tmp_path / "landing"
    write_text_file(
        landing_dir / f"observations/{ALDER}.csv.gz", ["from an earlier run"]
    )
    write_text_file(landing_dir / f"observations/{BIRCH}.csv.gz.tmp", ["broken off"])
    files_before = read_folder_contents(landing_dir)

    first_report_df = land_source_files(spark, data_dir, str(landing_dir))
    files_after = read_folder_contents(landing_dir)
    second_report_df = land_source_files(spark, data_dir, str(landing_dir))

    expected_paths = {
        "metadata/countries.txt",
        "metadata/inventory.txt",
        f"observations/{BIRCH}.csv.gz",
    }
    assert (
        {path for path, action, _ in first_report_df.collect() if action == "fetch"}
        == expected_paths
        == set(files_after) - set(files_before)
    )
    assert files_before.items() <= files_after.items()
    assert set(collect_sorted_rows(second_report_df, "action", "record_count")) == {
        ("skip", None)
    }
    assert read_folder_contents(landing_dir) == files_after


def test_station_ids_with_special_characters_round_trip_without_path_traversal(
    spark, tmp_path, warehouse
):
    station_ids = [
        "../../escape",
        "a/b",
        "_hidden",
        ".hidden",
        "a:b",
        "a*[b]",
        "%41",
        "A",
        "padded ",
        "Ñu",
        "a+b",
    ]
    data_dir = write_tables(
        tmp_path / "data",
        target_stations=[("Town", station_id) for station_id in station_ids],
        observations=[
            make_reading(station_id, DAY, "TMAX", 1) for station_id in station_ids
        ],
    )
    landing_dir = tmp_path / "deep" / "landing zone"
    land_source_files(spark, data_dir, str(landing_dir))
    assert (
        len(list((landing_dir / "observations").glob("*.csv.gz")))
        == len(station_ids)
        == len(read_folder_contents(tmp_path / "deep")) - 3
    )
    loaded_df = ingest.load_observation_files(spark, str(landing_dir), warehouse.path)
    assert collect_sorted_rows(loaded_df, "station_id") == sorted(
        (station_id,) for station_id in station_ids
    )


def test_large_file_is_compressed_in_chunks_and_preserves_line_order(spark, tmp_path):
    lines_df = spark.range(250_000, numPartitions=7).selectExpr(
        "'big.gz' file_path", "id line_no", "string(id) line"
    )
    chunks_df = named_files.build_ordered_chunks(lines_df)
    for _ in range(2):
        written_df = named_files.write_files(
            lines_df.select("file_path").distinct(), chunks_df, f"file:{tmp_path}"
        )
        assert written_df.collect() == [("big.gz", 250_000)]
    assert chunks_df.count() > 3
    assert gzip.decompress(read_folder_contents(tmp_path).pop("big.gz")).split() == [
        b"%d" % n for n in range(250_000)
    ]


def test_download_continues_after_failure_and_rerun_fetches_only_missing_files(
    spark, tmp_path
):
    layouts = {
        "countries": FixedWidthLayout(
            "metadata/countries.txt", {}, remote="all-countries.txt"
        ),
        "observations": CsvLayout("observations/*.csv.gz", [], remote="readings/*.gz"),
    }
    data_dir = write_tables(
        tmp_path / "data",
        target_stations=[("A", ALDER), ("B", ALDER), ("C", "a b#"), ("D", None)],
    )
    archive_dir = tmp_path / "archive"
    landing_dir = tmp_path / "landing"
    for name in ("all-countries.txt", "readings/a b#.gz", f"readings/{CEDAR}.gz"):
        write_text_file(archive_dir / name, [name])

    with pytest.raises(DownloadsFailed) as exc_info:
        download_source_files(
            spark, data_dir, archive_dir.as_uri(), str(landing_dir), layouts
        )
    assert collect_sorted_rows(exc_info.value.failures, "file_path") == [
        (f"observations/{ALDER}.csv.gz",)
    ]
    files_before = read_folder_contents(landing_dir)
    assert set(files_before.values()) == {
        read_folder_contents(archive_dir)[name]
        for name in ("all-countries.txt", "readings/a b#.gz")
    }

    write_text_file(archive_dir / f"readings/{ALDER}.gz", ["late"])
    write_text_file(archive_dir / "all-countries.txt", ["changed since"])
    late_content = read_folder_contents(archive_dir)[f"readings/{ALDER}.gz"]
    assert collect_sorted_rows(
        download_source_files(
            spark, data_dir, archive_dir.as_uri(), str(landing_dir), layouts
        )
    ) == [
        ("metadata/countries.txt", "skip", None),
        (f"observations/{ALDER}.csv.gz", "fetch", len(late_content)),
        ("observations/a b#.csv.gz", "skip", None),
    ]
    assert read_folder_contents(landing_dir) == files_before | {
        f"observations/{ALDER}.csv.gz": late_content
    }


def test_truncated_download_leaves_no_file_at_target_path(tmp_path, monkeypatch):
    class TruncatedResponse(io.BytesIO):
        headers = {"Content-Length": "100"}

    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: TruncatedResponse(b"half")
    )
    result = named_files._download(
        pyarrow.fs.LocalFileSystem(), "https://archive.example/a", str(tmp_path / "a")
    )
    assert result == {"error_text": "the transfer broke off after 4 bytes"}
    assert not (tmp_path / "a").exists()


def test_raises_when_local_directory_is_not_shared_with_executors(spark, tmp_path):
    file_status_df = named_files.with_file_exists(
        spark.sql("SELECT 'a.txt' AS file_path"), f"file:{tmp_path}/landing"
    )
    (tmp_path / "landing").rmdir()
    with pytest.raises(Exception, match="not shared with the executors"):
        file_status_df.collect()
