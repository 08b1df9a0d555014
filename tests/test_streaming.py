"""Tests that streaming results match batch results regardless of file splits and restarts."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.crosscheck import build_crosscheck_sql
from skyledger.plans.publish import build_quality_summary
from skyledger.streaming import answers, readings
from skyledger.streaming.files import Pace
from tests.builders import (
    ALDER,
    BIRCH,
    CEDAR,
    make_reading,
    collect_sorted_rows,
    write_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.messy import generate_messy_tables

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


def test_response_stream_matches_batch_across_files_and_restart(
    spark, messy, tmp_path, warehouse, stop_at
):
    tables = generate_messy_tables()
    call_log = sorted(tables["narrative_calls"], key=lambda call: (call[3], call[0]))
    data_dir = write_tables(tmp_path / "data", **(tables | {"narrative_calls": None}))
    calls_dir = tmp_path / "data" / "narrative_calls.parquet"

    write_rows(calls_dir / "early.parquet", "narrative_calls", call_log[:40])
    answers.stream_ingest_responses(spark, data_dir, warehouse.path)
    write_rows(calls_dir / "late.parquet", "narrative_calls", call_log[40:])
    stop_at("narratives")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        answers.stream_ingest_responses(spark, data_dir, warehouse.path)

    stored_df = answers.stream_ingest_responses(spark, data_dir, warehouse.path)
    assert_same_rows(
        stored_df, run_sql(build_crosscheck_sql("stream_ingest_responses"), messy)
    )
    discarded_count = sum(
        run_sql(build_crosscheck_sql("batch_metrics"), messy)["discarded"].to_pylist()
    )
    assert warehouse.table("rejected_items").read().count() == discarded_count


def test_station_outage_opens_persists_across_restart_and_closes(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data", observations=None)
    start = datetime(2023, 3, 1)
    timeout = timedelta(days=35)

    def process_arrivals(file_stem, *arrivals):
        rows = [
            make_reading(station, None, None, None, landed=landed_at)
            for station, landed_at in arrivals
        ]
        write_rows(
            tmp_path / "data" / "observations.parquet" / f"{file_stem}.parquet",
            "observations",
            rows,
        )
        return collect_sorted_rows(
            readings.stream_station_silences(spark, data_dir, warehouse.path)
        )

    assert (
        process_arrivals("a", (ALDER, start), (BIRCH, start), (BIRCH, start + timeout))
        == []
    )
    assert process_arrivals(
        "b", (CEDAR, start + timeout + timedelta(microseconds=1))
    ) == [(ALDER, start, None)]
    assert process_arrivals("c", (ALDER, start + 2 * timeout)) == [
        (ALDER, start, start + 2 * timeout)
    ]


@pytest.mark.usefixtures("either_upkeep")
def test_interleaved_batch_and_streaming_runs_do_not_interfere(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data", observations=None)
    for i, stations in enumerate([[ALDER, ALDER, BIRCH], [ALDER]]):
        flagged_rows = [
            make_reading(station, "20230105", "TMAX", 1, q_flag="X")
            for station in stations
        ]
        write_rows(
            tmp_path / f"data/observations.parquet/{i}.parquet",
            "observations",
            flagged_rows,
        )
        batch_df = build_quality_summary(spark, data_dir, warehouse.path)
        streamed_df = readings.stream_quality_summary(spark, data_dir, warehouse.path)
        assert (
            collect_sorted_rows(streamed_df, "flagged_rows")
            == collect_sorted_rows(batch_df, "flagged_rows")
            == [(1,), (2 + i,)]
        )


def test_empty_source_directory_produces_empty_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, observations=None)
    (tmp_path / "observations.parquet").mkdir()
    assert readings.stream_daily_weather(spark, data_dir).isEmpty()
