"""Tests that partition sizes stay bounded as tables grow and that large tables avoid unnecessary shuffles and writes."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from skyledger.keys import READING_KEY, STATION_DAY_KEY
from skyledger.operators import (
    audits,
    faults,
    plausibility,
    prompts,
    responses,
    revisions,
)
from skyledger.operators.joins import BROADCAST_BYTES_CONF, build_key_prefilter
from skyledger.operators.sizing import ROWS_PER_TASK_SETTING, TASK_COLUMN
from skyledger.plans import ingest, live
from skyledger.sources.layouts import load_layouts
from skyledger.sources.text_model import CallPolicy
from tests.builders import Stopped, collect_sorted_rows
from tests.comparison import get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_uniform_readings(spark, num_stations: int) -> DataFrame:
    """Return ten days of constant temperature readings per station, spanning a month boundary."""
    return spark.range(num_stations * 10).selectExpr(
        "concat('S', id div 10) station_id",
        "date_add(date '2023-01-27', int(id % 10)) obs_date",
        "if(id div 10 % 2 = 0, 'TMAX', 'TMIN') element",
        "70 value",
        "true passed_qa",
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def test_fault_example_partition_size_is_bounded(spark, settings):
    settings({ROWS_PER_TASK_SETTING: "1000"})
    examples_df = faults.build_fault_examples(make_uniform_readings(spark, 3000))
    assert max(count_rows_per_partition(examples_df)) < 1500
    assert collect_sorted_rows(examples_df.groupBy("stuck").count()) == [
        (1.0, 6000),
        (2.0, 24_000),
    ]


def test_ingest_writes_valid_files_once_and_rejects_malformed_files(
    spark, warehouse, tmp_path, monkeypatch
):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        written_paths.append(path)
        original_write(writer, path, **options)

    def ingest_file(filename: str, content: bytes) -> None:
        (tmp_path / "observations" / filename).write_bytes(gzip.compress(content))
        ingest.load_raw_tables(
            spark,
            str(tmp_path),
            warehouse.path,
            {"observations": load_layouts()["observations"]},
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    (tmp_path / "observations").mkdir()
    raw_table = warehouse.table("raw_observations")
    rejected_table = warehouse.table("refused_observations")
    valid_rows = [("A", "20230105", "TMAX", "70", None, None, "7", None)]
    ingest_file("A.csv.gz", b"A,20230105,TMAX,70,,,7,\n")
    assert [path.split("/")[-3] for path in written_paths] == [
        "raw_observations",
        "refused_observations",
    ]
    assert (
        collect_sorted_rows(raw_table.read()) == valid_rows
        and rejected_table.read().isEmpty()
    )
    # The malformed line is synthetic test data.
    ingest_file("B.csv.gz", b"B,20230105,TMAX,70,,,7,\nB,20230106\n")
    assert collect_sorted_rows(raw_table.read()) == valid_rows and collect_sorted_rows(
        rejected_table.read()
    ) == [("B.csv.gz", 1, "B")]


def test_compaction_writes_evenly_sized_files(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers").replace(
        spark.range(24_000, numPartitions=24).selectExpr("xxhash64(id) number")
    )
    total_bytes = sum(
        file.stat().st_size for file in Path(warehouse.path).rglob("part-*")
    )
    monkeypatch.setattr("skyledger.sources.warehouse.FILE_BYTES", total_bytes // 8 + 1)
    rows_per_file = [
        row["count"]
        for row in table.compact()
        .read()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert (
        len(rows_per_file) == 8
        and sum(rows_per_file) == 24_000
        and max(rows_per_file) < 3300
    )


def test_compaction_is_idempotent_when_files_shrink(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers").replace(spark.range(24, numPartitions=24))
    total_bytes = sum(
        file.stat().st_size for file in Path(warehouse.path).rglob("part-*")
    )
    monkeypatch.setattr("skyledger.sources.warehouse.FILE_BYTES", total_bytes // 4 + 1)
    assert table.compact().folders() == table.compact().folders()


def test_send_wave_receives_only_current_request_bundle(spark, messy, monkeypatch):
    batch_ids = []

    def capture_and_abort(requests_df, *_):
        batch_ids.extend(row.batch_id for row in requests_df.collect())
        raise Stopped("wave")

    monkeypatch.setattr(prompts, "BUNDLE_SIZE", 3)
    monkeypatch.setattr(live, "send_wave", capture_and_abort)
    with pytest.raises(Stopped):
        live.generate_narratives_live(
            spark, messy, None, policy=CallPolicy(pause_seconds=0), batch_size=5
        )
    assert sorted(batch_ids) == [0, 1, 2]


def test_response_deduplication_and_join_share_one_shuffle(spark, settings):
    settings(NO_BROADCAST)
    station_days_df = make_uniform_readings(spark, 3).select(*STATION_DAY_KEY)
    items_df = station_days_df.crossJoin(spark.range(2).hint("broadcast")).selectExpr(
        "station_id",
        "string(obs_date) obs_date",
        "id call_id",
        "1 item_no",
        "timestamp_seconds(id) called_at",
        "concat('text ', id) narrative",
        "string(null) defect",
    )
    accepted_df = responses.get_accepted_daily_items(items_df).join(
        station_days_df, STATION_DAY_KEY, "left_semi"
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput.*narrative#", get_physical_plan(accepted_df)
            )
        )
        == 1
    )
    assert [row.narrative for row in accepted_df.collect()] == ["text 0"] * 30


def test_flatline_run_partition_size_is_bounded(spark, settings):
    settings({ROWS_PER_TASK_SETTING: "1000"})
    runs_df = plausibility.find_flatline_runs(
        make_uniform_readings(spark, 3000).withColumn(
            "value_converted", F.col("value") / 10
        )
    )
    assert max(count_rows_per_partition(runs_df)) < 150
    assert collect_sorted_rows(runs_df.groupBy("run_days", "stuck_value").count()) == [
        (10, 7.0, 3000)
    ]


def test_latest_readings_are_selected_and_written_in_one_shuffle(
    spark, warehouse, settings, monkeypatch
):
    settings({ROWS_PER_TASK_SETTING: "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    null_flags = dict.fromkeys(("mflag", "qflag", "sflag"), F.lit(None).cast("string"))
    versions_df = (
        make_uniform_readings(spark, 300)
        .withColumns(null_flags)
        .withColumn("landed_at", F.explode(F.lit([1, 2])))
    )
    table = warehouse.table("current_observations").replace_reduced(
        versions_df,
        STATION_DAY_KEY,
        lambda df: revisions.get_latest_readings(df, divided_by=[TASK_COLUMN]),
    )
    assert [plan.count(") Exchange") for plan in plans] == [1]
    assert len(table.read().inputFiles()) == 6
    assert collect_sorted_rows(table.read().groupBy("landed_at").count()) == [(2, 3000)]


def test_prefilter_prunes_stored_rows_when_keys_exceed_broadcast_limit(spark, settings):
    settings({BROADCAST_BYTES_CONF: "50000"})
    stored_df = make_uniform_readings(spark, 1000).withColumn(
        "station_id", F.nullif(F.col("station_id"), F.lit("S0"))
    )
    batch_df = stored_df.filter("obs_date = '2023-02-01'")
    filtered_df = build_key_prefilter(batch_df, READING_KEY)(stored_df)
    assert batch_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 1500


def test_passed_readings_are_not_sorted_or_aggregated_before_join(spark, settings):
    settings(NO_BROADCAST | {ROWS_PER_TASK_SETTING: "100"})
    passed_df = make_uniform_readings(spark, 300).withColumn(
        "value", F.explode(F.lit([70, 80]))
    )
    flagged_df = make_uniform_readings(spark, 302).filter("obs_date = '2023-02-01'")
    joined_df = audits.with_passed_value(flagged_df, passed_df)
    plan_below_join = (
        get_physical_plan(joined_df)
        .partition("\n\n")[0]
        .partition("ShuffledHashJoin")[2]
    )
    assert plan_below_join and "Sort" not in plan_below_join
    assert "Aggregate" not in plan_below_join.partition("Range")[0]
    assert dict(joined_df.groupBy("passed_value").count().collect()) == {
        80: 300,
        None: 2,
    }
