"""Tests for atomic table writes and shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger import DateWindow
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import merging
from skyledger.plans.maintenance import compact_stored_tables, compact_table
from skyledger.sources import warehouse as storage
from skyledger.sources import workspace
from skyledger.sources.filesystem import Folder
from skyledger.sources.tables import create_literal_table
from tests.builders import Stopped, read_folder_contents, collect_sorted_rows
from tests.comparison import get_physical_plan

JANUARY, FEBRUARY, MARCH = (date(2023, month, 15) for month in (1, 2, 3))


@pytest.fixture
def days(spark):
    return lambda *rows: create_literal_table(
        spark, rows, "station_id string, obs_date date, tmax int"
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("daily_weather")


def test_missing_table_differs_from_empty_table(table, days):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(days()).read().dtypes == days().dtypes


def test_replacing_table_from_itself_preserves_reader_snapshot(table, days):
    snapshot_df = table.replace(days(("a", JANUARY, 1))).read()
    table.replace(snapshot_df.withColumn("tmax", F.col("tmax") + 1))
    assert collect_sorted_rows(snapshot_df) == [("a", JANUARY, 1)]
    assert collect_sorted_rows(table.read()) == [("a", JANUARY, 2)]


def test_interrupted_write_leaves_table_unchanged_and_orphan_folder_listed(
    table, days, stop_at
):
    table.replace(days(("a", JANUARY, 1)), batch=1)
    stop_at("daily_weather")
    with pytest.raises(Stopped):
        table.append(days(("b", JANUARY, 2)), batch=2)
    assert (collect_sorted_rows(table.read()), table.last_batch()) == (
        [("a", JANUARY, 1)],
        1,
    )
    assert len(table.unused_folders()) == 1
    assert not set(table.unused_folders()) & set(table.folders())


def test_schema_change_requires_full_overwrite(table, days):
    extra_column_df = days(("a", FEBRUARY, 1)).withColumn("tmin", F.lit(0))
    table.replace(days(("a", JANUARY, 1)))
    with pytest.raises(ValueError, match="other columns"):
        table.append(extra_column_df)
    assert table.replace(extra_column_df).read().columns == extra_column_df.columns


def test_read_window_prunes_partitions(table, days):
    table.replace(
        days(
            ("a", JANUARY, 1),
            ("a", FEBRUARY, 2),
            ("a", date(2023, 2, 16), 3),
            ("a", MARCH, 4),
        )
    )
    window_df = table.read_window(DateWindow(date(2023, 2, 1), FEBRUARY))
    assert collect_sorted_rows(window_df) == [("a", FEBRUARY, 2)]
    assert all("obs_month=202302" in path for path in window_df.inputFiles())


def test_upsert_does_not_rewrite_unaffected_partitions(table, days):
    january_dir, _ = table.replace(
        days(("a", JANUARY, 1), ("a", FEBRUARY, 2), (None, FEBRUARY, 3))
    ).folders()
    for _ in range(2):
        table.amend(
            days((None, FEBRUARY, None), ("a", MARCH, 5)), ["station_id", "obs_date"]
        )
    assert collect_sorted_rows(table.read()) == [
        (None, FEBRUARY, None),
        ("a", JANUARY, 1),
        ("a", FEBRUARY, 2),
        ("a", MARCH, 5),
    ]
    assert january_dir in table.folders()


def test_insert_missing_rows_does_not_update_existing_rows(table, days):
    merging.insert_missing_rows(
        table, days(("a", JANUARY, 1)), ["station_id", "obs_date"]
    )
    merging.insert_missing_rows(
        table, days(("a", JANUARY, 9), ("b", JANUARY, 2)), ["station_id", "obs_date"]
    )
    assert collect_sorted_rows(table.read()) == [("a", JANUARY, 1), ("b", JANUARY, 2)]


def test_overwrite_days_handles_emptied_and_partial_partitions(table, days):
    table.replace(
        days(
            ("a", JANUARY, 1),
            ("a", date(2023, 1, 16), 2),
            ("a", FEBRUARY, 3),
            ("a", MARCH, 4),
        )
    )
    replacement_df = days(("b", JANUARY, 8), ("b", date(2023, 1, 20), 9))
    merging.overwrite_days(
        table, replacement_df, DateWindow.parse("2023-01-16..2023-02-28")
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", JANUARY, 1),
        ("a", MARCH, 4),
        ("b", date(2023, 1, 20), 9),
    ]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"


def make_fake_session(master: str, conf: dict):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_scratch_path(cluster_session, "landing").startswith(
        "hdfs:///shared/landing-"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        workspace.get_checkpoint_dir(make_fake_session("local[2]", {}))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_session("yarn", {}))


def test_compaction_preserves_appended_rows_and_last_batch_id(spark, warehouse, days):
    table = warehouse.table("notes")
    for batch_id in range(9):
        assert (
            table.append(days(("a", JANUARY, batch_id)), batch_id).last_batch()
            == batch_id
        )
    folders_before = table.folders()
    assert collect_sorted_rows(compact_table(spark, warehouse.path, "notes")) == [
        (folder,) for folder in sorted(folders_before)
    ]
    assert (len(table.read().inputFiles()), table.last_batch()) == (1, 8)
    assert collect_sorted_rows(table.read(), "tmax") == [
        (batch_id,) for batch_id in range(9)
    ]


@pytest.fixture
def large(spark, table):
    """Return a table with daily rows for 2,000 stations over one quarter."""
    date_expr = "date_add(date '2023-01-01', int(id div 2000)) obs_date"
    return table.replace(
        spark.range(180_000).selectExpr(
            "concat('s', id % 2000) station_id", date_expr, "hash(id) % 999 tmax"
        )
    )


def get_warehouse_size_bytes(warehouse) -> int:
    return sum(map(len, read_folder_contents(Path(warehouse.path)).values()))


def test_upserting_late_rows_has_low_write_amplification(warehouse, large, days):
    folders_before = large.folders()
    bytes_before = get_warehouse_size_bytes(warehouse)
    late_rows = [("s7", day, 1000) for day in (JANUARY, FEBRUARY, MARCH)] + [
        ("t", MARCH, 1001)
    ]
    merging.upsert_daily_rows(large, days(*late_rows, ("s8", MARCH, -1000)))
    assert (
        set(folders_before) < set(large.folders())
        and get_warehouse_size_bytes(warehouse) < 1.05 * bytes_before
    )
    assert (
        collect_sorted_rows(large.read().filter("abs(tmax) >= 1000")),
        large.read().count(),
    ) == (late_rows, 180_001)
    assert large.held()[0].count() == 180_000 + len(late_rows)


def test_merge_target_uses_predicate_pushdown_and_is_not_shuffled(
    large, days, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    _, target_df = merging.prepare_merge_inputs(
        large, days(("s7", MARCH, 0)), STATION_DAY_KEY
    )
    assert "EqualTo(station_id,s7)" in get_physical_plan(
        target_df
    ) and "hashpartitioning" not in get_physical_plan(target_df)
    assert target_df.count() == len(target_df.inputFiles()) == 1


def test_wide_table_upsert_does_not_hang_in_query_planning(spark, table):
    def make_wide_df(value):
        metric_exprs = (f"id + {value} AS metric_{i}" for i in range(60))
        return spark.range(1).selectExpr(
            "'a' station_id", "date '2023-01-01' obs_date", *metric_exprs
        )

    table.replace(make_wide_df(1))
    assert collect_sorted_rows(
        merging.upsert_daily_rows(table, make_wide_df(2)).read()
    ) == collect_sorted_rows(make_wide_df(2))


def test_latest_upsert_wins_and_exceeding_amendment_limit_triggers_compaction(
    large, days, monkeypatch
):
    monkeypatch.setattr(storage, "MOST_AMENDMENTS", 2)
    folder_counts = []
    for value in (1002, 1000, 1001):
        large.amend(days(("s7", MARCH, value), (None, MARCH, value)), STATION_DAY_KEY)
        assert collect_sorted_rows(
            large.read().filter("tmax >= 1000"), "station_id", "tmax"
        ) == [(None, value), ("s7", value)]
        folder_counts.append(len(large.folders()))
    assert folder_counts == [4, 5, 3]


def test_compaction_removes_superseded_rows_after_interruption_and_is_idempotent(
    spark, warehouse, large, days, stop_at
):
    january_dir, february_dir, _ = large.folders()
    large.amend(days(("s7", MARCH, 1000)), STATION_DAY_KEY)
    for station in "abc":
        warehouse.table("narratives").append(days((station, JANUARY, 0)))
    stop_at("daily_weather")
    with pytest.raises(Stopped):
        compact_stored_tables(spark, warehouse.path)
    assert large.read().count() == 180_000

    report_df = compact_stored_tables(spark, warehouse.path)
    assert collect_sorted_rows(
        report_df,
        "table_name",
        "row_count",
        "stations",
        "held_before",
        "held_after",
        "files_after",
    ) == [
        ("daily_weather", 56_000, 2000, 56_000, 56_000, 3),
        ("daily_weather", 62_000, 2000, 62_000, 62_000, 3),
        ("daily_weather", 62_000, 2000, 124_001, 62_000, 3),
        ("narratives", 3, 3, 3, 3, 1),
    ]
    assert {january_dir, february_dir} < set(large.folders())
    assert collect_sorted_rows(large.read().filter("tmax = 1000")) == [
        ("s7", MARCH, 1000)
    ]
    files_before_rerun = read_folder_contents(Path(warehouse.path))
    compact_stored_tables(spark, warehouse.path)
    assert read_folder_contents(Path(warehouse.path)) == files_before_rerun


def test_folders_from_other_runs_are_listed_but_not_removed(spark, warehouse, days):
    table = warehouse.table("notes").replace(days()).replace(days(("a", JANUARY, 1)))
    other_run_dir = Path(warehouse.path, "notes/data/earlier")
    other_run_dir.mkdir()
    assert (
        table.remove_superseded() == table.unused_folders() == [f"file:{other_run_dir}"]
    )
    assert (
        not Folder(spark, warehouse.path).remove_own("notes")
        and table.read().count() == 1
    )
