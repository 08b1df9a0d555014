"""Tests that in-place table updates match a full rebuild, including after an interrupted run."""

from datetime import date

import pytest

from skyledger import DateWindow
from skyledger.crosscheck import build_crosscheck_sql
from skyledger.plans import maintenance, publish
from skyledger.sources.tables import SCHEMAS, create_literal_table
from tests.builders import (
    ALDER,
    BIRCH,
    CEDAR,
    Stopped,
    make_inventory_line,
    make_reading,
    collect_sorted_rows,
    make_station_line,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

JANUARY, FEBRUARY, MARCH = (date(2023, month, 15) for month in (1, 2, 3))


@pytest.mark.usefixtures("either_upkeep")
def test_incremental_merges_insert_rows_fill_nulls_and_keep_max_values(
    spark, tmp_path, warehouse
):
    loads = [
        [
            make_reading(ALDER, FEBRUARY, "TMAX", 50),
            make_reading(BIRCH, FEBRUARY, "TMAX", 50),
            make_reading(ALDER, MARCH, "TMAX", 1),
        ],
        [],
        [
            make_reading(ALDER, JANUARY, "TMAX", 7),
            make_reading(ALDER, FEBRUARY, "TMAX", 40),
            make_reading(ALDER, FEBRUARY, "PRCP", 3),
            make_reading(BIRCH, FEBRUARY, "TMAX", 60),
        ],
    ]
    data_dir = write_tables(tmp_path / "data")
    for load_index in (0, 1, 2, 0):
        load = {
            f"load {load_index}": create_literal_table(
                spark, loads[load_index], SCHEMAS["observations"]
            )
        }
        merged_df = maintenance.merge_loads(spark, data_dir, load, warehouse.path)
    assert collect_sorted_rows(
        merged_df, "station_id", "obs_date", "tmax", "prcp", "first_load", "last_load"
    ) == [
        (ALDER, JANUARY, 0.7, None, 3, 3),
        (ALDER, FEBRUARY, 5.0, 0.3, 1, 3),
        (ALDER, MARCH, 0.1, None, 1, 1),
        (BIRCH, FEBRUARY, 6.0, None, 1, 3),
    ]


def test_supports_merge_after_full_build_and_backfill_after_merge(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", observations=[make_reading(ALDER, JANUARY, "TMAX", 10)]
    )
    load_df = create_literal_table(
        spark, [make_reading(ALDER, MARCH, "TMAX", 30)], SCHEMAS["observations"]
    )
    full_build_dir = str(tmp_path / "built")
    incremental_dir = str(tmp_path / "loaded")

    publish.build_daily_weather(spark, data_dir, full_build_dir)
    merged_df = maintenance.merge_loads(
        spark, data_dir, {"march": load_df}, full_build_dir
    )
    assert collect_sorted_rows(merged_df, "obs_date", "tmax") == [
        (JANUARY, 1.0),
        (MARCH, 3.0),
    ]

    maintenance.merge_loads(spark, data_dir, {"march": load_df}, incremental_dir)
    backfilled_df = maintenance.backfill(
        spark, data_dir, incremental_dir, DateWindow(JANUARY, FEBRUARY)
    )
    assert collect_sorted_rows(backfilled_df, "obs_date", "tmax", "last_load") == [
        (JANUARY, 1.0, None),
        (MARCH, 3.0, 1),
    ]

    tmax_only_dir = write_tables(
        tmp_path / "fewer", inventory_lines=[make_inventory_line(ALDER, "TMAX")]
    )
    with pytest.raises(ValueError, match="other columns"):
        maintenance.merge_loads(
            spark, tmax_only_dir, {"again": load_df}, incremental_dir
        )


def test_backfill_changes_only_rows_in_date_window(spark, tmp_path, warehouse):
    original_readings = [
        make_reading(ALDER, day, "TMAX", 90) for day in (JANUARY, FEBRUARY, MARCH)
    ]
    corrected_readings = [
        make_reading(ALDER, day, "TMAX", 10) for day in (JANUARY, FEBRUARY)
    ]
    publish.build_daily_weather(
        spark,
        write_tables(tmp_path / "before", observations=original_readings),
        warehouse.path,
    )
    data_dir = write_tables(tmp_path / "after", observations=corrected_readings)
    for _ in range(2):
        backfilled_df = maintenance.backfill(
            spark, data_dir, warehouse.path, DateWindow(date(2023, 1, 16), MARCH)
        )
        assert collect_sorted_rows(backfilled_df, "obs_date", "tmax") == [
            (JANUARY, 9.0),
            (FEBRUARY, 1.0),
        ]


@pytest.mark.usefixtures("either_upkeep")
def test_backfill_overwrites_merged_rows_only_in_date_window(
    spark, tmp_path, warehouse
):
    days = [JANUARY, JANUARY.replace(day=20), MARCH]
    data_dir = write_tables(
        tmp_path / "data",
        observations=[make_reading(ALDER, day, "TMAX", 10) for day in days],
    )
    publish.build_daily_weather(spark, data_dir, warehouse.path)
    late_load_df = create_literal_table(
        spark,
        [make_reading(ALDER, day, "TMAX", 90) for day in days],
        SCHEMAS["observations"],
    )
    maintenance.merge_loads(spark, data_dir, {"late": late_load_df}, warehouse.path)
    backfilled_df = maintenance.backfill(
        spark, data_dir, warehouse.path, DateWindow(JANUARY, JANUARY)
    )
    assert collect_sorted_rows(backfilled_df, "obs_date", "tmax") == list(
        zip(days, (1.0, 9.0, 9.0))
    )


@pytest.mark.parametrize(
    "element", ["TMAX", "SNOW"], ids=["same columns", "new column"]
)
def test_onboarding_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, warehouse, stop_at, element
):
    station_ids = (ALDER, CEDAR, "NOT LISTED")
    data_dir = write_tables(
        tmp_path / "data",
        observations=[
            make_reading(station_id, JANUARY, name, 0)
            for station_id in station_ids
            for name in ("TMAX", "SNOW")
        ],
        station_lines=[
            make_station_line(CEDAR, name="CEDAR PARK"),
            make_station_line("XBA00SILENT"),
        ],
        inventory_lines=[
            make_inventory_line(ALDER, "TMAX"),
            make_inventory_line(CEDAR, element),
        ],
    )
    stop_at("daily_weather", writes_before=1)
    with pytest.raises(Stopped):
        maintenance.onboard_new_stations(spark, data_dir, warehouse.path)
    for _ in range(2):
        daily_df = maintenance.onboard_new_stations(spark, data_dir, warehouse.path)
        city_rows = collect_sorted_rows(daily_df, "city", element.lower(), "is_new")
        assert city_rows == [("Alderton", 0.0, False), ("CEDAR PARK", 0.0, True)]
    assert collect_sorted_rows(
        warehouse.table("target_stations").read(), "station_id"
    ) == [(ALDER,), (BIRCH,), (CEDAR,)]


@pytest.mark.usefixtures("either_upkeep")
def test_observation_merge_recovers_from_interruption_and_is_idempotent(
    spark, messy, warehouse, stop_at
):
    stop_at("current_observations", writes_before=1)
    with pytest.raises(Stopped):
        maintenance.merge_observation_updates(spark, messy, warehouse.path)
    expected_initial = run_sql(
        build_crosscheck_sql("latest_observations"), messy
    ).drop_columns("landed_at")
    stored_df = warehouse.table("current_observations").read()
    assert_same_rows(stored_df.drop("outcome", "merge_no"), expected_initial)
    assert set(collect_sorted_rows(stored_df, "outcome", "merge_no")) == {
        ("untouched", -1)
    }

    expected = run_sql(build_crosscheck_sql("merge_observation_updates"), messy)
    assert_same_rows(
        maintenance.merge_observation_updates(spark, messy, warehouse.path), expected
    )
    rerun_df = maintenance.merge_observation_updates(spark, messy, warehouse.path)
    assert_same_rows(rerun_df.drop("outcome"), expected.drop_columns("outcome"))
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {
        ("confirmed",),
        ("untouched",),
    }
