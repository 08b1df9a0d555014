"""Tests for daily table rules, data quality assertions and CSV config lists, using hand-built data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger import DateWindow, Inputs
from skyledger.operators import assertions
from skyledger.plans import coverage, plausibility, publish, quality, staging
from skyledger.sources.tables import create_literal_table
from tests.builders import (
    ALDER,
    BIRCH,
    CEDAR,
    ELEMENTS,
    make_inventory_line,
    make_reading,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.messy import generate_messy_tables

DAYS = [date(2023, 1, day) for day in range(1, 8)]


def test_daily_weather_filters_and_pivots_readings(spark, tmp_path):
    readings = [
        make_reading(ALDER, DAYS[0], "TMAX", -61),
        make_reading(ALDER, DAYS[0], "TMAX", -70, m_flag="H"),
        make_reading(ALDER, DAYS[0], "TMAX", 400, q_flag="X"),
        make_reading(ALDER, DAYS[0], "PRCP", 0, m_flag="T"),
        make_reading(ALDER, DAYS[1], "TMAX", -9999),
        make_reading(ALDER, DAYS[2], "SNOW", 218),
        make_reading(ALDER, DAYS[3], "WSFG", 310),
        make_reading(ALDER, DAYS[4], "TMAX", 10, q_flag="I"),
        make_reading(BIRCH, DAYS[0], "PRCP", 218),
        make_reading(CEDAR, DAYS[0], "TMAX", 10),
    ]
    daily_df = publish.build_daily_weather(
        spark, write_tables(tmp_path, observations=readings)
    )
    assert daily_df.columns[5:] == [
        "station_id",
        "obs_date",
        "prcp",
        "prcp_is_trace",
        "tmax",
        "tmax_is_trace",
    ]
    assert collect_sorted_rows(daily_df, "city", *daily_df.columns[6:]) == [
        ("Alderton", DAYS[0], 0.0, True, -6.1, False),
        ("Alderton", DAYS[1], None, None, None, None),
        ("Alderton", DAYS[2], None, None, None, None),
        ("Birchwood", DAYS[0], 21.8, None, None, None),
    ]
    assert spark.sql(
        "SELECT value_converted FROM convert_units WHERE element = 'SNOW'"
    ).first() == (218.0,)
    assert spark.table("stage_observations").count() == len(readings)


def test_config_or_window_change_takes_effect_in_one_run(spark, tmp_path, warehouse):
    tables = {
        "observations": [
            make_reading(ALDER, DAYS[0], "TMAX", 10),
            make_reading(ALDER, DAYS[1], "WSFG", 310),
        ],
        "inventory_lines": [
            make_inventory_line(ALDER, "TMAX", 2024, 2024),
            make_inventory_line(ALDER, "WSFG"),
        ],
    }
    data_dir = write_tables(tmp_path / "old", **tables)
    assert collect_sorted_rows(
        publish.build_daily_weather(spark, data_dir, warehouse.path), "obs_date", "tmax"
    ) == [(DAYS[0], 1.0)]

    narrow_window_df = publish.build_daily_weather(
        spark, data_dir, warehouse.path, DateWindow(DAYS[0], DAYS[6])
    )
    assert (narrow_window_df.columns[-1], narrow_window_df.count()) == ("obs_date", 1)

    updated_dir = write_tables(
        tmp_path / "new", element_config=[("WSFG", 10, "m/s", "Gust")], **tables
    )
    daily_df = publish.build_daily_weather(spark, updated_dir, warehouse.path)
    assert collect_sorted_rows(daily_df, *daily_df.columns[6:]) == [
        (DAYS[1], 31.0, None)
    ]


def test_duplicate_input_rows_do_not_change_daily_weather(spark, messy, tmp_path):
    tables = generate_messy_tables()
    table_names = (
        "observations",
        "target_stations",
        "station_lines",
        "inventory_lines",
    )
    duplicated_tables = {name: tables[name] * 2 for name in table_names}
    actual_df = publish.build_daily_weather(
        spark, write_tables(tmp_path, **duplicated_tables)
    )
    assert_same_rows(actual_df, publish.build_daily_weather(spark, messy).toArrow())


def test_staging_splits_neither_drop_nor_duplicate_readings(spark, messy, warehouse):
    for _ in range(2):
        staging.store_typed_observations(spark, messy, warehouse.path)
        staging.quarantine_observations(spark, messy, warehouse.path)
    typed_df, undated_df, passed_df, quarantined_df = (
        warehouse.table(f"{prefix}_observations").read()
        for prefix in ("typed", "undated", "passed", "quarantined")
    )
    assert typed_df.count() + undated_df.count() == len(
        generate_messy_tables()["observations"]
    )
    assert_same_rows(
        passed_df.union(quarantined_df),
        staging.stage_observations(spark, messy).toArrow(),
    )


@pytest.mark.parametrize(
    "job",
    [coverage.reporting_gaps, plausibility.snow_ratio_check, publish.monthly_weather],
)
def test_reports_can_read_from_stored_tables(spark, messy, tmp_path, warehouse, job):
    staging.store_typed_observations(spark, messy, warehouse.path)
    publish.build_daily_weather(spark, messy, warehouse.path)
    no_readings_dir = write_tables(
        tmp_path / "data", **(generate_messy_tables() | {"observations": None})
    )
    expected = job(spark, messy).toArrow()
    for table_name in ("typed_observations", "daily_weather"):
        assert_same_rows(
            job(
                spark,
                Inputs(
                    no_readings_dir, warehouse_dir=warehouse.path, stored=[table_name]
                ),
            ),
            expected,
        )


def test_checks_on_unpublished_column_report_no_failures(spark, tmp_path):
    readings = [
        make_reading(ALDER, DAYS[0], element, 900)
        for element in ("TMAX", "PRCP", "SNOW")
    ]
    data_dir = write_tables(
        tmp_path,
        observations=readings,
        inventory_lines=[make_inventory_line(ALDER, "PRCP")],
    )
    skipped_df = quality.run_data_tests(spark, data_dir).filter(
        F.col("status") != "pass"
    )
    assert collect_sorted_rows(skipped_df) == [
        ("daily_tmax_gte_tmin", None, "skipped"),
        ("daily_tmax_range", None, "skipped"),
    ]
    assert quality.tmax_out_of_range(spark, data_dir).isEmpty()
    assert plausibility.snow_ratio_check(spark, data_dir).isEmpty()
    assert collect_sorted_rows(
        publish.monthly_weather(spark, data_dir), "tmax_days", "mean_tmax", "total_prcp"
    ) == [(0, None, 90.0)]


def test_strict_data_tests_raise_but_still_write_report(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data", observations=[make_reading(ALDER, DAYS[0], "TMAX", 501)]
    )
    with pytest.raises(quality.DataTestsFailed) as exc_info:
        quality.run_data_tests(spark, data_dir, warehouse.path, strict=True)
    assert exc_info.value.failed == ["daily_tmax_range"]
    assert (
        exc_info.value.report.count()
        == warehouse.table("data_tests").read().count()
        == 12
    )


def test_each_assertion_type_counts_failures(spark):
    rows = [("a", 1, 1), ("a", 1, 2), ("a", 5, None), (None, 6, 0), (None, 0, 0)]
    df = create_literal_table(spark, rows, "k string, x int, y int")
    tests = [
        assertions.not_null("filled", "t", "k"),
        assertions.unique("key", "t", "k"),
        assertions.unique("pair", "t", "x", "y"),
        assertions.in_range("both_bounds", "t", "x", 1, 5),
        assertions.in_range("scoped", "t", "x", high=4, scope="k = 'a'"),
        assertions.at_least("ordered", "t", "x", "y"),
        assertions.not_null("absent", "t", "z"),
    ]
    failures = dict(
        collect_sorted_rows(
            assertions.run_tests(tests, {"t": df}), "test_name", "failures"
        )
    )
    assert failures == {
        "filled": 2,
        "key": 1,
        "pair": 0,
        "both_bounds": 2,
        "scoped": 1,
        "ordered": 1,
        "absent": None,
    }


def run_target_list_check(spark, data_dir, targets_csv: str, elements_csv: str):
    (data_dir / "target_stations.csv").write_bytes(targets_csv.encode())
    (data_dir / "element_config.csv").write_bytes(
        f"element,scale_divisor,unit,description\n{elements_csv}".encode()
    )
    return collect_sorted_rows(
        quality.check_target_list(
            spark, Inputs(write_tables(data_dir), lists_dir=str(data_dir))
        )
    )


def test_reads_config_lists_from_spreadsheet_exported_csv(spark, tmp_path):
    targets_csv = f'﻿city,station_id\r\n"Alderton, Upper",{ALDER}\r\nAlderton,{ALDER}\r\n,{BIRCH}\r\nLost,\r\n'
    assert run_target_list_check(spark, tmp_path, targets_csv, "PRCP,10,mm,Rain") == [
        (None, "null_id", 1),
        (ALDER, "repeated", 2),
        (ALDER, "several_cities", 2),
        (BIRCH, "no_city", 1),
        (BIRCH, "no_expected_element", 1),
    ]


@pytest.mark.parametrize(
    ("elements", "complaint"),
    [
        ("TMAX,10,celsius,High\nTMAX,1,celsius,High", "more than once"),
        ("TMAX,0,celsius,High", "below 1"),
        ("TMAX,,celsius,High", "empty field"),
        ("t.max,10,celsius,High", "upper-case"),
        ("TMAX,ten,celsius,High", "MALFORMED|FAILED_READ_FILE"),
    ],
)
def test_rejects_invalid_element_config(spark, tmp_path, elements, complaint):
    with pytest.raises(Exception, match=complaint):
        run_target_list_check(spark, tmp_path, "city,station_id\n", elements)


def test_removal_impact_counts_data_dependent_on_single_element(spark, tmp_path):
    readings = [
        *[make_reading(ALDER, DAYS[0], "TMAX", 1)] * 2,
        make_reading(ALDER, DAYS[1], "TMAX", 1),
        make_reading(ALDER, DAYS[1], "PRCP", None),
        make_reading(BIRCH, DAYS[0], "PRCP", 1),
    ]
    data_dir = write_tables(tmp_path, observations=readings)
    impact = {
        row[0]: row[1:]
        for row in coverage.element_removal_impact(spark, data_dir).collect()
    }
    assert impact == {element[0]: (0, 0, 0, 0) for element in ELEMENTS} | {
        "TMAX": (3, 2, 1, 0),
        "PRCP": (2, 2, 1, 1),
    }


def test_coverage_for_partial_month_window(spark, tmp_path):
    readings = [
        make_reading(ALDER, DAYS[1], "TMAX", 1),
        make_reading(ALDER, DAYS[2], "TMAX", 1, q_flag="X"),
        make_reading(ALDER, DAYS[3], "WSFG", 1),
        make_reading(ALDER, DAYS[4], "TMAX", None),
    ]
    data_dir = write_tables(tmp_path, observations=readings)
    week = DateWindow(DAYS[0], DAYS[6])
    missing_df = coverage.missing_days(spark, data_dir, week).filter(
        F.col("station_id") == ALDER
    )
    assert [
        reason for _, reason in collect_sorted_rows(missing_df, "obs_date", "reason")
    ] == [*("source_gap", "failed_qa", "unlisted_elements", "source_gap", "source_gap")]
    assert collect_sorted_rows(coverage.reporting_gaps(spark, data_dir, week)) == [
        (ALDER, DAYS[0], DAYS[0], 1, "leading"),
        (ALDER, DAYS[2], DAYS[3], 2, "inner"),
        (ALDER, DAYS[5], DAYS[6], 2, "trailing"),
        (BIRCH, DAYS[0], DAYS[6], 7, "whole"),
    ]
    assert (ALDER, "TMAX", DAYS[0], 1, 1, 5, 1 / 7) in collect_sorted_rows(
        coverage.element_completeness(spark, data_dir, week)
    )
