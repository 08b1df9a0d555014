"""Tests for reports on small datasets with hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest

from skyledger.plans import calls, publish, quality
from tests.builders import (
    ALDER,
    BIRCH,
    CEDAR,
    make_call,
    make_item,
    make_reading,
    collect_sorted_rows,
    write_tables,
)


def test_yearly_indices_cover_full_year_regardless_of_publish_window(spark, tmp_path):
    temperatures = [
        ("20220210", -20, -80),
        ("20220715", 300, 220),
        ("20240629", 200, 160),
    ]
    readings = [
        make_reading(ALDER, day, *pair)
        for day, *values in temperatures
        for pair in zip(("TMAX", "TMIN"), values)
    ]
    readings += [
        make_reading(ALDER, day, "PRCP", 0)
        for day in ("20220330", "20220331", "20220401", "junk")
    ]
    assert collect_sorted_rows(
        publish.yearly_indices(spark, write_tables(tmp_path, observations=readings))
    ) == [
        (ALDER, 2022, 2, 3, 1, 1, 1, 1, 23.0, 8.0, 3, None, 2 / 365, 3 / 365),
        (ALDER, 2024, 1, 0, 0, 0, 0, 0, 0.0, 0.0, None, None, 1 / 366, 0.0),
    ]


@pytest.mark.parametrize(
    ("distinct", "repeats", "requests"), [(25, 2, 4), (1, 25, 100)]
)
def test_backlog_forecast_ignores_duplicate_items(
    spark, tmp_path, distinct, repeats, requests
):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(100)]
    keys = [(ALDER, str(day)) for day in days[:25]]
    successful_calls = [
        make_call(call_id, keys, [make_item(*key) for key in keys[:distinct]] * repeats)
        for call_id in range(3)
    ]
    call_log = [
        *successful_calls,
        make_call(3, keys, None, datetime(2024, 6, 1, 9), error="429 no quota"),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[make_reading(ALDER, day, "TMAX", 1) for day in days],
        narrative_calls=call_log,
    )
    assert collect_sorted_rows(calls.backlog_forecast(spark, data_dir)) == [
        ("writer", 3, 3 * distinct, 3, 100, requests, -(-requests // 3))
    ]


def test_city_mean_excludes_stations_without_values(spark, tmp_path):
    day = date(2023, 1, 5)
    values = [
        (ALDER, "TMAX", 100),
        (ALDER, "TMAX", 90),
        (BIRCH, "TMAX", 150),
        (ALDER, "PRCP", 40),
        (CEDAR, "TMAX", 0),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_reading(station, day, element, value)
            for station, element, value in values
        ],
        target_stations=[
            ("Alderton", ALDER),
            ("Alderton", ALDER),
            ("Alderton", BIRCH),
            (None, CEDAR),
        ],
    )
    assert collect_sorted_rows(publish.city_weather(spark, data_dir)) == [
        ("Alderton", day, 2, 4.0, 1, 12.5, 2)
    ]


def test_reports_readings_dropped_solely_due_to_unnormalized_keys(spark, tmp_path):
    first_date = date(2023, 1, 5)
    last_date = date(2023, 2, 5)
    dropped_rows = [
        make_reading(ALDER.lower(), day, "TMAX", 1) for day in (first_date, last_date)
    ] + [make_reading(BIRCH, first_date, " prcp", 1)]
    other_rows = [
        make_reading(ALDER, first_date, "TMAX", 1),
        make_reading(CEDAR.lower(), first_date, "TMAX", 1),
        make_reading(ALDER, first_date, "wt01", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[
            *dropped_rows,
            *other_rows,
            make_reading(ALDER.lower(), first_date, "TMAX", 1, q_flag="X"),
        ],
    )
    assert collect_sorted_rows(quality.misspelt_keys(spark, data_dir)) == [
        (ALDER, "TMAX", ALDER.lower(), "TMAX", 2, first_date, last_date),
        (BIRCH, "PRCP", BIRCH, " prcp", 1, first_date, first_date),
    ]
