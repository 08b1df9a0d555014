"""Tests for per-station time series checks and indices, using series with known results."""

from datetime import date, datetime, timedelta

from skyledger.plans import maintenance, plausibility, publish
from tests.builders import (
    ALDER,
    ELEMENTS,
    make_inventory_line,
    make_reading,
    collect_sorted_rows,
    write_tables,
)

START_DATE = date(2022, 12, 28)


def day(offset: int) -> date:
    return START_DATE + timedelta(offset)


def write_series_tables(data_dir, **values_by_element) -> str:
    readings = [
        make_reading(ALDER, day(offset), element, value)
        for element, values in values_by_element.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    inventory = [make_inventory_line(ALDER, element[0]) for element in ELEMENTS]
    return write_tables(data_dir, observations=readings * 2, inventory_lines=inventory)


def test_spike_requires_both_adjacent_days_and_threshold_is_inclusive(spark, tmp_path):
    data_dir = write_series_tables(
        tmp_path,
        TMAX=[73, 323, 73, 74, 323, 74, None, 500, 0],
        TMIN=[0, -260, 0, 300, 600],
    )
    assert collect_sorted_rows(
        plausibility.temperature_spikes(spark, data_dir),
        "obs_date",
        "metric",
        "value",
        "kind",
    ) == [
        (day(1), "tmax", 32.3, "spike"),
        (day(1), "tmin", -26.0, "dip"),
    ]


def test_detects_each_contradiction_at_its_threshold(spark, tmp_path):
    data_dir = write_series_tables(
        tmp_path,
        TMIN=[69, 70, 10, 10],
        TAVG=[69, None, 9, None],
        PRCP=[1, 1, 0, 0],
        SNOW=[10, 10, 0, 5, None, 0],
        SNWD=[0, 45, 81, 81, None, 900],
    )
    assert collect_sorted_rows(
        plausibility.contradictory_days(spark, data_dir), "obs_date", "contradiction"
    ) == [
        (day(1), "snow_on_warm_day"),
        (day(2), "depth_grew_without_snow"),
        (day(2), "mean_outside_extremes"),
        (day(3), "snow_without_precipitation"),
    ]


def test_spells_end_at_missing_day_and_year_boundary(spark, tmp_path):
    data_dir = write_series_tables(
        tmp_path,
        PRCP=[10, 9, 0, 0, 0, 0, None, 0, 10, 30, 10],
        TMAX=[100, 260],
        TMIN=[-20, 210],
    )
    columns = (
        "obs_year",
        "longest_dry_spell",
        "longest_wet_spell",
        "heating_degree_days",
        "cooling_degree_days",
    )
    assert collect_sorted_rows(publish.yearly_indices(spark, data_dir), *columns) == [
        (2022, 3, 1, 14.0, 5.5),
        (2023, 2, 3, None, None),
    ]


def test_corrections_are_ignored_unless_they_increase_published_value(spark, tmp_path):
    corrections = [(50, None), (60, None), (40, None), (-9999, None), (50, "X")]
    readings = []
    for offset, (value, flag) in enumerate(corrections):
        midnight = datetime.combine(day(offset), datetime.min.time())
        readings += [
            make_reading(
                ALDER, day(offset), "TMAX", 50, landed=midnight + timedelta(1)
            ),
            make_reading(
                ALDER,
                day(offset),
                "TMAX",
                value,
                q_flag=flag,
                landed=midnight + timedelta(30 + offset),
            ),
        ]
    data_dir = write_tables(tmp_path, observations=readings)
    assert collect_sorted_rows(maintenance.settling_times(spark, data_dir)) == [
        (ALDER, 5, 1, 31, 31)
    ]
    ignored_df = maintenance.overruled_corrections(spark, data_dir)
    assert collect_sorted_rows(
        ignored_df, "obs_date", "published_value", "latest_value", "correction"
    ) == [
        (day(2), 50, 40, "lowered"),
        (day(3), 50, None, "withdrawn"),
        (day(4), 50, 50, "flagged"),
    ]
