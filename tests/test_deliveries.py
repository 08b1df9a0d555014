"""Streaming landed gzip CSV files into a raw table, and on through the published ones."""

import os
from datetime import UTC, date, datetime

import pytest

from skyledger import Inputs
from skyledger.plans import ingest, maintenance
from skyledger.sources.layouts import load_layouts
from skyledger.streaming.deliveries import (
    publish_deliveries,
    stream_load_observation_files,
)
from skyledger.streaming.files import Pace
from tests.builders import (
    ALDER,
    CEDAR,
    Stopped,
    write_text_file,
    make_reading,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path):
    def land(name: str, month: int, *values: str) -> None:
        path = tmp_path / "observations" / name
        write_text_file(
            path, [f"{ALDER},20230105,TMAX,{value},,,," for value in values]
        )
        moment = datetime(2024, month, 1, 6, tzinfo=UTC).timestamp()
        os.utime(path, (moment, moment))

    return land


@pytest.fixture
def load(spark, tmp_path, warehouse):
    return lambda: stream_load_observation_files(
        spark, str(tmp_path), warehouse.path, pace=Pace(max_files=1)
    )


@pytest.mark.parametrize("recorded", [False, True])
def test_each_sound_file_is_loaded_once_despite_a_stop(
    warehouse, deliver, load, stop_at, recorded
):
    deliver("first/a.csv.gz", 1, "1", "1", '"2,5"')
    deliver("second/a.csv.gz", 2, "3", "")
    deliver("ragged.csv.gz", 3, "4", "5,6")
    deliver("unfinished.csv.gz.tmp", 4, "7")
    stop_at("delivered_observations", writes_before=1, recorded=recorded)
    with pytest.raises(Exception, match=Stopped.__name__):
        load()
    assert collect_sorted_rows(load(), "value") == [
        (None,),
        ("1",),
        ("1",),
        ("2,5",),
        ("3",),
    ]
    assert collect_sorted_rows(
        warehouse.table("refused_deliveries").read(), "file_path"
    ) == [("ragged.csv.gz",)]


def test_a_restored_old_file_is_loaded_but_overrules_no_correction(
    spark, warehouse, deliver, load, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    deliver("correction.csv.gz", 9, "10")
    load()
    deliver("restored.csv.gz", 1, "99")
    assert collect_sorted_rows(load(), "value") == [("10",), ("99",)]
    stored = Inputs(
        warehouse.path, warehouse_dir=warehouse.path, stored=["delivered_observations"]
    )
    latest = maintenance.latest_observations(spark, stored)
    assert collect_sorted_rows(latest, "value", "landed_at") == [
        (10, datetime(2024, 9, 1, 6))
    ]


def test_the_stream_may_start_before_the_first_delivery(deliver, load):
    assert load().isEmpty()
    deliver("a.csv.gz", 1, "1")
    assert collect_sorted_rows(load(), "file_path", "value") == [("a.csv.gz", "1")]


def test_a_whole_load_between_runs_of_the_stream_disturbs_neither(
    spark, tmp_path, warehouse, deliver, load
):
    deliver("a.csv.gz", 1, "1")
    load()
    deliver("b.csv.gz", 2, "2")
    ingest.load_raw_tables(
        spark,
        str(tmp_path),
        warehouse.path,
        {"observations": load_layouts()["observations"]},
    )
    assert (
        collect_sorted_rows(load(), "value")
        == collect_sorted_rows(warehouse.table("raw_observations").read(), "value")
        == [("1",), ("2",)]
    )


@pytest.mark.usefixtures("either_upkeep")
def test_deliveries_reach_every_table_once_despite_stops(
    spark, tmp_path, warehouse, stop_at
):
    first, second, third = (date(2023, 1, day) for day in (1, 2, 3))
    data = write_tables(
        tmp_path / "data",
        observations=[
            make_reading(ALDER, first, "TMAX", 10),
            make_reading(ALDER, second, "TMAX", 10),
            make_reading(None, first, "TMAX", 1, q_flag="X"),
        ],
        narratives=[(ALDER, day, "Mild.", "writer", None) for day in (first, second)],
    )

    def publish():
        return publish_deliveries(spark, data, str(tmp_path), warehouse.path)

    def stored(name, *columns):
        return collect_sorted_rows(warehouse.table(name).read(), *columns)

    assert publish().isEmpty()
    write_text_file(
        tmp_path / "observations/1.csv.gz",
        [f"{ALDER},20230101,TMAX,20,,,,", f"{ALDER},20230102,TMAX,5,,,,"],
    )
    assert collect_sorted_rows(publish(), "obs_date", "changed_elements") == [
        (first, ["TMAX"])
    ]
    later = [
        f"{ALDER},20230101,PRCP,0,T,,,",
        f"{ALDER},20230103,TMAX,,,,,",
        f"{CEDAR},20230101,TMAX,1,,,,",
        ",20230109,TMAX,1,,X,,",
    ]
    write_text_file(tmp_path / "observations/2.csv.gz", later)
    write_text_file(
        tmp_path / "observations/3.csv.gz", [f"{ALDER},20230102,TMAX,99,,,,", "cut off"]
    )
    for table, recorded in (
        ("narratives", False),
        ("daily_weather", False),
        ("daily_weather", True),
    ):
        stop_at(table, recorded=recorded)
        with pytest.raises(Exception, match=Stopped.__name__):
            publish()

    assert collect_sorted_rows(publish().drop("station_id")) == [
        (
            first,
            "revised",
            ["PRCP", "TMAX"],
            "Mild.",
            f"{ALDER} on {first}. Rain: 0.0 mm (trace). High: 2.0 celsius.",
        ),
        (
            third,
            "added",
            [],
            None,
            f"{ALDER} on {third}. Rain: unavailable. High: unavailable.",
        ),
    ]
    assert stored("daily_weather", "obs_date", "tmax") == [
        (first, 2.0),
        (second, 1.0),
        (third, None),
    ]
    assert stored("narratives", "obs_date", "model_name") == [
        (first, "template"),
        (second, "writer"),
        (third, "template"),
    ]
    assert (
        len(stored("raw_observations")),
        stored("quality_summary", "flagged_rows"),
    ) == (9, [(2,)])
    assert stored("unpublished_files", "file_path") == [("3.csv.gz",)]
    versions = sorted(tmp_path.glob("warehouse/*/versions/*"))
    publish()
    assert sorted(tmp_path.glob("warehouse/*/versions/*")) == versions
