"""Tests for prompt records, requests, and narrative storage and maintenance. All narrative text is synthetic."""

import csv
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import duckdb
import pytest

from skyledger import Inputs
from skyledger.crosscheck import build_crosscheck_sql
from skyledger.operators import backlog
from skyledger.operators.daily import DAY_HEADER_COLUMNS
from skyledger.plans import calls, narration, verification
from skyledger.plans.layers import Layers
from skyledger.sources.exports import write_export
from skyledger.sources.formats import LOSSLESS_CSV, PARQUET
from tests.builders import (
    ALDER,
    BIRCH,
    Stopped,
    make_call,
    make_inventory_line,
    make_item,
    make_reading,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import run_sql

DAY = date(2023, 1, 5)
WRITTEN_AT = datetime(2024, 5, 1)


def build_expected_records(data_dir: str) -> dict[tuple, dict]:
    def fetch_rows(query_name):
        return run_sql(build_crosscheck_sql(query_name), data_dir).to_pylist()

    elements_by_station = {
        row["station_id"]: row["elements"]
        for row in fetch_rows("expected_element_sets")
    }
    daily_rows = {
        (row["station_id"], row["obs_date"]): row
        for row in fetch_rows("build_daily_weather")
    }
    records = {}
    for station_id, day in sorted(
        (row["station_id"], row["obs_date"])
        for row in fetch_rows("pending_station_days")
    ):
        columns = DAY_HEADER_COLUMNS + [
            element + suffix
            for element in elements_by_station[station_id]
            for suffix in ("", "_is_trace")
        ]
        records[station_id, day] = {
            column: daily_rows[station_id, day][column] for column in columns
        } | {"obs_date": str(day)}
    return records


def test_template_distinguishes_zero_trace_missing_and_unreported_elements(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        element_config=[
            ("PRCP", 10, "mm", "Rain"),
            ("SNOW", 1, "mm", "Snow"),
            ("TMAX", 100, "celsius", "High"),
        ],
        inventory_lines=[
            make_inventory_line(ALDER, element) for element in ("PRCP", "SNOW", "TMAX")
        ],
        observations=[
            make_reading(ALDER, DAY, "PRCP", 0, m_flag="T"),
            make_reading(ALDER, DAY, "TMAX", -345),
            make_reading(ALDER, "20230106", "SNOW", 2_000_000_000),
            make_reading(ALDER, "20230106", "PRCP", None, m_flag="T"),
            make_reading(ALDER, "20230106", "TMAX", 115),
            make_reading(BIRCH, DAY, "PRCP", 5),
        ],
    )
    assert [
        text
        for (text,) in collect_sorted_rows(
            narration.render_narratives(spark, data_dir), "narrative"
        )
    ] == [
        f"{ALDER} on 2023-01-05. Rain: 0.0 mm (trace). Snow: unavailable. High: -3.5 celsius.",
        f"{ALDER} on 2023-01-06. Rain: unavailable (trace). Snow: 2000000000.0 mm. High: 1.2 celsius.",
        f"{BIRCH} on 2023-01-05.",
    ]


def test_template_narratives_pass_same_validation_as_model_output(
    spark, messy, warehouse
):
    layers = Layers(spark, messy)
    narration.store_templates(
        layers.using(narratives=layers.narratives.limit(0)), layers.daily, warehouse
    )
    stored_inputs = Inputs(messy, warehouse_dir=warehouse.path, stored=["narratives"])
    assert verification.verify_parity(spark, stored_inputs).first().parity == "OK"
    assert verification.narrative_rule_audit(spark, stored_inputs).isEmpty()
    assert set(
        collect_sorted_rows(
            verification.validate_narrative_numbers(spark, stored_inputs), "status"
        )
    ) == {("ok",), ("no_numbers",)}


def test_backlog_decreases_by_inserted_row_count(spark, messy, warehouse):
    layers = Layers(spark, messy)
    partial_df = narration.store_responses(
        layers, layers.day_keys, layers.calls.filter("day(called_at) < 8"), warehouse
    )
    final_df = narration.store_responses(
        layers, layers.day_keys, layers.calls, warehouse
    )
    totals = (
        backlog.summarize_progress(
            layers.day_keys, layers.narratives, partial_df, final_df
        )
        .groupBy()
        .sum()
        .first()
    )
    pending_before, pending_midway, pending_after, inserted_count = totals
    assert pending_before > pending_midway > pending_after
    assert (
        inserted_count
        == pending_before - pending_after
        == final_df.count() - layers.narratives.count()
    )


def test_missing_narrative_table_is_reported_then_created(spark, tmp_path):
    call = make_call(1, [(ALDER, str(DAY))], [make_item(ALDER, str(DAY))])
    readings = [make_reading(ALDER, DAY, "TMAX", 1)]
    data_dir = write_tables(
        tmp_path, narratives=None, observations=readings, narrative_calls=[call]
    )
    assert collect_sorted_rows(verification.verify_parity(spark, data_dir)) == [
        (1, None, "NOT_GENERATED")
    ]
    assert collect_sorted_rows(
        narration.generate_narratives(spark, data_dir), "narrative", "is_new"
    ) == [("Fine.", True)]


def test_failed_calls_neither_increment_nor_reset_consecutive_stall_count(
    spark, tmp_path
):
    key = (ALDER, str(DAY))
    responses = {
        "o": ([make_item(*key)], None),
        "s": ([make_item(BIRCH, str(DAY))], None),
        "f": (None, "503 busy"),
    }
    call_log = [
        make_call(
            100 * run_id - step,
            [key],
            responses[outcome][0],
            WRITTEN_AT + timedelta(step),
            run_id,
            error=responses[outcome][1],
        )
        for run_id, outcomes in enumerate(["ssosfsfssosssss", "ss", "ff"], start=1)
        for step, outcome in enumerate(outcomes)
    ]
    audit_df = calls.stalled_runs(
        spark, write_tables(tmp_path, narrative_calls=call_log)
    )
    assert collect_sorted_rows(audit_df) == [
        (1, 15, 2, 11, 5, 93),
        (2, 2, 0, 2, 2, None),
        (3, 2, 2, 0, 0, None),
    ]


def test_requeue_recovers_from_interruption_without_data_loss(
    spark, tmp_path, warehouse, stop_at
):
    days = [DAY + timedelta(offset) for offset in range(4)]
    texts = [
        "A high of 1.5 celsius.",
        "A high of 1.6 celsius.",
        "A high of 9 celsius.",
        "No such day.",
    ]
    data_dir = write_tables(
        tmp_path / "data",
        observations=[
            *(make_reading(ALDER, day, "TMAX", 15) for day in days[:3]),
            make_reading(ALDER, days[0], "TMAX", 14, landed=WRITTEN_AT + timedelta(1)),
            make_reading(ALDER, days[2], "PRCP", 3, landed=WRITTEN_AT + timedelta(1)),
        ],
        narratives=[
            (ALDER, day, text, None, WRITTEN_AT)
            for day, text in zip(days, texts, strict=True)
        ],
    )
    stop_at("narratives", writes_before=1)
    with pytest.raises(Stopped):
        verification.requeue_bad_narratives(spark, data_dir, warehouse.path)
    assert warehouse.table("narratives").read().count() == 4

    for _ in range(2):
        audit_df = verification.requeue_bad_narratives(spark, data_dir, warehouse.path)
        assert collect_sorted_rows(audit_df, "obs_date", "reason") == [
            (days[1], "divergent"),
            (days[2], "stale"),
            (days[3], "orphan"),
        ]
        assert collect_sorted_rows(
            warehouse.table("narratives").read(), "narrative"
        ) == [(texts[0],)]
    stored_inputs = Inputs(
        data_dir, warehouse_dir=warehouse.path, stored=["narratives"]
    )
    assert collect_sorted_rows(
        narration.pending_station_days(spark, stored_inputs), "obs_date"
    ) == [(days[1],), (days[2],)]


def test_csv_export_is_lossless_portable_and_overwrites_previous_export(
    spark, messy, tmp_path, warehouse
):
    rng = Random(4)
    special_tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\x00",
        "#",
        "é😀",
        "null",
        "\\N",
        "﻿",
    ]
    texts = [
        "",
        "x" * 200_000,
        *special_tokens,
        *("".join(rng.choices(special_tokens, k=4)) for _ in range(400)),
    ]
    timestamps = [None, WRITTEN_AT.replace(microsecond=7)]
    rows = [
        (
            f"{text[:4]}{index}",
            DAY,
            text,
            rng.choice([None, "", text]),
            rng.choice(timestamps),
        )
        for index, text in enumerate(texts)
    ]
    narration.export_narratives_csv(spark, messy, warehouse.path)
    exported_df = narration.export_narratives_csv(
        spark, write_tables(tmp_path / "data", narratives=rows), warehouse.path
    )
    assert set(map(tuple, exported_df.collect())) == set(
        rows
    ) and exported_df.count() == len(rows)

    csv.field_size_limit(1 << 20)
    csv_rows = []
    for path in Path(warehouse.path, "narratives_csv").rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += csv.DictReader(file)
    assert sorted(row["narrative"] for row in csv_rows) == sorted(texts)
    assert {row["generated_at"] for row in csv_rows} == {
        "",
        "2024-05-01 00:00:00.000007",
    }


@pytest.mark.parametrize(
    "file_format", [LOSSLESS_CSV, PARQUET], ids=lambda file_format: file_format.name
)
def test_smaller_export_removes_stale_rows_and_preserves_unrelated_files(
    spark, tmp_path, file_format
):
    (tmp_path / "_notes.txt").write_text("mine")
    write_export(spark.range(100, numPartitions=4), str(tmp_path), file_format)
    assert collect_sorted_rows(
        write_export(spark.range(2, numPartitions=1), str(tmp_path), file_format)
    ) == [(0,), (1,)]
    assert duckdb.sql(
        f"SELECT count(*) FROM '{tmp_path}/**/*.{file_format.name}'"
    ).fetchall() == [(2,)]
    assert [path.read_text() for path in tmp_path.glob("_*")] == ["mine"]


def test_responses_are_validated_against_schema(spark, tmp_path):
    valid_item = json.dumps(make_item(ALDER, "", "") | {"extra": [1]})
    invalid_items = [
        valid_item.replace('""', value, 1) for value in ("null", "5", '["x"]')
    ] + [valid_item.upper(), "null", "7", f"[{valid_item}]"]
    expected = {
        f" [{valid_item}, {valid_item}]\n": ("conforms", 2, 0),
        "[]": ("conforms", 0, 0),
        f"[{','.join([valid_item, *invalid_items])}]": ("bad_items", 8, 7),
        **dict.fromkeys([valid_item, "null", '"[]"', "1"], ("not_array", None, None)),
        **dict.fromkeys(
            [None, "", "[", "[] []", "[],[]", "[]]", "['a']", "[NaN]", "```[]```"],
            ("not_json", None, None),
        ),
    }
    call_log = [
        *(make_call(call_id, [], text) for call_id, text in enumerate(expected)),
        make_call(99, [], "[]", error=""),
    ]
    validation_df = calls.enforce_answer_schema(
        spark, write_tables(tmp_path, narrative_calls=call_log)
    )
    assert [row[2:] for row in collect_sorted_rows(validation_df)] == [
        *expected.values(),
        ("failed", None, None),
    ]
