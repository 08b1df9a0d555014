"""Tests that compare column expressions with expected literals and Python's standard library parsers."""

import csv
import json
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.functions import prose
from skyledger.functions.delimited import join_fields, split_fields
from skyledger.functions.geo import distance_metres, to_point
from skyledger.functions.json_text import parse_object_array
from skyledger.functions.parsing import (
    blank_to_null,
    date_range_prefilter,
    parse_date,
    parse_double,
    parse_int,
    parse_iso_date,
)
from skyledger.sources.tables import create_literal_table


def apply_column_function(spark, column_fn, texts) -> dict:
    df = create_literal_table(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_date(spark, either_mode):
    valid_inputs = [
        "20220401",
        " 20220401 ",
        "2022-04-01",
        "2022-4-1",
        "2022/04/1",
        "2022-04-01 23:59:59",
    ]
    invalid_inputs = [
        *(
            None,
            "",
            " ",
            "2022",
            "2022-04",
            "2022041",
            "202204011",
            "20220431",
            "20230229",
            "20221301",
            "20220400",
        ),
        *(
            "2022-04/01",
            "22-04-01",
            "2022-04-01T00:00:00",
            "2022-04-01 x",
            "20220401 00:00:00",
            "00000101",
        ),
        *(
            "\t20220401",
            "20220401\n",
            "+2022041",
            "-2022041",
            "2022.041",
            "2022041 ",
            "２０２２０４０１",
            "unknown!",
        ),
    ]
    expected = dict.fromkeys(valid_inputs, date(2022, 4, 1)) | dict.fromkeys(
        invalid_inputs
    )
    expected |= {
        "20240229": date(2024, 2, 29),
        "09991231": date(999, 12, 31),
        "99991231": date(9999, 12, 31),
    }
    assert apply_column_function(spark, parse_date, expected) == expected


def test_parse_date_handles_all_month_day_values_in_leap_and_non_leap_years(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    expected = dict.fromkeys(map(str, range(2023_0000, 2025_0000))) | {
        f"{day:%Y%m%d}": day for day in days
    }
    assert apply_column_function(spark, parse_date, expected) == expected


@pytest.mark.parametrize(
    "first, last",
    [
        (date(2022, 4, 1), date(2024, 3, 31)),
        (date(2023, 10, 9), date(2023, 10, 9)),
        (date(2022, 12, 31), date(2023, 1, 1)),
        (date(999, 12, 30), date(1000, 1, 2)),
    ],
)
def test_date_range_prefilter_keeps_in_range_dates_in_all_formats(spark, first, last):
    days = [
        first + timedelta(offset) for offset in range(-400, (last - first).days + 400)
    ]
    compact_dates = {day.isoformat().replace("-", ""): day for day in days}
    date_variants = {
        variant: day
        for text, day in compact_dates.items()
        for variant in (
            f" {text}",
            f"{text}  ",
            f"{day}",
            f"{text[:4]}/{day.month}/{day.day}",
            f"{day} 23:59:59",
        )
    }
    passes_filter = apply_column_function(
        spark,
        lambda text: date_range_prefilter(text, first, last),
        compact_dates | date_variants,
    )
    assert all(
        passes_filter[text] == (first <= day <= last)
        for text, day in compact_dates.items()
    )
    assert all(
        passes_filter[text]
        for text, day in date_variants.items()
        if first <= day <= last
    )


def test_parse_iso_date_requires_exact_format(spark):
    expected = {"2022-04-01": date(2022, 4, 1)} | dict.fromkeys(
        ["2022-4-1", "20220401", " 2022-04-01", "2022-02-30"]
    )
    assert apply_column_function(spark, parse_iso_date, expected) == expected


def test_parse_int(spark, either_mode):
    expected = {
        **{
            "0": 0,
            "-0": 0,
            "007": 7,
            "+7": 7,
            " 12 ": 12,
            "1e2": 100,
            "1E+2": 100,
            "15e-1": 2,
            "5.": 5,
        },
        **{
            ".5": 1,
            "-.5": -1,
            "2.5": 3,
            "-2.5": -3,
            "0.49": 0,
            "2.4999999999999999999": 2,
            " 1.5 ": 2,
        },
        **{
            "2147483647": 2147483647,
            "-2147483648": -2147483648,
            "2147483647.4": 2147483647,
        },
        **{
            "0e999": 0,
            "1e-999999999": 0,
            "0" * 60 + "1": 1,
            "1." + "0" * 60: 1,
            "1" + "0" * 50 + "e-50": 1,
        },
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                ".",
                "-",
                "e5",
                "1e",
                "1d",
                "1f",
                "NaN",
                "inf",
                "0x10",
                "1_000",
                "1,000",
            ]
        ),
        **dict.fromkeys(
            [
                "\t1",
                "1\n",
                "1 2",
                "--1",
                "١٢",
                "2147483648",
                "2147483647.5",
                "1e999999999",
                "9" * 5000,
            ]
        ),
    }
    assert apply_column_function(spark, parse_int, expected) == expected


def test_parse_double(spark, either_mode):
    expected = {"-12.5": -12.5, "+.5": 0.5, "1e2": 100.0} | dict.fromkeys(
        [None, "12f", "N/A", "NaN", "Infinity"]
    )
    assert apply_column_function(spark, parse_double, expected) == expected


def test_blank_to_null_trims_spaces_but_not_tabs(spark):
    expected = {None: None, "": None, "  ": None, " G ": "G", "\t": "\t", "i": "i"}
    assert apply_column_function(spark, blank_to_null, expected) == expected


def test_join_and_split_fields_round_trip_as_valid_csv(spark):
    rng = Random(1)
    rows = [
        tuple("".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(3))
        for _ in range(500)
    ]
    rows.append(('"' * 20_000, "," * 20_000, ""))
    line_col = join_fields([F.col(name) for name in "abc"])
    df = create_literal_table(spark, rows, "a string, b string, c string")
    for *fields, text, parsed_fields in df.select(
        "*", line_col, split_fields(line_col)
    ).collect():
        assert parsed_fields == fields == next(csv.reader([text]))


def test_parse_object_array_accepts_only_well_formed_arrays_of_objects(spark):
    expected = {
        "[]": [],
        ' [{"a": "x", "other": [1]}, {}]\n': [("x",), (None,)],
        '[{"a": 12}, {"a": true}, {"a": {"b": [1]}}, {"a": null}]': [
            ("12",),
            ("true",),
            ('{"b":[1]}',),
            (None,),
        ],
        json.dumps([{"a": 'é😀"\n]'}]): [('é😀"\n]',)],
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "Sorry.",
                '{"a": "x"}',
                '"[]"',
                '[{"a": "x"}',
                '[{"a": "x"},]',
            ]
        ),
        **dict.fromkeys(
            [
                "[{'a': 'x'}]",
                '[{"a": NaN}]',
                '[{"a": "x"}, 1]',
                '[{"a": "x"}, null]',
                '[[{"a": "x"}]]',
            ]
        ),
        **dict.fromkeys(
            [
                "```json\n[]\n```",
                "[{}] Done.",
                "[{}][{}]",
                "[{}],[{}]",
                "[{}]]",
                '[{}],[{"a":"1"}]]',
            ]
        ),
    }
    assert (
        apply_column_function(
            spark, lambda text: parse_object_array(text, ["a"]), expected
        )
        == expected
    )


def test_extract_mentions(spark):
    expected = {
        "-2.0celsius, −3 Celsius and 4.25 M/S.": [
            (-2.0, "celsius"),
            (-3.0, "celsius"),
            (4.25, "m/s"),
        ],
        "5-7mm, 1.2.3mm, .5 mm and 1mm2mm": [
            (-7.0, "mm"),
            (2.3, "mm"),
            (5.0, "mm"),
            (1.0, "mm"),
            (2.0, "mm"),
        ],
        "3 m but 4 mmé": [(3.0, "m"), (4.0, "mm")],
        "On 2023-01-05 at XAA00000001: 3 mmHg, 4  mm, 5°C, 6. mm": [],
        "9" * 100_000 + " x 1 mm": [(1.0, "mm")],
    }
    assert (
        apply_column_function(
            spark,
            lambda text: prose.extract_mentions(text, ["m", "mm", "m/s", "celsius"]),
            expected,
        )
        == expected
    )


def test_distances_across_the_date_line_and_at_the_pole(spark):
    pairs = [
        (0, 179.5, 0, -179.5, 111_195),
        (90, 10, 90, -70, 0),
        (5, 180, 5, -180, 0),
        (0, 0, 0, 180, 20_015_087),
    ]
    df = create_literal_table(
        spark, pairs, "a double, b double, c double, d double, metres int"
    )
    distance = distance_metres(
        to_point(F.col("a"), F.col("b")), to_point(F.col("c"), F.col("d"))
    )
    assert df.filter(distance != F.col("metres")).collect() == []
