"""Small, deterministic input tables with a high rate of edge cases. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import cos, tau
from random import Random

from tests.builders import (
    ELEMENTS,
    make_call,
    make_inventory_line,
    make_item,
    make_reading,
    make_station_line,
)

STATIONS = [f"X{'AB'[i % 2]}A{i:08d}" for i in range(12)]
TARGET_STATIONS = STATIONS[:8]
START_DATE = date(2022, 2, 10)

_EDGE_CASE_DATES = [
    None,
    "",
    "2023",
    "2023-02",
    "20230230",
    "2023-1/5",
    "1.2.2023",
    "\t20230105",
    "20230105\n",
    "٢٠٢٣٠١٠٥",
]
_EDGE_CASE_VALUES = [
    *(None, "", "  ", "-9999", "-9998.5", "-99999"),
    *("1e2", ".5", "5.", "-2.5", "+7", " 8 ", "9d", "NaN", "3e10"),
]
_EDGE_CASE_FLAGS = ["", " ", " T", "t", "T", "\t", "I", "i", "X "]


def generate_messy_tables() -> dict[str, list]:
    """Return the generated rows for each input table, keyed by table name."""
    rng = Random(7)
    return {
        "observations": _observations(rng),
        "observation_lines": _generate_delivery_lines(rng),
        "station_lines": _generate_station_lines(rng),
        "inventory_lines": _generate_inventory_lines(rng),
        "country_lines": [
            "XA Ñandia",
            "XA Andia",
            "",
            " \t",
            "NA North",
            "XQ",
            "XB " + "Long " * 20,
        ],
        "target_stations": [
            *(
                (rng.choice(["Ärby", "Zeeton", "arby", None]), station)
                for station in TARGET_STATIONS * 2
            ),
            *(
                ("Nowhere", station)
                for station in (
                    None,
                    None,
                    STATIONS[9] + " ",
                    STATIONS[0].lower(),
                    "XZ000000000",
                )
            ),
        ],
        "landed_files": [
            (path, 0, datetime(2024, 10, 1))
            for path in (
                "metadata/countries.txt",
                *(
                    f"observations/{TARGET_STATIONS[0]}.csv.gz{suffix}"
                    for suffix in ("", ".tmp")
                ),
            )
        ],
        "narratives": _generate_narratives(rng),
        "narrative_calls": _generate_calls(rng),
    }


def _observations(rng: Random) -> list[tuple]:
    rows = []
    for station_index, station in enumerate(STATIONS[:11]):
        for offset in range(
            820 if station_index < 6 else 90 + 40 * (station_index % 2)
        ):
            day = START_DATE + timedelta(offset)
            if station_index > 1 and rng.random() < 0.01 * station_index:
                continue
            temperature = round(
                100
                + 12 * station_index
                - 90 * cos(tau * offset / 365.25)
                + rng.gauss(0, 35)
            )
            values = {
                "TMAX": 77 if station_index == 1 and 100 < offset < 125 else temperature
            }
            if rng.random() < 0.01:
                values["TMAX"] += rng.choice([-800, 500])
            for element in rng.sample(
                ["TMIN", "TAVG", "PRCP", "SNOW", "SNWD", "AWND", "WSFG"], 2
            ):
                values[element] = (
                    temperature - rng.randrange(-9, 90)
                    if element[0] == "T"
                    else rng.randrange(40)
                )
            for element, value in values.items():
                rows += _generate_reading_versions(
                    rng,
                    station,
                    day,
                    element,
                    value,
                    spoil=0.04 if station_index > 1 else 0,
                )
    return rows


def _generate_reading_versions(
    rng: Random, station: str, day: date, element: str, value: int, spoil: float
) -> list[tuple]:
    def maybe_corrupt(clean_value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < spoil else clean_value

    date_variants = [
        f"{day}",
        f" {day:%Y%m%d} ",
        f"{day.year}/{day.month}/{day.day}",
        f"{day} 07:30:00",
    ]
    return [
        make_reading(
            maybe_corrupt(station, [None, station.lower(), station + " "]),
            maybe_corrupt(day, _EDGE_CASE_DATES + date_variants * 2),
            maybe_corrupt(element, [None, element.lower(), ""]),
            maybe_corrupt(
                value + (rng.randrange(-1, 2) if version and spoil else 0),
                _EDGE_CASE_VALUES,
            ),
            *(maybe_corrupt(None, _EDGE_CASE_FLAGS) for _ in range(3)),
            landed=datetime(day.year, day.month, day.day)
            + timedelta(rng.choice([1, 1, 40, 600]) if version else 1),
        )
        for version in range(rng.choice([1, 1, 1, 1, 2, 4]))
    ]


def _generate_delivery_lines(rng: Random) -> list[tuple]:
    files = {"2024-10-01/empty.csv.gz": ["", ""]}
    for delivery_date in ("2024-10-07", "2024-10-14"):
        for station in STATIONS[:3]:
            files[f"{delivery_date}/{station}.csv.gz"] = [
                f"{station},202301{day:02d},{rng.choice(['TMAX', 'PRCP'])},{rng.choice(['1', '', 'x'])},,,7,"
                for day in rng.choices(range(1, 20), k=25)
            ]
    files["2024-10-21/with space+%41.csv.gz"] = [
        '"a,b","say ""hi""","",,  ,é,"""",\\',
        "",
        ",,,,,,,",
    ]
    files["2024-10-21/short.csv.gz"] = [
        f"{STATIONS[0]},20230101,TMAX,999,,,7,",
        "a,b",
        "," * 300,
    ]
    files["2024-10-21/spaces.csv.gz"] = [f"{STATIONS[0]},20230102,TMAX,999,,,7,", " "]
    return [
        (path, 3 * line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _generate_station_lines(rng: Random) -> list[str]:
    lines = [
        "",
        "\t ",
        "XQ0SHORT",
        make_station_line(""),
        make_station_line(STATIONS[1], "N/A", "12f", "-999.9", "ZZ"),
    ]
    for station in STATIONS[:7] + STATIONS[8:] + [f"NAV{i:08d}" for i in range(40)]:
        longitude = (180 + rng.uniform(-0.12, 0.12) + 180) % 360 - 180
        name = rng.choice(["\tØSTER", 'THE "MILL"', "DAM, UPPER", ""])
        lines.append(
            make_station_line(
                station,
                f"{rng.uniform(60, 60.12):.4f}",
                f"{longitude:.4f}",
                "1e2",
                name,
                "NA",
            )
        )
    return [*lines, lines[6], make_station_line("XQ0OFFEARTH", "91.0", "181.0")]


def _generate_inventory_lines(rng: Random) -> list[str]:
    year_ranges = [(2000, 2025)] * 6 + [
        (2024, 2024),
        (1990, 2021),
        (2025, 2020),
        ("19x0", 2025),
        ("2e3", 2022),
    ]
    stations = STATIONS[1:6] + STATIONS[7:] + [f"NAV{i:08d}" for i in range(30)] + [""]
    inventory_keys = [
        (station, name)
        for station in stations
        for name in ("TMAX", "TMIN", "PRCP", "snow", "WSFG")
    ]
    return [
        *(make_inventory_line(STATIONS[0], element[0]) for element in ELEMENTS),
        *(
            make_inventory_line(*key, *rng.choice(year_ranges))
            for key in inventory_keys
            if rng.random() < 0.9
        ),
        "",
        STATIONS[6],
    ]


def _generate_narratives(rng: Random) -> list[tuple]:
    phrases = [
        *(
            "7.7 celsius",
            "7.75CELSIUS",
            "−7.7 celsius",
            "7.7°C",
            "7.7  celsius",
            "0 mm",
            "1.2.3mm",
            "3 mmHg",
            "0.4m/s",
        ),
        *(
            "a TRACE",
            "Unavailable",
            "on 2022-06-01",
            'a "quote",',
            "back\\slash\\",
            "two\r\nlines",
            " ",
            "é😀",
        ),
    ]
    keys = {
        (rng.choice(STATIONS), START_DATE + timedelta(rng.randrange(30, 140)))
        for _ in range(500)
    }
    return [
        (
            *key,
            " ".join(rng.sample(phrases, rng.randrange(4))),
            rng.choice(["small", "large", "", None]),
            rng.choice(
                [None, datetime(2022, 7, 1, 0, 0, 0, 120), datetime(2024, 5, 1)]
            ),
        )
        for key in sorted(keys)
    ]


def _generate_calls(rng: Random) -> list[tuple]:
    days = [f"2022-04-{day:02d}" for day in range(1, 13)] + ["2022-02-30", "2022-4-1"]
    calls = []
    for call_id in rng.sample(range(1000), 120):
        keys = [
            (rng.choice(STATIONS[5:9]), rng.choice(days))
            for _ in range(rng.randrange(5))
        ]
        items = [
            make_item(*key, rng.choice(["Mild.", "", 12, None, f"Call {call_id}."]))
            for key in keys
        ]
        items += rng.sample(
            [make_item(STATIONS[0], "2022-04-01"), {}, {"mood": []}, *items],
            rng.randrange(2),
        )
        text = json.dumps(items)
        response = rng.choice(
            [text] * 8
            + [
                text[:-2],
                f"```json\n{text}\n```",
                f"{text} Done.",
                text[1:-1],
                "",
                None,
            ]
        )
        calls.append(
            make_call(
                call_id,
                keys
                + rng.sample(
                    [None, (None, days[0]), (STATIONS[5], None)], rng.randrange(2)
                ),
                response,
                at=datetime(2024, 6, rng.randrange(7, 11), rng.randrange(3)),
                run=rng.choice([1, 1, 1, 2, 3]),
                model=rng.choice(["small", "large", None]),
                error=rng.choice([None] * 8 + ["429 quota", " 429", ""]),
            )
        )
    return calls
