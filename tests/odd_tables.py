"""A small dataset covering every kind of edge-case row. All values, including the corrupted text, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from gatelag.schema import (
    CATEGORY_FIELDS,
    CLOCK_FIELDS,
    HEADER_NAMES,
    INTEGER_FIELDS,
    RECORD_FIELDS,
)
from tests.support import timestamp_at, record, write_parquet_atomically

EDGE_CASE_INTEGERS = [
    None,
    "",
    "NA",
    "+5",
    "5.",
    "-3.9",
    ".5",
    "-.5",
    " 12\t",
    "007",
    "1e2",
    "2147483648",
    "-",
    ".",
    "７",
]
EDGE_CASE_INTEGERS += ["1,5", "1-2", "\x015", "40000", "-70000"]
EDGE_CASE_CLOCKS = [
    None,
    "",
    "NA",
    "0930",
    "2400",
    "2530",
    "1275",
    "9:30",
    "12345",
    " 930",
    "+930",
    "930.0",
    "5",
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "NA",
    "aaa",
    "AAA ",
    "10",
    "9",
    "T1, spare",
    "back\\slash\\",
    "x" * 2000,
    "é",
]
EDGE_CASE_CATEGORIES += [
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{AIRPLANE DEPARTURE}",
    "\N{REPLACEMENT CHARACTER}",
]
EDGE_CASE_FLAGS = [None, "1", "0.0", "00", " 0", "NA"]

_EDGE_CASE_VALUES = {
    **dict.fromkeys(INTEGER_FIELDS, EDGE_CASE_INTEGERS),
    **dict.fromkeys(CLOCK_FIELDS, EDGE_CASE_CLOCKS),
    **dict.fromkeys(CATEGORY_FIELDS, EDGE_CASE_CATEGORIES),
    "cancelled": EDGE_CASE_FLAGS,
}


def make_edge_case_record(rng: random.Random, flight_id: int) -> dict:
    """Generate a realistic flight with edge-case values in about 1 in 30 fields. A third of flights share one origin."""

    def to_hhmm(minutes: int) -> int:
        return minutes % 1440 // 60 * 100 + minutes % 60

    scheduled_dep = rng.randrange(300, 1380)
    distance = rng.randrange(80, 2600)
    taxi_out = rng.randrange(4, 40)
    dep_delay = int(rng.expovariate(1 / 25)) - 12
    duration = distance // 8 + rng.randrange(20, 50)
    values = {
        "flight_year": rng.choice([1999, 2001, 2005, 2007, 2008]),
        "flight_month": rng.randrange(1, 13),
        "day_of_month": rng.randrange(1, 4),
        "day_of_week": rng.randrange(1, 8),
        "dep_time": to_hhmm(scheduled_dep + dep_delay),
        "crs_dep_time": to_hhmm(scheduled_dep),
        "crs_arr_time": to_hhmm(scheduled_dep + duration),
        "unique_carrier": f"Z{rng.randrange(4)}",
        "flight_num": rng.randrange(40),
        "tail_num": f"T{rng.randrange(300)}",
        "origin": rng.choice(
            ["HUB", "HUB", "AAA", "BBB", "CCC", f"R{rng.randrange(60)}"]
        ),
        "dest": f"D{rng.randrange(9)}",
        "crs_elapsed_time": duration,
        "arr_delay": dep_delay + taxi_out - rng.randrange(10, 30),
        "dep_delay": dep_delay,
        "distance": distance,
        "taxi_out": taxi_out,
    }
    overrides = {
        name: rng.choice(choices)
        for name, choices in _EDGE_CASE_VALUES.items()
        if rng.random() < 1 / 30
    }
    return record(
        flight_id, **{name: str(value) for name, value in values.items()} | overrides
    )


def format_csv_line(values: list[str | None]) -> str:
    return ",".join(
        f'"{value}"' if value and ("," in value or "\\" in value) else value or ""
        for value in values
    )


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    flights = [make_edge_case_record(rng, i * 1_000_003) for i in range(-300, 1200)]
    flights += [{**flights[0], "flight_id": i} for i in range(1, 30)]

    def random_event_time(hours: range):
        return None if rng.random() < 0.05 else timestamp_at(rng.choice(hours))

    def simulate_delivery(messages: list[dict]) -> list[dict]:
        messages = [
            {**message, "received_at": timestamp_at(rng.uniform(0, 300))}
            for message in messages
        ]
        return (
            messages + rng.sample(messages, 40) + [messages[0]] * (len(messages) // 2)
        )

    takeoffs = [
        {
            **make_edge_case_record(rng, 100 + i),
            "took_off_at": random_event_time(range(0, 48, 6)),
        }
        for i in range(300)
    ]
    reported_ids = [
        *range(150, 450),
        *[flight["flight_id"] for flight in flights[:100]],
        *[151] * 200,
    ]
    reports = [
        {
            **make_edge_case_record(rng, rng.choice(reported_ids)),
            "report_id": i,
            "reported_at": random_event_time(range(0, 78, 6)),
        }
        for i in range(900)
    ]

    files, lines = [], [("unlisted.csv", "a,b")]
    for name in [
        *[f"{year}.csv" for year in range(1986, 2010)],
        "2008_draft.csv",
        "notes 100%.csv",
    ]:
        column_order = (
            rng.sample(RECORD_FIELDS, len(RECORD_FIELDS))
            if rng.random() < 0.2
            else RECORD_FIELDS
        )
        header = ",".join(
            f'"{HEADER_NAMES[field]}"' if name == "2003.csv" else HEADER_NAMES[field]
            for field in column_order
        )
        if name == "2009.csv":
            header = header.replace("TaxiIn", '"Gate,Stand",Year,year')
        files.append({"file_name": name, "header_line": header})
        num_rows = {"1986.csv": 0, "1990.csv": 0, "2008.csv": 400}.get(name, 50)
        csv_lines = [
            format_csv_line([*map(make_edge_case_record(rng, 0).get, column_order)])
            for _ in range(num_rows)
        ]
        if csv_lines:
            csv_lines += [
                "",
                "   ",
                header,
                csv_lines[0],
                csv_lines[1] + ",",
                csv_lines[2] + ",x,y",
                "2008,1",
                "#" + csv_lines[3],
                ",,,",
            ]
        lines += [(name, text) for text in rng.sample(csv_lines, len(csv_lines))]
    lines += [("2008.csv", "\t"), ("2008.csv", " \x01\t")]

    tables = {
        "flights": flights,
        "takeoffs": simulate_delivery(takeoffs),
        "flight_reports": simulate_delivery(reports),
        "year_files": files,
        "flight_lines": [
            dict(line_id=i, file_name=name, line_text=text)
            for i, (name, text) in enumerate(lines)
        ],
    }
    for name, rows in tables.items():
        write_parquet_atomically(
            output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows))
        )
