"""Small synthetic test tables filled with edge-case values."""

from __future__ import annotations

import datetime
import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbstone.plans import register

NAN = math.nan
NOON = datetime.datetime(2026, 2, 1, 12)

LABELS = [
    *["Minor"] * 8,
    *[
        "PDO",
        "pdo",
        "Pdo",
        "P.D.O",
        "POD",
        "property damage only",
        "PDO ",
        " Minor\xa0",
        "minor",
    ],
    *["Serious", "Serious", "Serious and Empty Ones", "Fatal", "\tFatal\n", "", None],
]
TEXTS = [
    "Dry",
    "dry",
    " Dry",
    "",
    "it's",
    "a\\b",
    "${env:HOME}",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{BUS}",
    None,
]
NUMBERS = [0.0, -3.5, 0.1, 7.0, 7.0, 30.0, 150.0, 12345.678, NAN, None]
TIMES = [
    "08:05",
    "8:05",
    "23:59:59",
    "24:00",
    "8.05",
    " 08:30",
    "08:05\n",
    "07:60",
    "evening",
    "",
    None,
]
PLACES = [
    "A",
    "a",
    "B",
    "C",
    "C-1",
    "D",
    "E",
    "F",
    "G",
    "H",
    "\xc9cole",
    "\N{BUS}",
    "Hub",
    "Island",
]
WEIGHTS = [1.0, 1.0, 1.0, 2.0, 2.0, 2.5, 3.0, 9.0, 0.0, -1.0, NAN, math.inf, None]
PROBABILITIES = [
    *(
        [0.7, 0.1, 0.1, 0.1],
        [0.1, 0.6, 0.2, 0.1],
        [0.0, 0.4, 0.4, 0.2],
        [0.0, 0.0, 0.0, 1.0],
        [0.1, 0.1, 0.9, 0.0],
    ),
    *(
        [0.0] * 4,
        [0.5, 0.5],
        [70.0, 10.0, 10.0, 10.0],
        [0.5, None, 0.2, 0.3],
        [NAN, 0.5, 0.2, 0.3],
        [],
        None,
    ),
]


def write_edge_case_tables(output_dir: Path, template_dir: str) -> None:
    """Write every input table except the workbooks, using the schemas and stored models in ``template_dir``."""
    rng = random.Random(7)
    tables = {
        "crashes": _make_crashes(rng),
        "scene_reports": _add_duplicates(
            rng, [_make_report(rng, i) for i in range(40)]
        ),
        "prediction_log": _add_duplicates(
            rng, [_make_prediction(rng, i) for i in range(300)]
        ),
        "road_map": [
            {"place": place, "neighbors": _make_neighbors(rng, place)}
            for place in PLACES
        ],
        "road_lines": [
            {"line_no": i, "entered_at": NOON, "line_text": _make_road_line(rng)}
            for i in range(40)
        ],
        "goal_estimates": [
            {
                "goal": goal,
                "place": place,
                "estimate": rng.choice([0.0, 1.0, 2.0, 4.0, 20.0, NAN, math.inf, None]),
            }
            for goal in ("Hub", "C", "Island", "Yard", "Nowhere")
            for place in rng.sample(PLACES, 11)
        ],
        "route_requests": _add_duplicates(
            rng, [_make_request(rng, i) for i in range(150)]
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(
                rows, pq.read_schema(f"{template_dir}/{name}.parquet")
            ),
            output_dir / f"{name}.parquet",
        )
    for name in ("model_inputs", "model_layers"):
        shutil.copyfile(
            f"{template_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, 5) + rows[:1] * 20


def _make_attributes(rng: random.Random, columns) -> dict:
    return {
        name: rng.choice(NUMBERS if name in register.NUMERIC_ATTRIBUTES else TEXTS)
        for name in columns
    }


def _make_crashes(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(160):
        row = _make_attributes(rng, register.ATTRIBUTES) | dict.fromkeys(
            register.UNUSED_COLUMNS
        )
        row |= {
            "row_id": 3 * i - 20,
            "accident_type": rng.choice(LABELS),
            "crash_time": rng.choice(TIMES),
        }
        row |= {"place": rng.choice(["Hub", None, f"Place {i}", f"place {i}"])}
        # Columns that are constant, entirely missing, offset far from zero, or null in exactly 1 of 32 rows.
        row |= {
            "form_version": 0.1,
            "number_of_fatalities": 1.0,
            "speed_limit": None,
            "land_use": None,
        }
        row |= {"number_of_minor_injuries": NAN, "easting": 1e5 + rng.random()}
        row |= {"accident_id": None if i % 32 == 0 else 5}
        rows.append(row)
    return rows


def _make_report(rng: random.Random, report_id: int) -> dict:
    received_at = NOON + datetime.timedelta(hours=rng.randrange(60))
    delay = datetime.timedelta(seconds=rng.choice([0, 3600, 3601, 800_000]))
    occurred_at = rng.choice([received_at - delay] * 5 + [None])
    place = rng.choice([*PLACES, "Yard", " Hub", None])
    report = {
        "report_id": report_id,
        "received_at": received_at,
        "occurred_at": occurred_at,
        "place": place,
    }
    return report | _make_attributes(rng, register.SCENE_COLUMNS)


def _make_prediction(rng: random.Random, prediction_id: int) -> dict:
    return {
        "prediction_id": prediction_id,
        "scored_at": NOON + datetime.timedelta(hours=rng.choice([0, 0, 12])),
        "model_name": rng.choice(["a", "a", "B", "\xe9"]),
        "row_id": rng.choice([None, 0, *range(-20, 70, 3)]),
        "probabilities": rng.choice(PROBABILITIES),
    }


def _make_neighbors(rng: random.Random, place: str) -> list | None:
    if place in ("Island", "H"):
        return None if place == "Island" else []
    destinations = [*PLACES[:-1], "Hub", "Yard", None]
    return [None] + [
        {"neighbor": rng.choice(destinations), "weight": rng.choice(WEIGHTS)}
        for _ in range(5)
    ]


def _make_road_line(rng: random.Random) -> str | None:
    cost = rng.choice(
        [
            "1",
            "2",
            "2.50",
            "03",
            "7",
            "0",
            "0.0",
            "-1",
            "1e2",
            "5.",
            ".5",
            "\N{ARABIC-INDIC DIGIT ONE}",
        ]
    )
    fields = [rng.choice([*PLACES, "Yard"]), rng.choice(PLACES), cost, "extra"][
        : rng.choice([0, 2, 4, *[3] * 9])
    ]
    line = (
        rng.choice(["", " "])
        + rng.choice([" ", "\t", "\xa0 "]).join(fields)
        + rng.choice(["", "\n"])
    )
    return rng.choice([line] * 15 + [None])


def _make_request(rng: random.Random, request_id: int) -> dict:
    raw_places = [
        *PLACES,
        "Hub",
        "Hub",
        " C\t",
        "\xa0B\n",
        "hub",
        "Yard",
        "",
        " " * 5000 + "x",
        None,
    ]
    return {
        "request_id": request_id,
        "requested_at": NOON,
        "start_place": rng.choice(raw_places),
        "goal_place": rng.choice(raw_places),
    }
