"""A small synthetic championship dataset in which winners mostly start at the front of the grid.

It deliberately includes edge cases: rows with no driver abbreviation, duplicate rows, races with
zero or two winners, missing and malformed values, a series with no winners, and entrants absent
from the training data.
"""

import random
from pathlib import Path

from chicane.settings import Settings
from chicane.sources import tables
from tests.support import format_duration, write_input

# A few trees are enough for a dataset this small.
SMALL_ENSEMBLE_SETTINGS = Settings(
    params={
        "random_forest": {"numTrees": 20},
        "boost_sampled": {"maxIter": 10},
        "boost_leafy": {"maxIter": 4},
        "boost_long": {"maxIter": 15},
    }
)

DRIVER_NUMBERS = range(1, 9)
SERIES_WITHOUT_WINNERS = 3
EVENTS = [
    {"series_id": series, "season": season, "round_no": round_no}
    for series, n_events in ((1, 14), (2, 8), (SERIES_WITHOUT_WINNERS, 3))
    for season in (2020, 2022, 2024)
    for round_no in range(1, n_events + 1)
]

ENTRIES = [
    {
        "series_id": series,
        "event_code": "2025_1",
        "grid_pos": str(driver_number),
        "driver_number": str(driver_number),
        "driver": f"Driver {driver_number}",
        "team": f"T{driver_number // 2}",
        "abbreviation": f"D{driver_number}",
        "q1": f"1:2{driver_number}.500",
    }
    for series in (1, 2)
    for driver_number in DRIVER_NUMBERS
] + [
    {
        "event_code": "2025_1",
        "grid_pos": "PL",
        "team": "New",
        "abbreviation": "NEW",
        "q1": "-",
    },
    {"event_code": "2025_2"},
    {"event_code": "2025_2"},
]


def write_championship(folder: Path) -> str:
    rng = random.Random(7)
    results, laps, weather, manifest = [], [], [], []
    for event in EVENTS:
        grid = rng.sample(DRIVER_NUMBERS, len(DRIVER_NUMBERS))
        results += _generate_race_results(event, grid, rng)
        for session_code in "QR":
            session = {**event, "session_code": session_code}
            laps += _generate_laps(session, grid, rng)
            weather += [
                {
                    **session,
                    "session_time": format_duration(60 * minute),
                    "air_temp": rng.gauss(20, 3),
                }
                for minute in range(rng.randrange(3))
            ]
            manifest += [
                {**session, "table_kind": kind}
                for kind in ("results", "laps", "weather")
            ]
    write_input(folder, tables.SESSION_RESULTS, results)
    write_input(folder, tables.LAPS, laps)
    write_input(folder, tables.WEATHER_SAMPLES, weather)
    write_input(folder, tables.SESSION_MANIFEST, manifest)
    return write_input(folder, tables.ENTRY_SHEETS, ENTRIES)


def _generate_race_results(
    event: dict, grid: list[int], rng: random.Random
) -> list[dict]:
    finish_order = sorted(
        grid, key=lambda driver_number: grid.index(driver_number) + rng.gauss(0, 0.8)
    )
    has_winner = event["series_id"] != SERIES_WITHOUT_WINNERS
    rows = [
        {
            **event,
            "abbreviation": f"D{driver_number}" if rng.random() > 0.02 else None,
            "driver_number": driver_number,
            "team_id": rng.choices([f"T{driver_number // 2}", None, ""], [30, 1, 1])[0],
            "grid_position": (
                grid.index(driver_number) + 1.0 if rng.random() > 0.02 else float("nan")
            ),
            "classified_position": str(position) if has_winner else "R",
            "points": 9.0 - position,
            "race_time": format_duration(5400 + position),
        }
        for position, driver_number in enumerate(finish_order, start=1)
    ]
    return rows + [row for row in rows if rng.random() < 0.03]


def _generate_laps(session: dict, grid: list[int], rng: random.Random) -> list[dict]:
    return [
        {
            **session,
            "driver_number": driver_number,
            "lap_number": float(lap),
            "lap_time": (
                format_duration(80 + grid_index + rng.random())
                if rng.random() > 0.1
                else "NaT"
            ),
            "compound": rng.choice(["SOFT", "HARD", None]),
            "speed_st": rng.gauss(300, 5),
        }
        for grid_index, driver_number in enumerate(grid)
        for lap in range(1, 4)
    ]
