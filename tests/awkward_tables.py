"""Synthetic silver tables with a high rate of nulls, ties, zeros, duplicates and orphan records."""

import random
from datetime import date
from itertools import product

import pyarrow.parquet as pq

from lapwright.sources.tables import SCHEMAS, table_path
from tests.builders import make_arrow_table

DRIVERS = {
    "ada": "ADA",
    "Ada": "ADB",
    " bo": "BOB",
    "cé": "cel",
    "o'di": "ODI",
    "zed": None,
    "😀": "EMO",
    "ｚ": "WID",
}
COMPOUNDS = [
    "SOFT",
    "SOFT",
    "MEDIUM",
    "HARD",
    "WET",
    "soft",
    "nan",
    "it's ${odd}\\",
    "",
    None,
]


def write(folder: str, seed: int = 7) -> str:
    """Write all input tables to ``folder`` as Parquet; the landing tables are left empty."""
    rng = random.Random(seed)
    tables = {name: [] for name in SCHEMAS}
    for season, race_round in product(
        (2017, 2019, 2022, 2024), (1, 2, 3, 5_000_000_000)
    ):
        race = {
            "season": season,
            "round": race_round,
            "circuit_id": rng.choice(["ring", "ring", "Ring", "oval"]),
        }
        for name, generate_rows in _ROW_GENERATORS.items():
            if rng.random() < 0.9:
                tables[name] += [race | row for row in generate_rows(rng, season)]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), table_path(folder, name))
    return folder


def _random_session(chance: random.Random, season: int) -> dict:
    header = {"circuit": "Ring", "event_name": "Ring Trophy", "event_location": "Here"}
    return header | {
        "event_date": date(season, 5, 1),
        "session_code": chance.choice("RRRRRRS"),
    }


def _random_calendar(chance: random.Random, season: int) -> list[dict]:
    race_dates = [None, date(season, 5, 1), date(season, 5, 2)]
    return [
        {
            "race_date": chance.choice(race_dates),
            "race_name": chance.choice([None, "A", "a"]),
            "race_time": chance.choice("12"),
        }
        for _ in range(chance.randint(1, 3))
    ]


def _random_results(chance: random.Random, season: int) -> list[dict]:
    return [
        {
            "driver_id": driver,
            "driver_code": code,
            "driver_number": chance.choice([number] * 10 + [1, None]),
            "driver_given_name": chance.choice([None, " Al", "Éa"]),
            "driver_family_name": chance.choice([None, "Bee ", "Cee"]),
            "constructor_id": chance.choice([None, "red", "Red", "blue"]),
            "constructor_name": chance.choice([None, "Old", "New"]),
            "finish_position": chance.choice([None, 1, 1, 2, 3, 4, 11]),
            "grid": chance.choice([None, 0, 1, 2, 3, 6, 16, 22]),
            "laps": chance.choice([None, 0, 20, 28]),
            "status": chance.choice([None, "Finished", "Engine", ""]),
            "race_time": chance.choice([None, "", "+1.000"]),
            "fastest_lap": chance.choice([None, 3]),
        }
        for number, (driver, code) in enumerate(DRIVERS.items(), 1)
        if chance.random() < 0.85
    ]


def _random_laps(chance: random.Random, season: int) -> list[dict]:
    default_pool = [None, 0.0, 88.5, 89.0, 90.0, 90.0, 90.0, 90.25, 91.125, 120.0]
    time_pools = [default_pool] * 20 + [[None], [0.0], [180.0], [181.0, 700.0, None]]
    time_pools = chance.choice([time_pools] * 6 + [[[0.0, 0.0, 0.0, 90.0]], [[None]]])
    pool_by_lap = {
        lap: chance.choice(time_pools) for lap in range(1, 29) if chance.random() < 0.95
    }
    return [
        {
            "driver_id": driver,
            "lap": lap,
            "lap_time_seconds": chance.choice(pool_by_lap[lap]),
        }
        for driver, lap in product([*DRIVERS, "stranger"], pool_by_lap)
        if chance.random() < 0.95
    ]


def _random_pit_stops(chance: random.Random, season: int) -> list[dict]:
    laps = [None, 3, 3, 4, 9, 99]
    durations = [None, 0.0, 22.5, 23.0, 23.1, 23.9, 60.0, 60.001, 900.0]
    return [
        {
            "driver_id": driver,
            "stop": stop,
            "lap": chance.choice(laps),
            "duration": chance.choice(durations),
        }
        for driver in [*DRIVERS, "stranger"]
        for stop in range(1, chance.randint(1, 5))
    ]


def _random_tyres(chance: random.Random, season: int) -> list[dict]:
    distinct_rows = {}
    for number, code in [
        *enumerate(DRIVERS.values(), 1),
        (1, "ada"),
        (None, "NIL"),
        (3, "BAD"),
    ]:
        for lap_number in chance.choices([*range(1, 29), 63, 64, 65, 128], k=30):
            row = _random_session(chance, season) | {
                "timing_code": code,
                "driver_number": number if chance.random() < 0.997 else 99,
                "lap_number": lap_number,
                "stint": chance.choice([1 + lap_number // 15] * 8 + [2, None]),
                "compound": chance.choice(COMPOUNDS),
                "tyre_life": chance.choice([None, 0, 1, 5, 6, 40, 41]),
            }
            distinct_rows[tuple(row.items())] = row
    return list(distinct_rows.values())


def _random_weather(chance: random.Random, season: int) -> list[dict]:
    air_temps = chance.choice([[None], [20.1], [None, 19.5, 20.1, 21.7]])
    rainfall_values = chance.choice([[None], [False, None], [True, False, None]])
    rows = [
        _random_session(chance, season)
        | {
            "weather_time_seconds": chance.choice(
                [None, 0.0, 60.0, 90.0, 180.0, 180.0004, 600.0, 1500.5]
            ),
            "air_temp": chance.choice(air_temps),
            "track_temp": chance.choice([None, 0.0, 30.2, 31.0]),
            "humidity": chance.choice([None, 50.0]),
            "rainfall": chance.choice(rainfall_values),
            "wind_direction": chance.randrange(360),
            "wind_speed": chance.choice([0.0, 1.5]),
        }
        for _ in range(chance.randint(1, 14))
    ]
    return rows + rows[:2]


_ROW_GENERATORS = {
    "race_calendar": _random_calendar,
    "race_results": _random_results,
    "lap_times": _random_laps,
    "pit_stops": _random_pit_stops,
    "tyre_laps": _random_tyres,
    "weather_readings": _random_weather,
}
