"""Measures at the grain of an entry or a race.

Laps, stops and stints each have many rows per entry. Each is aggregated to one row per entry before joining, to
avoid join fan-out.
"""

from pyspark.sql import DataFrame

from lapwright.domain import STOP_LIMIT_SECONDS
from lapwright.functions.numeric import small_median
from lapwright.functions.sql import named_columns
from lapwright.gold.stints import compute_stint_features

RESULT_COLUMNS = [
    "grid",
    "finish_position",
    "status",
    "points",
    "laps",
    "race_time",
    "race_time_millis",
]
CLIMATE_MEASURES = ["air_temp", "track_temp", "humidity", "pressure", "wind_speed"]

_COUNT_COLUMNS = [
    "analysed_laps",
    "available_laps",
    "pit_count",
    "stint_count",
    "compound_count",
]


def classify_stops(
    pit_stops: DataFrame, limit_seconds: float = STOP_LIMIT_SECONDS
) -> DataFrame:
    """Flag each stop as ``conventional`` or ``extreme``. Both flags are null if the duration is null."""
    return pit_stops.selectExpr(
        "*",
        "duration AS duration_seconds",
        f"duration <= {limit_seconds} AS conventional",
        f"duration > {limit_seconds} AS extreme",
    )


def compute_entry_measures(
    results: DataFrame,
    driver_pace: DataFrame,
    stops: DataFrame,
    stints: DataFrame,
    entry_key: list[str],
) -> DataFrame:
    """Join each entry's pace, stop and stint measures to ``results``. All four inputs must contain ``entry_key``.

    ``driver_pace`` is the output of ``compute_driver_pace``. Entries with no detail rows get zero counts and null medians.
    """
    stop_summary = stops.groupBy(*entry_key).agg(
        *named_columns(
            pit_count="count(*)",
            pit_median_seconds=small_median("if(conventional, duration_seconds, NULL)"),
        )
    )
    return (
        results.join(driver_pace, entry_key, "left")
        .join(stop_summary, entry_key, "left")
        .join(compute_stint_features(stints, entry_key), entry_key, "left")
        .selectExpr(
            f"* EXCEPT (reduced_sample, {', '.join(_COUNT_COLUMNS)})",
            "coalesce(reduced_sample, true) AS reduced_sample",
            *(f"coalesce({column}, 0) AS {column}" for column in _COUNT_COLUMNS),
            "grid - finish_position AS positions_gained",
        )
    )


def compute_climate_features(weather: DataFrame, race_key: list[str]) -> DataFrame:
    """Average the weather readings per race, and set ``rained`` if any reading recorded rainfall."""
    mean_exprs = {f"{measure}_mean": f"avg({measure})" for measure in CLIMATE_MEASURES}
    return weather.groupBy(*race_key).agg(
        *named_columns(**mean_exprs, rained="bool_or(rainfall IS TRUE)")
    )
