"""Pit-stop durations, causes of extremely long stops, and race outcomes by stop count."""

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, RACE_KEY, RACE_LAP_KEY, STOP_LIMIT_SECONDS
from lapwright.functions.numeric import percent, small_median
from lapwright.functions.sql import literal, named_columns, over
from lapwright.gold.pace import is_stoppage
from lapwright.operators.frames import lookup
from lapwright.operators.quantiles import (
    describe_histogram,
    describe_columns,
    histogram,
)

# Lap offsets from a pit stop to a stoppage; the pit-stop and lap tables can record the same event one lap apart.
_EVENT_LAP_OFFSETS = {
    "event_same_lap": 0,
    "event_next_lap": 1,
    "event_previous_lap": -1,
}


def summarize_durations_by_season(
    pit_stops: DataFrame, limit_seconds: float = STOP_LIMIT_SECONDS
) -> DataFrame:
    """Aggregate stop durations per circuit and season, including extreme stops."""
    group_cols = ["circuit_id", "season"]
    counts = named_columns(
        stops="count(*)", extreme_stops=f"count_if(duration > {limit_seconds})"
    )
    duration_stats = describe_histogram(
        histogram(pit_stops, group_cols, "duration"), group_cols, fixed_groups=True
    ).selectExpr(
        *group_cols,
        "mean_value AS mean_seconds",
        "p50 AS median_seconds",
        "min_value AS min_seconds",
        "max_value AS max_seconds",
    )
    return pit_stops.groupBy(*group_cols).agg(*counts).join(duration_stats, group_cols)


def summarize_stops(
    pit_stops: DataFrame, limit_seconds: float = STOP_LIMIT_SECONDS
) -> DataFrame:
    """Aggregate stops per entry. Unlike in the star schema, a stop with a null duration counts as conventional."""
    return (
        pit_stops.selectExpr(
            *ENTRY_KEY,
            f"(duration > {limit_seconds}) IS TRUE AS extreme",
            "if(extreme, NULL, duration) AS seconds",
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            *named_columns(
                pit_count="count(*)",
                conventional_count="count_if(NOT extreme)",
                extreme_count="count_if(extreme)",
                pit_total_seconds="sum(if(extreme, NULL, coalesce(seconds, 0)))",
                pit_mean_seconds="avg(seconds)",
                pit_median_seconds=small_median("seconds"),
                pit_max_seconds="max(seconds)",
            )
        )
    )


def join_stops_with_outcomes(
    stops: DataFrame, results: DataFrame, pace: DataFrame
) -> DataFrame:
    """Left-join each entry's result and ``summarize_pace`` metrics onto the output of ``summarize_stops``."""
    outcome_cols = (
        "grid",
        "finish_position",
        "status",
        "grid - finish_position AS positions_gained",
    )
    return stops.join(
        results.selectExpr(*ENTRY_KEY, *outcome_cols), ENTRY_KEY, "left"
    ).join(
        pace.select(*ENTRY_KEY, "pace_pct", "analysed_laps", "reduced_sample"),
        ENTRY_KEY,
        "left",
    )


def summarize_outcomes_by_stop_count(
    results: DataFrame, stops: DataFrame, pace: DataFrame
) -> DataFrame:
    """Aggregate finishing position, positions gained and pace by stop count, over all classified results."""
    entries = (
        results.filter("finish_position IS NOT NULL")
        .selectExpr(
            *ENTRY_KEY, "finish_position AS place", "grid - finish_position AS gain"
        )
        .join(stops.select(*ENTRY_KEY, "pit_count"), ENTRY_KEY, "left")
        .join(pace.select(*ENTRY_KEY, "pace_pct"), ENTRY_KEY, "left")
        .fillna({"pit_count": 0})
    )
    return describe_columns(
        entries, ["pit_count"], ["place", "gain", "pace_pct"]
    ).selectExpr(
        "pit_count",
        "place.n AS driver_races",
        f"{percent('place.n', f'sum(place.n) {over()}')} AS driver_races_pct",
        "place.mean_value AS mean_position",
        "place.p50 AS median_position",
        "gain.mean_value AS mean_gained",
        "gain.p50 AS median_gained",
        "pace_pct.p50 AS median_pace_pct",
    )


def build_extreme_stop_context(
    pit_stops: DataFrame,
    baselines: DataFrame,
    limit_seconds: float = STOP_LIMIT_SECONDS,
) -> DataFrame:
    """Return the stops longer than ``limit_seconds``, flagging stoppages on the same or an adjacent lap.

    Each row also includes statistics for all extreme stops on that lap.
    """
    nearby_stoppages = (
        baselines.filter(is_stoppage())
        .selectExpr(
            *RACE_KEY,
            "lap AS stopped_lap",
            f"explode({literal(list(_EVENT_LAP_OFFSETS.values()))}) AS distance",
        )
        .selectExpr(*RACE_KEY, "stopped_lap - distance AS lap", "distance")
        .groupBy(*RACE_LAP_KEY)
        .agg(
            *named_columns(
                **{
                    flag: f"bool_or(distance = {offset})"
                    for flag, offset in _EVENT_LAP_OFFSETS.items()
                }
            )
        )
    )
    extreme_stops = pit_stops.filter(f"duration > {limit_seconds}").select(
        *ENTRY_KEY, "stop", "lap", "duration"
    )
    lap_aggs = {
        "extreme_stops_on_lap": "count(*)",
        "extreme_drivers_on_lap": "count(DISTINCT driver_id)",
        "median_duration_on_lap": "median(duration)",
    }
    lap_stats = (
        extreme_stops.filter("lap IS NOT NULL")
        .groupBy(*RACE_LAP_KEY)
        .agg(*named_columns(**lap_aggs))
    )
    return (
        extreme_stops.transform(lookup, lap_stats, RACE_LAP_KEY)
        .transform(lookup, nearby_stoppages, RACE_LAP_KEY)
        .selectExpr(
            *extreme_stops.columns,
            *(f"{flag} IS TRUE AS {flag}" for flag in _EVENT_LAP_OFFSETS),
            *lap_aggs,
        )
    )


def summarize_extreme_stop_causes(extreme_stops: DataFrame) -> DataFrame:
    """Count, per season, the stops from ``build_extreme_stop_context`` that are attributable to a stoppage."""
    return (
        extreme_stops.groupBy("season")
        .agg(
            *named_columns(
                extreme_stops="count(*)",
                on_stoppage_lap="count_if(event_same_lap)",
                near_stoppage=f"count_if({' OR '.join(_EVENT_LAP_OFFSETS)})",
            )
        )
        .selectExpr(
            "*", f"{percent('near_stoppage', 'extreme_stops')} AS near_stoppage_pct"
        )
    )
