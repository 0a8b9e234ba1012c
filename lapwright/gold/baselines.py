"""Compute the exact median lap times used as pace baselines.

This is the most expensive step in the library, so it uses row counts to pick the coarsest grouping that fits in a
task: by race (sufficient for any real race), then by race and lap number, and finally by value bucket.
"""

import math

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, RACE_KEY, RACE_LAP_KEY
from lapwright.functions.numeric import sorted_median
from lapwright.functions.sql import named_columns, explode_records, over
from lapwright.operators.frames import union_all
from lapwright.operators.quantiles import describe_histogram, histogram
from lapwright.runtime import shuffle_partitions, materialise_as_parquet

# Maximum number of lap and pit stop rows collected into one group. A real race has a few thousand.
MAX_GROUP_ROWS = 100_000

# Number of laps a task can sort without spilling.
LAPS_PER_TASK = 500_000

BASELINE_COLUMNS = [
    *ENTRY_KEY,
    "lap",
    "lap_time_seconds",
    "pit_stop",
    "race_median",
    "lap_median",
    "clean_median",
    "drivers_on_lap",
]


def compute_lap_baselines(
    laps: DataFrame, pit_stops: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each lap with its ``pit_stop`` flag, ``drivers_on_lap`` count and three baseline medians.

    ``race_median`` is computed per race, ``lap_median`` per race and lap number, and ``clean_median`` likewise but
    excluding pit laps. Only races with more than ``max_group_rows`` rows incur the cost of skew handling.
    """
    laps_and_stops = union_all(
        [
            laps.selectExpr(*ENTRY_KEY, "lap", "lap_time_seconds", "false AS is_stop"),
            pit_stops.filter("lap IS NOT NULL").selectExpr(
                *ENTRY_KEY, "lap", "true AS is_stop"
            ),
        ]
    )
    skewed_races = find_skewed_keys(laps_and_stops, RACE_KEY, max_group_rows)
    if skewed_races is None:
        return _compute_baselines_by_race(repartition_by_race(laps_and_stops, laps))
    unskewed_df = laps_and_stops.join(skewed_races, RACE_KEY, "left_anti")
    skewed_df = laps_and_stops.join(skewed_races, RACE_KEY, "left_semi")
    compute_skewed = (
        _compute_baselines_by_lap
        if find_skewed_keys(skewed_df, RACE_LAP_KEY, max_group_rows) is None
        else _compute_baselines_by_bucket
    )
    return _compute_baselines_by_race(repartition_by_race(unskewed_df, laps)).union(
        compute_skewed(_flag_pit_laps(skewed_df)).selectExpr(*BASELINE_COLUMNS)
    )


def find_skewed_keys(
    df: DataFrame, key_columns: list[str], max_rows: int
) -> DataFrame | None:
    """Return the keys that have more than ``max_rows`` rows, or None if there are none."""
    skewed_keys = (
        df.groupBy(*key_columns)
        .count()
        .filter(f"count > {max_rows}")
        .select(*key_columns)
    )
    return None if skewed_keys.isEmpty() else materialise_as_parquet(skewed_keys)


def repartition_by_race(df: DataFrame, laps: DataFrame) -> DataFrame:
    """Repartition ``df`` by race, exceeding the session's shuffle partition count if the size of ``laps`` requires it."""
    num_partitions = math.ceil(laps.count() / LAPS_PER_TASK)
    return (
        df.repartition(num_partitions, *RACE_KEY)
        if num_partitions > shuffle_partitions(df.sparkSession)
        else df.repartition(*RACE_KEY)
    )


def _compute_baselines_by_race(laps_and_stops: DataFrame) -> DataFrame:
    """Compute baselines by collecting each race into a single group.

    Stops are unioned with laps rather than joined, so there is only one shuffle and later steps can reuse its
    partitioning. ``timing`` is projected before the aggregation, where it would be interpreted instead of using codegen.
    """
    non_pitting_cars_expr = "filter(cars, car -> car.lap_time_seconds IS NOT NULL AND NOT array_contains(stopped, car.driver_id))"
    lap_groups = (
        laps_and_stops.selectExpr(
            "*", "if(is_stop, NULL, struct(driver_id, lap_time_seconds)) AS timing"
        )
        .groupBy(*RACE_LAP_KEY)
        .agg(
            *named_columns(
                cars="collect_list(timing)",
                stopped="collect_set(if(is_stop, driver_id, NULL))",
                times="sort_array(collect_list(lap_time_seconds))",
            )
        )
        .selectExpr(
            "*",
            f"if(size(stopped) = 0, times, sort_array({non_pitting_cars_expr}.lap_time_seconds)) AS clean_times",
            f"{sorted_median('times')} AS lap_median",
            f"{sorted_median('clean_times')} AS clean_median",
        )
    )
    race_groups = lap_groups.groupBy(*RACE_KEY).agg(
        *named_columns(
            fields="collect_list(struct(lap, cars, stopped, lap_median, clean_median))",
            race_times="sort_array(flatten(collect_list(times)))",
        )
    )
    return (
        race_groups.selectExpr(
            *RACE_KEY, f"{sorted_median('race_times')} AS race_median", "fields"
        )
        .selectExpr("* EXCEPT (fields)", "inline(fields)")
        .selectExpr("*", "bigint(size(cars)) AS drivers_on_lap")
        .selectExpr("* EXCEPT (cars)", "inline(cars)")
        .selectExpr("*", "array_contains(stopped, driver_id) AS pit_stop")
        .selectExpr(*BASELINE_COLUMNS)
    )


def _flag_pit_laps(laps_and_stops: DataFrame) -> DataFrame:
    stops = (
        laps_and_stops.filter("is_stop")
        .selectExpr(*ENTRY_KEY, "lap", "is_stop AS stopped")
        .distinct()
    )
    laps = laps_and_stops.filter("NOT is_stop").join(stops, [*ENTRY_KEY, "lap"], "left")
    return laps.selectExpr(
        *ENTRY_KEY, "lap", "lap_time_seconds", "stopped IS NOT NULL AS pit_stop"
    )


def _compute_baselines_by_lap(laps: DataFrame) -> DataFrame:
    """Compute the race median with the distributed percentile, and lap medians over a window per race and lap."""
    race_medians = describe_histogram(
        histogram(laps, RACE_KEY, "lap_time_seconds"), RACE_KEY
    ).selectExpr(*RACE_KEY, "p50 AS race_median")
    lap_window = over(RACE_LAP_KEY)
    return laps.join(materialise_as_parquet(race_medians), RACE_KEY, "left").selectExpr(
        "*",
        f"median(lap_time_seconds) {lap_window} AS lap_median",
        f"median(if(pit_stop, NULL, lap_time_seconds)) {lap_window} AS clean_median",
        f"count(*) {lap_window} AS drivers_on_lap",
    )


def _compute_baselines_by_bucket(laps: DataFrame) -> DataFrame:
    """Compute all three medians in one run of the distributed percentile and join them back to the laps."""
    materialised_laps = materialise_as_parquet(laps)
    scopes_expr = explode_records(
        [
            {"scope": "'race'", "lap": "int(NULL)", "value": "value"},
            {"scope": "'lap'", "lap": "lap", "value": "value"},
            {"scope": "'clean'", "lap": "lap", "value": "if(pit_stop, NULL, value)"},
        ]
    )
    counts = histogram(
        materialised_laps, [*RACE_LAP_KEY, "pit_stop"], "lap_time_seconds"
    ).selectExpr(*RACE_KEY, "weight", scopes_expr)
    medians = materialise_as_parquet(
        describe_histogram(counts, [*RACE_LAP_KEY, "scope"])
    )
    race_medians = medians.filter("scope = 'race'").selectExpr(
        *RACE_KEY, "p50 AS race_median"
    )
    lap_medians = (
        medians.filter("scope != 'race'")
        .groupBy(*RACE_LAP_KEY)
        .agg(
            *named_columns(
                lap_median="max(if(scope = 'lap', p50, NULL))",
                clean_median="max(if(scope = 'clean', p50, NULL))",
                drivers_on_lap="max(n + null_rows)",
            )
        )
    )
    return materialised_laps.join(race_medians, RACE_KEY, "left").join(
        lap_medians, RACE_LAP_KEY, "left"
    )
