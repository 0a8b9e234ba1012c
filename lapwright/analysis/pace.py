"""Compare laps with their race baselines and derive each driver's typical pace.

The analyses treat a lap as comparable unless it is known to be a pit lap or part of a stoppage. The star schema
instead leaves comparability unknown when it cannot be determined; see ``gold.pace``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, MIN_SAMPLE_LAPS, RACE_KEY, STOPPAGE_RATIO
from lapwright.functions.numeric import (
    at_nine_decimals,
    percent,
    percent_delta,
    small_median,
    snap_to_zero,
)
from lapwright.functions.sql import literal, named_columns, explode_records, over
from lapwright.gold.pace import comparable_delta, sample_size_columns
from lapwright.operators.checks import with_assertion
from lapwright.operators.frames import union_all
from lapwright.operators.quantiles import describe_values, percentile_column
from lapwright.runtime import materialise

STOPPAGE_DELTA_PCT = 100 * (STOPPAGE_RATIO - 1)
DELTA_THRESHOLDS = (5, 10, 20, 30, 40, 50, 75, 100)
SAMPLE_THRESHOLDS = (10, 20, 30, 40, 50)

_DELTA_PERCENTILES = (5, 25, 50, 75, 90, 95)


def lap_context(
    baselines: DataFrame, stoppage_delta_pct: float = STOPPAGE_DELTA_PCT
) -> DataFrame:
    """Derive each lap's deltas and flags from ``compute_lap_baselines``, plus ``pace_delta_pct`` if comparable."""
    return baselines.selectExpr(
        *ENTRY_KEY,
        "lap",
        "lap_time_seconds",
        "race_median",
        "lap_median",
        "drivers_on_lap",
        f"{snap_to_zero(percent_delta('lap_time_seconds', 'race_median'))} AS race_delta_pct",
        f"{snap_to_zero(percent_delta('lap_time_seconds', 'lap_median'))} AS lap_delta_pct",
        f"{snap_to_zero(percent_delta('lap_median', 'race_median'))} AS context_delta_pct",
        "pit_stop",
        f"(context_delta_pct > {stoppage_delta_pct}) IS TRUE AS collective_event",
        "NOT (pit_stop OR collective_event) AS comparable",
        f"{comparable_delta()} AS pace_delta_pct",
    )


def summarize_pace(context: DataFrame, min_laps: int = MIN_SAMPLE_LAPS) -> DataFrame:
    """Aggregate pace, spread and lap coverage for every entry with at least one comparable lap."""
    summary = (
        context.groupBy(*ENTRY_KEY)
        .agg(
            *named_columns(
                pace_pct=small_median("pace_delta_pct"),
                mean_delta_pct="avg(pace_delta_pct)",
                best_delta_pct="min(pace_delta_pct)",
                worst_delta_pct="max(pace_delta_pct)",
                analysed_laps="count_if(comparable)",
                available_laps="count(*)",
            )
        )
        .filter("analysed_laps > 0")
        .selectExpr("*", *sample_size_columns(min_laps))
    )
    return with_assertion(
        summary,
        "pace_coverage_pct BETWEEN 0 AND 100",
        "pace coverage isn't between 0 and 100 percent",
    )


def join_pace_with_results(summary: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join each entry's result onto the output of ``summarize_pace``."""
    return summary.join(
        results.select(*ENTRY_KEY, "finish_position", "grid", "laps", "status"),
        ENTRY_KEY,
        "left",
    )


def summarize_lap_comparability(context: DataFrame) -> DataFrame:
    """Aggregate lap times and deltas by each flag and by season.

    Shows what the exclusions remove and whether seasons are comparable. ``context`` is scanned twice.
    """
    group_cols = ["season", "pit_stop", "collective_event", "comparable"]
    measures_expr = explode_records(
        [
            {"is_delta": "false", "value": "lap_time_seconds"},
            {"is_delta": "true", "value": "lap_delta_pct"},
        ]
    )
    groupings_expr = explode_records(
        {"grouped_by": literal(column), "group_value": f"string({column})"}
        for column in group_cols
    )
    unpivoted = context.selectExpr(*group_cols, measures_expr).selectExpr(
        "*", groupings_expr
    )

    time_stats = {
        "mean": "mean_value",
        "median": "p50",
        "min": "min_value",
        "max": "max_value",
    }
    percentiles = {name: name for name in map(percentile_column, _DELTA_PERCENTILES)}
    delta_stats = {
        "mean": "mean_value",
        "std": "std_dev",
        "min": "min_value",
        **percentiles,
        "max": "max_value",
    }
    return (
        describe_values(
            unpivoted, ["grouped_by", "group_value", "is_delta"], _DELTA_PERCENTILES
        )
        .groupBy("grouped_by", "group_value")
        .agg(
            *named_columns(
                laps="max(n + null_rows)",
                laps_pct=percent(
                    "max(n + null_rows)",
                    f"sum(max(n + null_rows)) {over(['grouped_by'])}",
                ),
                timed_laps="max(if(is_delta, NULL, n))",
                **{
                    f"{name}_seconds": snap_to_zero(f"max(if(is_delta, NULL, {stat}))")
                    for name, stat in time_stats.items()
                },
                delta_n="max(if(is_delta, n, NULL))",
                **{
                    f"delta_{name}": snap_to_zero(f"max(if(is_delta, {stat}, NULL))")
                    for name, stat in delta_stats.items()
                },
            )
        )
    )


def sweep_thresholds(
    context: DataFrame,
    delta_thresholds: Sequence[int] = DELTA_THRESHOLDS,
    sample_thresholds: Sequence[int] = SAMPLE_THRESHOLDS,
) -> DataFrame:
    """Count the race laps flagged at each stoppage threshold and the entries flagged at each minimum sample size."""
    grains_expr = explode_records(
        [
            {
                "lap": "lap",
                "driver_id": "string(NULL)",
                "delta": "context_delta_pct",
                "counts": "false",
            },
            {
                "lap": "int(NULL)",
                "driver_id": "driver_id",
                "delta": "double(NULL)",
                "counts": "comparable",
            },
        ]
    )
    lap_and_entry_stats = (
        context.selectExpr(*RACE_KEY, grains_expr)
        .groupBy(*RACE_KEY, "lap", "driver_id")
        .agg(
            *named_columns(
                delta=at_nine_decimals("max(delta)"),
                sample="nullif(count_if(counts), 0)",
            )
        )
    )
    sweeps = [
        *(
            ("context_delta", threshold, f"count_if(delta > {threshold})", "count(lap)")
            for threshold in delta_thresholds
        ),
        *(
            (
                "analysed_laps",
                threshold,
                f"count_if(sample < {threshold})",
                "count(sample)",
            )
            for threshold in sample_thresholds
        ),
    ]
    sweeps_expr = explode_records(
        {
            "sweep": literal(sweep),
            "threshold": str(threshold),
            "flagged": flagged,
            "total": total,
        }
        for sweep, threshold, flagged, total in sweeps
    )
    return lap_and_entry_stats.selectExpr(sweeps_expr).selectExpr(
        "*", f"{percent('flagged', 'total')} AS flagged_pct"
    )


def compute_trimmed_summary(
    laps: DataFrame, pit_stops: DataFrame, context: DataFrame
) -> DataFrame:
    """Aggregate lap times, stop durations and pace deltas per season after trimming outliers.

    Each measure is trimmed above its overall 99th percentile, and deltas also below their 1st. The inputs are scanned
    several times.
    """
    values = union_all(
        [
            laps.selectExpr(
                "'lap_time' AS measure", "season", "lap_time_seconds AS value"
            ),
            pit_stops.selectExpr(
                "'pit_duration' AS measure", "season", "duration AS value"
            ),
            context.selectExpr(
                "'pace_delta' AS measure", "season", "pace_delta_pct AS value"
            ),
        ]
    ).filter("value IS NOT NULL")
    group_cols = ["measure", "season"]
    bounds = materialise(
        describe_values(values, ["measure"], (1, 99)).selectExpr(
            "measure",
            "if(measure = 'pace_delta', p01, NULL) AS lower_limit",
            "p99 AS upper_limit",
        )
    ).hint("broadcast")
    value, lower, upper = map(at_nine_decimals, ("value", "lower_limit", "upper_limit"))
    trimmed = values.join(bounds, "measure").selectExpr(
        *group_cols, f"if({value} < {lower} OR {value} > {upper}, NULL, value) AS value"
    )
    return (
        describe_values(trimmed, group_cols)
        .join(bounds, "measure")
        .selectExpr(
            *group_cols,
            "lower_limit",
            "upper_limit",
            "n AS kept",
            "null_rows AS trimmed",
            "min_value AS kept_min",
            "p50 AS kept_median",
            "max_value AS kept_max",
        )
    )
