"""Compare each entry in the model dataset with the winner of that race and with all winners."""

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_SURROGATE_KEYS
from lapwright.functions.numeric import at_nine_decimals, percent
from lapwright.functions.sql import (
    literal,
    named_columns,
    nulls_last,
    explode_records,
    struct,
)
from lapwright.operators.frames import lookup, melt
from lapwright.operators.quantiles import describe_histogram, histogram
from lapwright.operators.ranks import with_running_totals

PROFILE_METRICS = ("grid", "pace_pct", "pit_median_seconds", "mean_stint_laps")
COUNT_METRICS = ("pit_count", "stint_count", "compound_count")


def compare_with_race_winner(
    dataset: DataFrame, name_contains: str | None = None
) -> DataFrame:
    """Return one row per entry and metric that is non-null for both the driver and the race winner.

    ``PROFILE_METRICS`` are also min-max scaled to a shared range for charting, where 100 is the entry's lowest value
    and 0 its highest. ``name_contains`` filters drivers by a case-insensitive substring of their full name.
    """
    metrics = (*PROFILE_METRICS, *COUNT_METRICS)
    winners = (
        dataset.filter("won")
        .groupBy("race_key")
        .agg(
            *named_columns(
                winner=f"min_by({struct(['driver_key', *metrics])}, {nulls_last('grid', 'driver_key')})"
            )
        )
    )
    if name_contains is not None:
        dataset = dataset.filter(
            f"contains(lower(full_name), lower({literal(name_contains)}))"
        )

    comparable_values = ", ".join(
        f"if({metric} IS NULL OR winner.{metric} IS NULL, NULL, double({prefix}{metric}))"
        for metric in PROFILE_METRICS
        for prefix in ("", "winner.")
    )
    unpivot_expr = explode_records(
        {
            "metric": literal(metric),
            "driver_value": f"double({metric})",
            "winner_value": f"double(winner.{metric})",
            "is_scaled": literal(metric in PROFILE_METRICS),
        }
        for metric in metrics
    )

    def scale_metric(value: str) -> str:
        return f"if(is_scaled, 100 * (1 - coalesce(try_divide({value} - low, high - low), 0)), NULL)"

    return (
        lookup(dataset, winners, ["race_key"], "inner")
        .selectExpr(
            "*",
            f"least({comparable_values}) AS low",
            f"greatest({comparable_values}) AS high",
        )
        .selectExpr(
            *ENTRY_SURROGATE_KEYS,
            "winner.driver_key AS winner_driver_key",
            "low",
            "high",
            unpivot_expr,
        )
        .filter("driver_value IS NOT NULL AND winner_value IS NOT NULL")
        .selectExpr(
            *ENTRY_SURROGATE_KEYS,
            "metric",
            "winner_driver_key",
            "driver_value",
            "winner_value",
            f"{scale_metric('driver_value')} AS driver_scaled",
            f"{scale_metric('winner_value')} AS winner_scaled",
        )
    )


def compare_with_winner_profile(dataset: DataFrame) -> DataFrame:
    """Return one row per entry and profile metric, with its percentile rank among winners and the driver's mean and median."""
    metric_values = melt(
        dataset,
        [*ENTRY_SURROGATE_KEYS, "int(won) AS winners"],
        PROFILE_METRICS,
        "metric",
    ).filter("value IS NOT NULL")
    winner_histogram = histogram(metric_values.filter("winners = 1"), ["metric"])
    winner_profile = describe_histogram(
        winner_histogram, ["metric"], (25, 50, 75), fixed_groups=True
    ).selectExpr(
        "metric", "p25 AS winner_p25", "p50 AS winner_median", "p75 AS winner_p75"
    )
    group_cols = ["driver_key", "metric"]
    driver_stats = describe_histogram(
        histogram(metric_values, group_cols), group_cols
    ).selectExpr(*group_cols, "mean_value AS driver_mean", "p50 AS driver_median")
    return (
        with_running_totals(
            metric_values,
            ["metric"],
            at_nine_decimals("-value"),
            ["winners"],
            ENTRY_SURROGATE_KEYS,
        )
        .join(winner_profile.hint("broadcast"), "metric")
        .transform(lookup, driver_stats, group_cols)
        .selectExpr(
            *ENTRY_SURROGATE_KEYS,
            "metric",
            "value AS driver_value",
            f"{percent('winners_through', 'winners_total')} AS winners_at_or_above_pct",
            *(
                "winner_p25",
                "winner_median",
                "winner_p75",
                "driver_mean",
                "driver_median",
            ),
        )
    )
