"""Audit a published star schema by reconciling the driver-race fact table with its source detail fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_SURROGATE_KEYS
from lapwright.functions.sql import named_columns
from lapwright.gold.publishing import COVERAGE_OUT_OF_BOUNDS, ANALYSED_EXCEEDS_AVAILABLE
from lapwright.operators.frames import melt, union_all
from lapwright.operators.quantiles import describe_histogram, histogram

PROFILED_TABLES = ["fact_driver_race", "fact_laps", "fact_pit_stops", "fact_stints"]

_HAS_NEGATIVE_COUNT = (
    "least(analysed_laps, available_laps, pit_count, stint_count, compound_count) < 0"
)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single-row profile of counts and value ranges.

    Detail row counts include drivers without a result, so they can exceed the ``fact_driver_race`` totals.
    """
    driver_races, laps, pit_stops, stints = (tables[name] for name in PROFILED_TABLES)
    measure_values = union_all(
        [
            melt(driver_races, [], ["pace_pct", "pace_coverage_pct"], "measure"),
            melt(pit_stops, [], ["duration_seconds"], "measure"),
        ]
    )
    summaries = union_all(
        [
            describe_histogram(
                histogram(measure_values, ["measure"]), ["measure"], fixed_groups=True
            ),
            driver_races.selectExpr(
                "count(*) AS driver_races",
                "count(pace_pct) AS with_pace",
                "count_if(reduced_sample) AS reduced_samples",
                "sum(analysed_laps) AS analysed_total",
                "sum(available_laps) AS available_total",
                "sum(pit_count) AS pit_total",
                "sum(stint_count) AS stint_total",
                f"""count_if({COVERAGE_OUT_OF_BOUNDS} OR {_HAS_NEGATIVE_COUNT} OR {ANALYSED_EXCEEDS_AVAILABLE})
                    AS impossible_rows""",
            ),
            laps.selectExpr("count(*) AS lap_rows"),
            pit_stops.selectExpr(
                "count(*) AS pit_rows",
                "count_if(conventional) AS conventional_stops",
                "count_if(extreme) AS extreme_stops",
            ),
            stints.selectExpr("count(*) AS stint_rows"),
        ]
    )

    def build_count_exprs(*names: str) -> dict[str, str]:
        return {name: f"coalesce(max({name}), 0)" for name in names}

    def build_stat_expr(measure: str, column: str) -> str:
        return f"max(if(measure = '{measure}', {column}, NULL))"

    def build_summary_exprs(prefix: str, measure: str) -> dict[str, str]:
        columns = {"min": "min_value", "median": "p50", "max": "max_value"}
        return {
            f"{prefix}_{name}": build_stat_expr(measure, column)
            for name, column in columns.items()
        }

    return summaries.agg(
        *named_columns(
            **build_count_exprs("driver_races", "with_pace", "reduced_samples"),
            **build_summary_exprs("pace", "pace_pct"),
            **build_summary_exprs("coverage", "pace_coverage_pct"),
            **build_count_exprs(
                "analysed_total",
                "available_total",
                "pit_total",
                "stint_total",
                "impossible_rows",
            ),
            **build_count_exprs(
                "lap_rows",
                "pit_rows",
                "stint_rows",
                "conventional_stops",
                "extreme_stops",
            ),
            stop_median=build_stat_expr("duration_seconds", "p50"),
        )
    )


def reconcile_pace(
    driver_races: DataFrame, laps: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare each entry's published pace and lap counts with values recomputed from the lap fact table.

    This deliberately uses Spark's built-in median rather than the implementation that built the fact table.
    ``analysed_differs`` is expected to be true whenever a comparable lap has no lap time.
    """
    recomputed = laps.groupBy(*ENTRY_SURROGATE_KEYS).agg(
        *named_columns(
            recomputed_pace_pct="median(if(comparable, pace_delta_pct, NULL))",
            comparable_laps="count_if(comparable)",
            lap_rows="count(*)",
        )
    )
    return driver_races.join(recomputed, ENTRY_SURROGATE_KEYS).selectExpr(
        *ENTRY_SURROGATE_KEYS,
        "pace_pct",
        "recomputed_pace_pct",
        "analysed_laps",
        "comparable_laps",
        "available_laps",
        "lap_rows",
        f"""coalesce(abs(pace_pct - recomputed_pace_pct) > {tolerance}, NOT pace_pct <=> recomputed_pace_pct)
            AS pace_differs""",
        "analysed_laps != comparable_laps AS analysed_differs",
        "available_laps != lap_rows AS available_differs",
    )
