"""Validate the star schema, and publish it only if the data quality checks pass."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwright.domain import ENTRY_SURROGATE_KEYS, STOP_LIMIT_SECONDS
from lapwright.functions.sql import literal
from lapwright.gold.star import DIMENSIONS, TABLES, StarSchema
from lapwright.operators.checks import (
    Check,
    check_foreign_key,
    check_no_rows_where,
    enforce_checks,
    check_unique,
)
from lapwright.operators.frames import union_all
from lapwright.operators.keys import key_runs
from lapwright.runtime import run_concurrently, materialise
from lapwright.sources.files import write_table
from lapwright.sources.tables import Silver, table_path

# Real stints are sometimes recorded on two compounds. This warrants a warning but shouldn't block publishing.
DEFAULT_WARNING_CHECKS = ("stint_consistency",)

COVERAGE_OUT_OF_BOUNDS = "pace_coverage_pct NOT BETWEEN 0 AND 100"
ANALYSED_EXCEEDS_AVAILABLE = "analysed_laps > available_laps"


def build_star_checks(
    tables: Mapping[str, DataFrame], stints: DataFrame
) -> list[Check]:
    """Build the 17 uniqueness, grain, foreign key and range checks. ``stints`` is ``StarSchema.stints``.

    The lap fact is scanned once and aggregated to counts per run of laps, which all three of its checks reuse.
    """
    races = tables["dim_race"]
    drivers = tables["dim_driver"]
    central_fact = tables["fact_driver_race"]
    stops = tables["fact_pit_stops"]
    lap_runs = materialise(
        key_runs(tables["fact_laps"], [*ENTRY_SURROGATE_KEYS, "lap"])
    )
    return [
        check_unique("dim_race_unique", races, ["race_key"]),
        check_unique("dim_driver_unique", drivers, ["driver_key"]),
        check_unique("dim_team_unique", tables["dim_team"], ["team_key"]),
        check_unique("weather_key_unique", tables["fact_weather"], ["weather_key"]),
        check_unique("driver_race_grain", central_fact, ENTRY_SURROGATE_KEYS),
        check_no_rows_where("laps_grain", lap_runs, "repeats > 0", weight="repeats"),
        check_unique("pit_grain", stops, [*ENTRY_SURROGATE_KEYS, "stop"]),
        check_unique(
            "stint_grain", tables["fact_stints"], [*ENTRY_SURROGATE_KEYS, "stint"]
        ),
        check_foreign_key("driver_race_fk_race", central_fact, races, ["race_key"]),
        check_foreign_key(
            "driver_race_fk_driver", central_fact, drivers, ["driver_key"]
        ),
        check_foreign_key(
            "laps_fk_race", lap_runs, races, ["race_key"], weight="row_count"
        ),
        check_foreign_key(
            "laps_fk_driver", lap_runs, drivers, ["driver_key"], weight="row_count"
        ),
        check_no_rows_where(
            "pit_classification",
            stops,
            f"duration_seconds <= {STOP_LIMIT_SECONDS} AND extreme",
        ),
        check_no_rows_where(
            "pit_classification_extreme",
            stops,
            f"duration_seconds > {STOP_LIMIT_SECONDS} AND extreme IS NOT TRUE",
        ),
        check_no_rows_where("pace_bounds", central_fact, COVERAGE_OUT_OF_BOUNDS),
        check_no_rows_where("pace_count", central_fact, ANALYSED_EXCEEDS_AVAILABLE),
        check_no_rows_where("stint_consistency", stints, "compounds_recorded > 1"),
    ]


def publish(
    star: StarSchema, folder: str, warning_checks: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Run all checks, overwrite the eight tables in ``folder`` and return the written tables.

    A failed check that isn't in ``warning_checks`` raises ``CheckFailed`` before anything is written.
    """
    tables = star.build(*TABLES)
    enforce_checks(build_star_checks(tables, star.stints), warning_checks)
    write_tasks = [
        partial(write_table, df, gold_path(folder, name)) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(star.silver.spark, write_tasks)))


def write_unchecked(
    silver: Silver, folder: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Write the named tables and their upstream facts to ``folder`` without validation; return the named tables."""

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, gold_path(folder, name))

    def build_and_write(name: str) -> DataFrame:
        return (
            write(name, getattr(star, name))
            if name in DIMENSIONS
            else getattr(star, name)
        )

    star = StarSchema(silver, keep=write)
    return dict(
        zip(
            names,
            run_concurrently(
                silver.spark, (partial(build_and_write, name) for name in names)
            ),
        )
    )


def read_tables(
    spark: SparkSession, folder: str, names: Collection[str] = TABLES
) -> dict[str, DataFrame]:
    """Read published tables into a dict keyed by table name."""
    return {name: spark.read.parquet(gold_path(folder, name)) for name in names}


def gold_path(folder: str, name: str) -> str:
    """Return the output path of a star schema table."""
    return table_path(folder, f"gold_{name}")


def summarize_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.selectExpr(
            f"{literal(f'gold_{name}')} AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )
        for name, df in tables.items()
    )
