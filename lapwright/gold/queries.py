"""Gold job entry points. Each takes a Spark session and a silver table directory; output goes to a new workspace."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lapwright.domain import ENTRY_SURROGATE_KEYS, RACE_KEY
from lapwright.gold import audit, measures, publishing, stints
from lapwright.gold.star import TABLES, StarSchema, build_central_fact
from lapwright.operators.checks import run_checks
from lapwright.runtime import new_workspace_path
from lapwright.sources.tables import Silver


def _load_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return a star schema that doesn't materialise its facts, since callers read a single fact only once."""
    return StarSchema(Silver.open(spark, data_dir), keep=lambda name, df: df)


def materialize_tables(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Write the named star schema tables to a new workspace and return the written tables."""
    return publishing.write_unchecked(
        Silver.open(spark, data_dir), new_workspace_path(spark, "gold"), names
    )


def gold_dim_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the race dimension."""
    return _load_star_schema(spark, data_dir).dim_race


def gold_dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver dimension."""
    return _load_star_schema(spark, data_dir).dim_driver


def gold_dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension."""
    return _load_star_schema(spark, data_dir).dim_team


def gold_fact_driver_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the central fact table: result, pace, stop and stint measures per driver and race."""
    return build_central_fact(Silver.open(spark, data_dir))


def gold_fact_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lap fact table: each lap's pace relative to its baseline, with pit and stoppage flags."""
    return _load_star_schema(spark, data_dir).fact_laps


def gold_fact_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pit stop fact table: one row per stop, classified as conventional or extreme."""
    return _load_star_schema(spark, data_dir).fact_pit_stops


def gold_fact_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stint fact table: one row per set of tyres that a driver used in a race."""
    return _load_star_schema(spark, data_dir).fact_stints


def gold_fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather fact table: one row per reading, with its race key."""
    return _load_star_schema(spark, data_dir).fact_weather


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star schema's data quality checks and report the violations per check."""
    star = StarSchema(Silver.open(spark, data_dir))
    return run_checks(publishing.build_star_checks(star.build(*TABLES), star.stints))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the star schema, and return the sizes of the written tables."""
    star = StarSchema(Silver.open(spark, data_dir))
    return publishing.summarize_table_sizes(
        publishing.publish(
            star, new_workspace_path(spark, "gold"), publishing.DEFAULT_WARNING_CHECKS
        )
    )


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the central fact's ranges and totals, along with the sizes of the detail facts."""
    return audit.profile_tables(
        materialize_tables(spark, data_dir, audit.PROFILED_TABLES)
    )


def gold_pace_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published pace against the value recomputed from the lap fact."""
    tables = materialize_tables(spark, data_dir, ["fact_driver_race", "fact_laps"])
    return audit.reconcile_pace(tables["fact_driver_race"], tables["fact_laps"])


def race_climate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weather conditions and a rainfall flag for each race."""
    star = _load_star_schema(spark, data_dir)
    climate = measures.compute_climate_features(star.silver.weather, RACE_KEY)
    return (
        star.dim_race.select(*RACE_KEY, "race_key")
        .join(climate, RACE_KEY)
        .drop(*RACE_KEY)
    )


def stint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stints to one row of features per driver and race."""
    return stints.compute_stint_features(
        gold_fact_stints(spark, data_dir), ENTRY_SURROGATE_KEYS
    )
