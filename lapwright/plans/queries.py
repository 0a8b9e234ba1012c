"""Pipeline entry points that take a SparkSession and an input data directory. Output is written to a new workspace."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lapwright.domain import ENTRY_KEY, RACE_KEY
from lapwright.gold import publishing
from lapwright.gold.star import StarSchema
from lapwright.ml import dataset
from lapwright.plans import analysis_report as report
from lapwright.plans import bronze_to_gold, responses_to_silver, win_model
from lapwright.runtime import run_concurrently, materialise, new_workspace_path
from lapwright.silver.maintenance import write_by_season
from lapwright.sources.tables import Silver, read_table


def landing_to_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all logged API responses in bronze, load them into silver, and reconcile the entry counts."""
    responses_df = read_table(spark, data_dir, "api_pages")
    documents_df = read_table(spark, data_dir, "bronze_documents")
    return responses_to_silver.run(
        responses_df, documents_df, new_workspace_path(spark, "lake")
    )


def bronze_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze-to-gold pipeline and return the published ``fact_driver_race`` with its natural keys."""
    return _fact_with_natural_keys(
        bronze_to_gold.run(
            *_read_bronze(spark, data_dir), new_workspace_path(spark, "lake")
        )
    )


def gold_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the existing history, merge in the bronze documents, and return refreshed facts with previous values."""
    lake_dir = new_workspace_path(spark, "lake")
    write_by_season(Silver.open(spark, data_dir), f"{lake_dir}/silver")
    previous_gold = publishing.publish(
        StarSchema(Silver.open(spark, f"{lake_dir}/silver")),
        f"{lake_dir}/gold",
        publishing.DEFAULT_WARNING_CHECKS,
    )
    snapshot_exprs = (
        "false AS is_new",
        "pace_pct AS previous_pace_pct",
        "available_laps AS previous_available_laps",
    )
    previous_df = materialise(
        _fact_with_natural_keys(previous_gold).selectExpr(*ENTRY_KEY, *snapshot_exprs)
    )
    refreshed_df = _fact_with_natural_keys(
        bronze_to_gold.refresh(*_read_bronze(spark, data_dir), lake_dir)
    )
    return refreshed_df.join(previous_df, ENTRY_KEY, "left").fillna({"is_new": True})


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all historical analysis tables and return their row and column counts."""
    return report.run(Silver.open(spark, data_dir), new_workspace_path(spark, "report"))


def _read_bronze(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "bronze_documents"), read_table(
        spark, folder, "expected_events"
    )


def _fact_with_natural_keys(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Join ``fact_driver_race`` to the race and driver dimensions to add its natural keys."""
    fact_df = gold["fact_driver_race"]
    return (
        fact_df.join(gold["dim_race"].select("race_key", *RACE_KEY), "race_key")
        .join(gold["dim_driver"].select("driver_key", "driver_id"), "driver_key")
        .selectExpr(*ENTRY_KEY, *fact_df.columns)
    )
