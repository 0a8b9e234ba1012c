"""Landing job entry points. Each takes a SparkSession and an input directory; documents go to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.landing import laps, pit_stops, plan, results, sessions
from lapwright.landing.bronze import BronzeFolder
from lapwright.runtime import new_workspace_path
from lapwright.sources.tables import Silver, read_table


def _create_bronze_workspace(spark: SparkSession) -> BronzeFolder:
    return BronzeFolder(spark, new_workspace_path(spark, "bronze"))


def landing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which race documents have landed and which still need to be fetched."""
    return plan.landing_plan(read_table(spark, data_dir, "bronze_documents"))


def land_result_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each race's latest usable results response."""
    return results.land_results(
        read_table(spark, data_dir, "api_pages"), _create_bronze_workspace(spark)
    )


def land_pit_stop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each race's pit-stop pages into one document, if the download is complete."""
    return pit_stops.land_pit_stops(
        read_table(spark, data_dir, "api_pages"), _create_bronze_workspace(spark)
    )


def land_lap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each race's lap pages into one document, or save a checkpoint to resume from."""
    responses = read_table(spark, data_dir, "api_pages")
    documents = read_table(spark, data_dir, "bronze_documents")
    return laps.land_laps(responses, documents, _create_bronze_workspace(spark))


def land_session_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one document per timing session that matches the expected event."""
    return sessions.land_sessions(
        Silver.open(spark, data_dir),
        read_table(spark, data_dir, "expected_events"),
        read_table(spark, data_dir, "bronze_documents"),
        _create_bronze_workspace(spark),
    )
