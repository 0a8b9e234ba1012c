"""Backfill entry points. Each replays a stored table through a streaming job into a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.runtime import new_workspace_path
from lapwright.sources.tables import read_table
from lapwright.streaming import batches, driver_pace, lap_pages, page_progress, results


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, str]:
    """Return the table as a streaming DataFrame, along with a workspace directory for the job."""
    folder = new_workspace_path(spark, "stream")
    return batches.replay_table(spark, data_dir, table, f"{folder}/inbox"), folder


def stream_lap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged API responses and return the lap table."""
    responses, folder = _prepare_replay(spark, data_dir, "api_pages")
    lap_pages.start(responses, folder).awaitTermination()
    return lap_pages.read(spark, folder)


def stream_page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged API responses and return each download's progress."""
    responses, folder = _prepare_replay(spark, data_dir, "api_pages")
    page_progress.start(responses, folder).awaitTermination()
    return page_progress.read(spark, folder)


def stream_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bronze documents and return the results table."""
    documents, folder = _prepare_replay(spark, data_dir, "bronze_documents")
    results.start(documents, folder).awaitTermination()
    return results.read(spark, folder)


def stream_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all laps and return each driver's race pace."""
    laps, folder = _prepare_replay(spark, data_dir, "lap_times")
    driver_pace.start(
        laps, read_table(spark, data_dir, "pit_stops"), folder
    ).awaitTermination()
    return driver_pace.read(spark, folder)
