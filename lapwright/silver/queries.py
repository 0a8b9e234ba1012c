"""Silver job entry points. Each takes a SparkSession and an input directory; output is written to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.runtime import new_workspace_path
from lapwright.silver import crosswalk, datasets, gate, loading, maintenance
from lapwright.sources.tables import Silver, read_table


def _read_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bronze_documents"), read_table(
        spark, data_dir, "expected_events"
    )


def _load(spark: SparkSession, data_dir: str, dataset: datasets.Dataset) -> DataFrame:
    return loading.load(
        dataset, *_read_bronze(spark, data_dir), new_workspace_path(spark, "silver")
    )


def session_document_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tyre and weather document and return the outcome with its reason."""
    return gate.run_validation(
        *_read_bronze(spark, data_dir), new_workspace_path(spark, "gate")
    )


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load calendar documents: one row per race."""
    return _load(spark, data_dir, datasets.CALENDAR)


def silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load results documents: one row per race and driver."""
    return _load(spark, data_dir, datasets.RESULTS)


def silver_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lap documents: one row per race, lap and driver."""
    return _load(spark, data_dir, datasets.LAPS)


def silver_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pit-stop documents: one row per stop, regardless of duration."""
    return _load(spark, data_dir, datasets.PIT_STOPS)


def silver_tyres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tyre documents, dropping exact duplicates and flagging conflicting rows."""
    return _load(spark, data_dir, datasets.TYRES)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather documents, flagging duplicate readings."""
    return _load(spark, data_dir, datasets.WEATHER)


def silver_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six loads and report document and entry counts by season and outcome."""
    return loading.load_all(
        *_read_bronze(spark, data_dir), new_workspace_path(spark, "silver")
    )


def silver_laps_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and corrected races into the lap table and return the updated table."""
    table = maintenance.lap_table(spark, new_workspace_path(spark, "refresh"))
    maintenance.seed_laps(table, read_table(spark, data_dir, "lap_times"))
    maintenance.refresh_laps(table, read_table(spark, data_dir, "bronze_documents"))
    return table.read()


def silver_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each table's season directories and report row and duplicate counts before and after."""
    folder = new_workspace_path(spark, "consolidate")
    maintenance.write_by_season(Silver.as_stored(spark, data_dir), f"{folder}/seasons")
    return maintenance.consolidate(spark, f"{folder}/seasons", f"{folder}/consolidated")


def driver_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each race's timing codes to drivers."""
    silver = Silver.open(spark, data_dir)
    return crosswalk.publish(
        silver.tyres, silver.results, new_workspace_path(spark, "crosswalk")
    )


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many timing codes the crosswalk resolves per season."""
    silver = Silver.open(spark, data_dir)
    return crosswalk.coverage(silver.tyres, silver.results)
