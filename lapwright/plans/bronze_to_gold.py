"""End-to-end pipeline from bronze JSON documents to the published star schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from lapwright.gold import publishing
from lapwright.gold.star import StarSchema
from lapwright.silver import crosswalk, loading, maintenance
from lapwright.sources.tables import Silver, table_path

STAGES = ("silver", "crosswalk", "gold")


def run(
    documents_df: DataFrame,
    expected_events_df: DataFrame,
    folder: str,
    start_stage: str = STAGES[0],
    warning_checks: Collection[str] = publishing.DEFAULT_WARNING_CHECKS,
) -> dict[str, DataFrame]:
    """Build the ``silver`` and ``gold`` layers in ``folder`` and return the published tables.

    Each stage reads the previous stage's output and overwrites its own, so the pipeline is idempotent and can be
    restarted from any of the ``STAGES``.
    """
    if start_stage not in STAGES:
        raise ValueError(
            f"unknown stage {start_stage!r}; choose from {', '.join(STAGES)}"
        )
    stages = STAGES[STAGES.index(start_stage) :]
    spark = documents_df.sparkSession
    silver_folder = f"{folder}/silver"

    if "silver" in stages:
        loading.load_all(documents_df, expected_events_df, silver_folder)
    silver = Silver.open(spark, silver_folder)
    if "crosswalk" in stages:
        crosswalk.publish(silver.tyres, silver.results, silver_folder)
    crosswalk_df = spark.read.parquet(table_path(silver_folder, "driver_crosswalk"))
    return publishing.publish(
        StarSchema(silver, crosswalk_df), f"{folder}/gold", warning_checks
    )


def refresh(
    documents_df: DataFrame,
    expected_events_df: DataFrame,
    folder: str,
    warning_checks: Collection[str] = publishing.DEFAULT_WARNING_CHECKS,
) -> dict[str, DataFrame]:
    """Upsert new and re-timed races into ``silver`` and republish ``gold`` from the merged tables.

    Unlike ``run``, this is incremental: it needs only the new documents rather than complete seasons. If a check
    blocks publication, the previous star schema stays in place.
    """
    maintenance.merge_documents(documents_df, expected_events_df, f"{folder}/silver")
    return run(documents_df, expected_events_df, folder, "crosswalk", warning_checks)
