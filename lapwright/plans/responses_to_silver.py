"""Load logged results feed responses into silver tables, reconciling entry counts to detect data loss."""

from functools import partial

from pyspark.sql import DataFrame

from lapwright.functions.sql import literal, named_columns
from lapwright.landing.bronze import BronzeFolder
from lapwright.landing.laps import land_laps
from lapwright.landing.pit_stops import land_pit_stops
from lapwright.landing.plan import RESULTS_FEED
from lapwright.landing.results import land_results
from lapwright.operators.frames import union_all
from lapwright.runtime import run_concurrently
from lapwright.silver.loading import load_all


def land_responses(
    responses_df: DataFrame, documents_df: DataFrame, bronze: BronzeFolder
) -> DataFrame:
    """Land results, pit stops and laps concurrently and return their reports, one row per dataset and race.

    ``documents_df`` contains the previously landed documents.
    """
    landing_jobs = {
        "results": partial(land_results, responses_df, bronze),
        "pit_stops": partial(land_pit_stops, responses_df, bronze),
        "laps": partial(land_laps, responses_df, documents_df, bronze),
    }
    reports = zip(landing_jobs, run_concurrently(bronze.spark, landing_jobs.values()))
    return union_all(
        report_df.selectExpr(f"{literal(dataset)} AS dataset", "*")
        for dataset, report_df in reports
    )


def run(responses_df: DataFrame, documents_df: DataFrame, folder: str) -> DataFrame:
    """Land responses in a new ``folder``, load them into silver, and reconcile entry counts per dataset and season."""
    bronze = BronzeFolder(responses_df.sparkSession, f"{folder}/bronze")
    group_key = ["dataset", "season"]
    has_document = "status IN ('landed', 'complete')"
    count_exprs = named_columns(
        races_requested="count(*)",
        races_landed=f"count_if({has_document})",
        entries_landed=f"sum(if({has_document}, coalesce(results, stops, timings), 0))",
    )
    landed_counts_df = (
        land_responses(responses_df, documents_df, bronze)
        .groupBy(*group_key)
        .agg(*count_exprs)
    )
    loaded_counts_df = load_all(bronze.read(), None, f"{folder}/silver", RESULTS_FEED)
    return landed_counts_df.join(loaded_counts_df, group_key, "left").selectExpr(
        *landed_counts_df.columns,
        "coalesce(received, 0) AS entries_received",
        "coalesce(written, 0) AS rows_written",
        "entries_landed = entries_received AS balanced",
    )
