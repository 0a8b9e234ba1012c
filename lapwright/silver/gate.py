"""Validate that each timing document describes the event expected for its folder.

The timing feed looks up events by fuzzy name matching, so a request for a race that was never held returns a
different race. The mismatch can only be detected from the document's header.
"""

from pyspark.sql import DataFrame

from lapwright.functions.names import names_differ
from lapwright.functions.parsing import whole_number
from lapwright.operators.frames import union_all
from lapwright.runtime import run_concurrently, materialise
from lapwright.sources.documents import get_latest_documents, length
from lapwright.sources.files import write_table
from lapwright.sources.tables import table_path

# Path to the array of records in each timing dataset's documents.
RECORD_PATHS = {"tyres": "doc.laps", "weather": "doc.weather"}


def with_expected_event(df: DataFrame, expected_events_df: DataFrame) -> DataFrame:
    """Add the struct ``expected`` for each row's circuit and season, null if no event was held."""
    events_df = expected_events_df.selectExpr(
        "circuit_id",
        "season",
        "struct(event_name, event_location, circuit) AS expected",
    )
    return df.join(events_df, ["circuit_id", "season"], "left")


def validate_documents(
    documents_df: DataFrame, expected_events_df: DataFrame, dataset_name: str
) -> DataFrame:
    """Parse a timing dataset's latest documents and add ``reason``: the first failed check, or null if valid."""
    return get_latest_documents(
        with_expected_event(documents_df, expected_events_df), dataset_name
    ).selectExpr(
        "*",
        f"""CASE
            WHEN doc IS NULL THEN 'unreadable'
            WHEN expected IS NULL THEN 'no_expected_event'
            WHEN NOT {whole_number("doc.season")} <=> season THEN 'season'
            WHEN {names_differ("doc.event_name", "expected.event_name")} THEN 'event_name'
            WHEN {names_differ("doc.location", "expected.event_location")} THEN 'location'
            WHEN {names_differ("doc.circuit", "expected.circuit")} THEN 'circuit'
            WHEN NOT left(doc.event_date, 4) <=> string(season) THEN 'event_date'
            WHEN {length(RECORD_PATHS[dataset_name])} = 0 THEN 'no_records'
        END AS reason""",
    )


def run_validation(
    documents_df: DataFrame, expected_events_df: DataFrame, folder: str
) -> DataFrame:
    """Split the latest timing documents into ``accepted_documents`` and ``rejected_documents``; return the results."""
    combined_df = union_all(
        validate_documents(documents_df, expected_events_df, dataset_name).selectExpr(
            *documents_df.columns,
            "reason",
            "reason IS NULL AS accepted",
            f"if(reason IS NULL, {length(record_path)}, NULL) AS records",
        )
        for dataset_name, record_path in RECORD_PATHS.items()
    )
    validated_df = materialise(combined_df)
    accepted_df = validated_df.filter("accepted").select(*documents_df.columns)
    rejected_df = validated_df.filter("NOT accepted").select(
        *documents_df.columns, "reason"
    )
    run_concurrently(
        documents_df.sparkSession,
        [
            lambda: write_table(accepted_df, table_path(folder, "accepted_documents")),
            lambda: write_table(rejected_df, table_path(folder, "rejected_documents")),
        ],
    )
    return validated_df.select(
        "dataset", "season", "round", "doc_id", "accepted", "reason", "records"
    )
