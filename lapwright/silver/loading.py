"""Load bronze documents into silver tables, tracking the outcome of every document and entry.

Selecting the latest versions partitions the documents by race. Every table's key starts with the race key, so
duplicates are detected without shuffling the far more numerous entries. The exception is the calendar, whose
documents list multiple races.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from lapwright.domain import RACE_KEY
from lapwright.functions.sql import (
    UNBOUNDED_FRAME,
    literal,
    named_columns,
    nulls_last,
    over,
    struct,
)
from lapwright.operators.frames import lookup, union_all
from lapwright.runtime import run_concurrently, materialise
from lapwright.silver import gate
from lapwright.silver.datasets import DATASETS, Dataset, DuplicatePolicy
from lapwright.sources.documents import get_latest_documents, length
from lapwright.sources.partitioned import PartitionedTable
from lapwright.sources.tables import LOGICAL_KEYS, table_path


def read_entries(
    dataset: Dataset,
    documents_df: DataFrame,
    expected_events_df: DataFrame | None = None,
) -> DataFrame:
    """Extract typed entries from a dataset's latest documents. Timing datasets require ``expected_events_df``.

    Each row's ``outcome`` is 'written', 'removed' (duplicate), 'keyless' or 'rejected'.
    """
    if dataset.name not in gate.RECORD_PATHS:
        parsed_df = get_latest_documents(documents_df, dataset.name)
    elif expected_events_df is not None:
        parsed_df = gate.validate_documents(
            documents_df, expected_events_df, dataset.name
        )
    else:
        raise ValueError(
            f"{dataset.name} documents can't be validated without the expected events"
        )
    flag_duplicates = (
        _flag_duplicates_across_documents
        if dataset.lists_many_races
        else _flag_duplicates_within_documents
    )
    entries = flag_duplicates(dataset, extract_typed_entries(dataset, parsed_df))
    return entries.selectExpr(
        "*", "coalesce(fault, if(is_surplus, 'removed', 'written')) AS outcome"
    )


def extract_typed_entries(dataset: Dataset, parsed_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one typed row per entry, plus one row per rejected document.

    ``fault`` is 'keyless', 'rejected' (see ``reason``) or null. If the input has no ``reason`` column, only the
    document structure is validated.
    """
    reason_expr = f"CASE WHEN doc IS NULL THEN 'unreadable' WHEN {length('entries')} = 0 THEN 'no_records' END"
    race_key_columns = [] if dataset.lists_many_races else RACE_KEY
    missing_key_expr = (
        " OR ".join(f"{column} IS NULL" for column in dataset.required) or "false"
    )
    return (
        parsed_df.selectExpr(
            "*", f"{dataset.head} AS head", f"{dataset.entries} AS entries"
        )
        .selectExpr(
            "*",
            *([] if "reason" in parsed_df.columns else [f"{reason_expr} AS reason"]),
        )
        .selectExpr(
            *race_key_columns,
            "season AS doc_season",
            "round AS doc_round",
            "doc_id",
            "landed_at",
            "reason",
            "if(reason IS NULL, NULL, body) AS rejected_body",
            "if(reason IS NULL, entries, NULL) AS accepted_entries",
            *(f"{sql} AS {name}" for name, sql in dataset.head_columns.items()),
        )
        .selectExpr(
            "* EXCEPT (accepted_entries)",
            "posexplode_outer(accepted_entries) AS (ordinal, entry)",
        )
        .selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in dataset.entry_columns.items())
        )
        .selectExpr(
            "* EXCEPT (entry, rejected_body)",
            f"CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN {missing_key_expr} THEN 'keyless' END AS fault",
            "if(fault IS NULL, NULL, coalesce(rejected_body, to_json(entry))) AS payload",
        )
    )


def _flag_duplicates_within_documents(
    dataset: Dataset, entries: DataFrame
) -> DataFrame:
    """Add ``is_surplus``, any policy-specific flag, and ``repeated_key``, which is true once per duplicate key."""
    key = [*LOGICAL_KEYS[dataset.table], "fault"]
    match dataset.repeats:
        case DuplicatePolicy.KEEP_PREFERRED:
            order_by = dataset.preference_order
            flag_exprs = [f"row_number() {over(key, order_by)} > 1 AS is_surplus"]
        case DuplicatePolicy.DROP_EQUAL:
            order_by = [column for column in dataset.entry_columns if column not in key]
            value_struct = struct(order_by)
            unbounded_window = over(key, order_by, UNBOUNDED_FRAME)
            flag_exprs = [
                f"row_number() {over(key, order_by)} > rank() {over(key, order_by)} AS is_surplus",
                f"first({value_struct}) {unbounded_window} != last({value_struct}) {unbounded_window} AS key_conflict",
            ]
        case DuplicatePolicy.FLAG:
            order_by = ["ordinal"]
            flag_exprs = [
                "false AS is_surplus",
                f"count(*) {over(key, order_by, UNBOUNDED_FRAME)} > 1 AS key_repeated",
            ]
    return entries.selectExpr(
        "*", f"row_number() {over(key, order_by)} = 2 AS repeated_key", *flag_exprs
    )


def _flag_duplicates_across_documents(
    dataset: Dataset, entries: DataFrame
) -> DataFrame:
    """Add ``is_surplus`` and ``repeated_key`` by aggregating instead of sorting, as rows per key are unbounded."""
    key = LOGICAL_KEYS[dataset.table]
    entries = materialise(
        entries.selectExpr("*", f"{nulls_last(*dataset.preference, 'ordinal')} AS turn")
    )
    key_stats_df = (
        entries.filter("fault IS NULL")
        .groupBy(*key)
        .agg(*named_columns(first_turn="min(turn)", copies="count(*)"))
    )
    return lookup(entries, key_stats_df, key).selectExpr(
        "*",
        "turn != first_turn AS is_surplus",
        "turn = first_turn AND copies > 1 AS repeated_key",
    )


def select_silver_rows(dataset: Dataset, entries: DataFrame) -> DataFrame:
    """Select the rows and columns to write to the silver table."""
    return entries.filter("outcome = 'written'").selectExpr(*dataset.columns)


def select_quarantine_rows(entries: DataFrame) -> DataFrame:
    """Select rejected documents and entries with missing keys, each with its reason and JSON payload."""
    return entries.filter("fault IS NOT NULL").selectExpr(
        "doc_season AS season",
        "doc_round AS round",
        "doc_id",
        "ordinal",
        "coalesce(reason, 'missing_key') AS reason",
        "payload",
    )


def build_load_report(dataset: Dataset, entries: DataFrame) -> DataFrame:
    """Count each season's documents and entries by outcome; received = keyless + removed + written."""
    timed_count_expr = (
        f"count_if(outcome = 'written' AND {dataset.time_column} IS NOT NULL)"
    )
    return (
        entries.groupBy("doc_season")
        .agg(
            *named_columns(
                current_documents="count_if(coalesce(ordinal, 0) = 0)",
                rejected_documents="count_if(outcome = 'rejected')",
                received="count_if(outcome != 'rejected')",
                keyless="count_if(outcome = 'keyless')",
                removed="count_if(outcome = 'removed')",
                written="count_if(outcome = 'written')",
                duplicate_groups="count_if(fault IS NULL AND repeated_key)",
                timed=timed_count_expr if dataset.time_column else "bigint(NULL)",
            )
        )
        .selectExpr(
            f"{literal(dataset.name)} AS dataset",
            "doc_season AS season",
            "* EXCEPT (doc_season)",
        )
    )


def load(
    dataset: Dataset,
    documents_df: DataFrame,
    expected_events_df: DataFrame | None,
    folder: str,
) -> DataFrame:
    """Overwrite the input seasons in a dataset's silver and quarantine tables, and return the silver table."""
    return _overwrite_seasons(
        dataset,
        materialise(read_entries(dataset, documents_df, expected_events_df)),
        folder,
    ).read()


def load_all(
    documents_df: DataFrame,
    expected_events_df: DataFrame | None,
    folder: str,
    dataset_names: Iterable[str] = DATASETS,
) -> DataFrame:
    """Load the datasets concurrently and return the combined load report. Invalid documents don't fail the load."""

    def load_and_report(dataset: Dataset) -> DataFrame:
        entries = materialise(read_entries(dataset, documents_df, expected_events_df))
        _overwrite_seasons(dataset, entries, folder)
        return build_load_report(dataset, entries)

    load_jobs = [partial(load_and_report, DATASETS[name]) for name in dataset_names]
    return union_all(run_concurrently(documents_df.sparkSession, load_jobs))


def quarantine_table(
    dataset: Dataset, entries: DataFrame, folder: str
) -> PartitionedTable:
    """Return the dataset's quarantine table, which stores the output of ``select_quarantine_rows``."""
    path = table_path(f"{folder}/quarantine", dataset.table)
    return PartitionedTable(
        entries.sparkSession, path, select_quarantine_rows(entries).schema
    )


def _overwrite_seasons(
    dataset: Dataset, entries: DataFrame, folder: str
) -> PartitionedTable:
    """Overwrite each loaded season in the silver and quarantine tables, even with no rows, so no stale rows remain."""
    spark = entries.sparkSession
    silver_df = select_silver_rows(dataset, entries)
    table = PartitionedTable(spark, table_path(folder, dataset.table), silver_df.schema)
    seasons_df = entries.selectExpr("doc_season AS season")
    writes = (table, silver_df), (
        quarantine_table(dataset, entries, folder),
        select_quarantine_rows(entries),
    )
    run_concurrently(
        spark,
        (partial(target.replace_partitions, df, seasons_df) for target, df in writes),
    )
    return table
