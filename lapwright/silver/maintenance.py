"""Incremental updates and compaction for the silver tables."""

import logging
from collections.abc import Iterable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from lapwright.domain import RACE_KEY, SESSION_KEY
from lapwright.functions.sql import named_columns
from lapwright.operators.checks import CheckFailed
from lapwright.operators.frames import create_literal_df
from lapwright.operators.keys import repeated_keys
from lapwright.runtime import run_concurrently, materialise
from lapwright.silver.datasets import DATASETS, LAPS, Dataset
from lapwright.silver.loading import (
    select_quarantine_rows,
    quarantine_table,
    read_entries,
    select_silver_rows,
)
from lapwright.sources.files import Folder, write_table
from lapwright.sources.partitioned import PartitionedTable
from lapwright.sources.tables import LOGICAL_KEYS, Silver, read_table, table_path

log = logging.getLogger(__name__)

LAP_TABLE_SCHEMA = """season INT, round BIGINT, lap INT, driver_id STRING, race_name STRING, race_date DATE,
    circuit_id STRING, total_laps INT, track_position INT, lap_time_seconds DOUBLE, refreshed BOOLEAN"""

CONSOLIDATION_REPORT_SCHEMA = """table_name STRING, seasons BIGINT, source_rows BIGINT, written_rows BIGINT,
    source_duplicate_groups BIGINT, written_duplicate_groups BIGINT"""

# Downstream jobs would double-count a duplicate pit stop, so duplicate keys block publishing this table.
UNIQUE_KEY_DATASETS = ("pit_stops",)


class ConsolidationFailed(CheckFailed):
    """Some tables failed to consolidate; the rest succeeded. ``failures`` maps each failed table to its error."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures


def lap_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """The silver lap table as ``refresh_laps`` maintains it: one folder per season, and refreshed rows marked."""
    return PartitionedTable(spark, table_path(folder, "lap_times"), LAP_TABLE_SCHEMA)


def seed_laps(table: PartitionedTable, laps_df: DataFrame) -> None:
    """Seed the table with the existing laps, unless a previous run has finished seeding it."""
    if not table.folder.flag("_seeded"):
        table.replace_partitions(laps_df.selectExpr("*", "false AS refreshed"))
        table.folder.set_flag("_seeded", True)


def refresh_laps(table: PartitionedTable, documents_df: DataFrame) -> None:
    """Upsert every race that has a valid lap document.

    A re-timed race may have fewer drivers or laps, so all its rows are replaced. Only affected seasons are rewritten.
    """
    updates_df = select_silver_rows(LAPS, read_entries(LAPS, documents_df))
    table.replace_groups(updates_df.selectExpr("*", "true AS refreshed"), RACE_KEY)


def merge_documents(
    documents_df: DataFrame, expected_events_df: DataFrame, folder: str
) -> None:
    """Upsert newly landed documents into the six silver tables in ``folder``, preserving each table's schema.

    Each race (or session, in the timing tables) with incoming rows is inserted or fully replaced. Other rows are kept,
    including those of races whose new document is rejected, and unaffected seasons aren't rewritten. Invalid records
    are quarantined. The merge is idempotent, so an interrupted run can safely be retried.
    """
    spark = documents_df.sparkSession

    def merge_dataset(dataset: Dataset) -> None:
        entries = materialise(read_entries(dataset, documents_df, expected_events_df))
        updates_df = select_silver_rows(dataset, entries)
        path = table_path(folder, dataset.table)
        table = _open_partitioned_table(spark, path, updates_df.schema)
        table.replace_groups(
            updates_df,
            SESSION_KEY if "session_code" in updates_df.columns else RACE_KEY,
            updates_df,
        )
        race_keys_df = entries.selectExpr("doc_season AS season", "doc_round AS round")
        quarantine_table(dataset, entries, folder).replace_groups(
            select_quarantine_rows(entries), RACE_KEY, race_keys_df
        )

    run_concurrently(
        spark, (partial(merge_dataset, dataset) for dataset in DATASETS.values())
    )


def _open_partitioned_table(
    spark: SparkSession, path: str, default_schema: StructType
) -> PartitionedTable:
    table = PartitionedTable(spark, path, default_schema)
    sample_row = table.read().selectExpr("season", "input_file_name() AS file").first()
    if sample_row is None:
        return table
    if sample_row.file.split("/")[-2] != f"season={sample_row.season}":
        raise CheckFailed(
            f"{path} must be stored with one folder per season before documents are merged into it"
        )
    return PartitionedTable(
        spark, path, spark.read.parquet(path, mergeSchema=True).schema
    )


def write_by_season(
    silver: Silver, folder: str, table_names: Iterable[str] = LOGICAL_KEYS
) -> None:
    """Write silver tables in the layout of the loads, one folder per season."""

    def write_partitioned(name: str) -> None:
        df = silver.table(name)
        PartitionedTable(
            silver.spark, table_path(folder, name), df.schema
        ).replace_partitions(df)

    run_concurrently(
        silver.spark, (partial(write_partitioned, name) for name in table_names)
    )


def consolidate(
    spark: SparkSession, source: str, target: str, table_name: str | None = None
) -> DataFrame:
    """Compact each table's season partitions in ``source`` into one table in ``target``, and reconcile the counts.

    ``table_name`` selects a single table. Every table is attempted before ``ConsolidationFailed`` reports any failures.
    """
    if table_name is not None and table_name not in LOGICAL_KEYS:
        raise ValueError(
            f"unknown dataset {table_name!r}; choose from {', '.join(LOGICAL_KEYS)}"
        )
    if Folder(spark, source).uri == Folder(spark, target).uri:
        raise CheckFailed(
            "consolidating into the source folder would overwrite the tables while they are read"
        )
    failures: dict[str, Exception] = {}

    def try_consolidate(name: str) -> tuple | None:
        try:
            return _consolidate_table(spark, name, source, target)
        except (CheckFailed, PySparkException, Py4JJavaError) as error:
            log.error("could not consolidate %s: %s", name, error)
            failures[name] = error
            return None

    report_rows = run_concurrently(
        spark,
        (
            partial(try_consolidate, name)
            for name in ([table_name] if table_name else LOGICAL_KEYS)
        ),
    )
    if failures:
        raise ConsolidationFailed(failures)
    return create_literal_df(spark, report_rows, CONSOLIDATION_REPORT_SCHEMA)


def _consolidate_table(
    spark: SparkSession, name: str, source: str, target: str
) -> tuple:
    """Compact one table, merging its partition schemas. An empty table has no files, so it uses the declared schema."""
    source_df = read_table(spark, source, name)
    if not source_df.isEmpty():
        source_df = spark.read.parquet(table_path(source, name), mergeSchema=True)
    source_counts = _summary_counts(source_df, LOGICAL_KEYS[name])
    if name in UNIQUE_KEY_DATASETS and source_counts.duplicate_groups:
        raise CheckFailed(f"{source_counts.duplicate_groups} keys repeat")
    target_df = write_table(
        source_df.selectExpr("season", "* EXCEPT (season)"), table_path(target, name)
    )
    target_counts = _summary_counts(target_df, LOGICAL_KEYS[name])
    if target_counts != source_counts:
        raise CheckFailed(f"read {source_counts} but wrote {target_counts}")
    return (
        name,
        source_counts.seasons,
        source_counts.row_count,
        target_counts.row_count,
        source_counts.duplicate_groups,
        target_counts.duplicate_groups,
    )


def _summary_counts(df: DataFrame, key: list[str]) -> Row:
    agg_exprs = named_columns(
        seasons="count(season)", row_count="coalesce(sum(count), 0)"
    )
    counts = df.groupBy("season").count().agg(*agg_exprs).first()
    return Row(**counts.asDict(), duplicate_groups=repeated_keys(df, key).count())
