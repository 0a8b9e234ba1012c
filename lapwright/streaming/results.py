"""Update the results table from a stream of bronze documents. A newer version replaces all rows for its race."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwright.domain import ENTRY_KEY, RACE_KEY
from lapwright.functions.sql import over
from lapwright.operators.frames import first_per_key
from lapwright.runtime import cached, run_concurrently
from lapwright.silver.datasets import RESULTS
from lapwright.silver.loading import select_quarantine_rows, extract_typed_entries
from lapwright.sources.documents import (
    BODY_SCHEMAS,
    LATEST_DOCUMENT_ORDER,
    parse_bodies,
)
from lapwright.sources.partitioned import RaceBlockTable
from lapwright.sources.tables import table_path
from lapwright.streaming import batches

NAME = "live_results"

_SCHEMA = """season INT, round BIGINT, driver_id STRING, doc_id BIGINT, driver_number INT, constructor_id STRING,
    grid INT, finish_position INT, points DOUBLE, laps INT, status STRING, race_time_millis BIGINT,
    landed_at TIMESTAMP, ordinal INT"""


def start(
    documents: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert race results from a stream of ``bronze_documents`` rows into the table in ``folder``."""
    results = documents.filter("dataset = 'results'")
    return batches.start(
        results,
        partial(apply_batch, folder=folder),
        f"{folder}/progress/{NAME}",
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the results table: one row per driver in each race's latest parseable document."""
    return (
        _table(spark, folder)
        .read()
        .filter("driver_id IS NOT NULL")
        .drop("landed_at", "ordinal")
    )


def apply_batch(documents: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert a micro-batch of results. Unparseable documents and late-arriving older versions don't change the table.

    One entry with a null driver is also stored, so a document with no other entries still has its version recorded.
    """
    table = _table(documents.sparkSession, folder, documents)
    with cached(
        extract_typed_entries(RESULTS, parse_bodies(documents, BODY_SCHEMAS["results"]))
    ) as entries:
        new_rows = entries.filter("reason IS NULL").selectExpr(*table.schema.names)

        def merge_latest_results(existing_rows: DataFrame) -> DataFrame:
            ranked = existing_rows.union(new_rows).selectExpr(
                "*", f"rank() {over(RACE_KEY, LATEST_DOCUMENT_ORDER)} AS version"
            )
            return first_per_key(ranked.filter("version = 1"), ENTRY_KEY, ["ordinal"])

        run_concurrently(
            documents.sparkSession,
            [
                lambda: table.revise_groups(new_rows, RACE_KEY, merge_latest_results),
                lambda: batches.write_quarantine(
                    select_quarantine_rows(entries), folder, NAME, batch_id
                ),
            ],
        )


def _table(
    spark: SparkSession, folder: str, delivery: DataFrame | None = None
) -> RaceBlockTable:
    return RaceBlockTable(spark, table_path(folder, NAME), _SCHEMA, delivery=delivery)
