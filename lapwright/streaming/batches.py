"""Shared micro-batch utilities for the streaming jobs.

A correction may arrive weeks after its race, so no watermark could safely evict state. State is therefore stored in
tables that ``foreachBatch`` updates a few race blocks at a time. Every update is idempotent, so Spark can safely
replay a micro-batch after a restart.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwright.sources.files import Folder
from lapwright.sources.partitioned import RaceBlockTable
from lapwright.sources.tables import SCHEMAS, read_table, table_path


def read_inbox(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path``, using the input table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    folder: str,
    table: str,
    staging_dir: str,
    max_batch_bytes: int = 16 << 30,
    min_batches: int = 3,
) -> DataFrame:
    """Stream all rows of a stored table to backfill a streaming job.

    Files are read in place, up to ``max_batch_bytes`` per micro-batch. Spark never splits a file across micro-batches,
    so a table with too few files for ``min_batches`` is first split into smaller files in ``staging_dir``, which must
    not already exist.
    """
    path = table_path(folder, table)
    file_count, total_bytes = Folder(spark, path).size()
    if file_count <= min_batches:
        df = read_table(spark, folder, table)
        path = staging_dir
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(staging_dir)
        _, total_bytes = Folder(spark, staging_dir).size()
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option(
        "maxBytesPerTrigger", min(max_batch_bytes, total_bytes // min_batches + 1)
    ).parquet(path)


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch and checkpoints to ``checkpoint_dir``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise, it processes all available
    data and terminates.
    """
    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def write_quarantine(
    rejected_rows: DataFrame, folder: str, name: str, batch_id: int
) -> None:
    """Write rejected rows to a per-batch quarantine partition, which is overwritten on replay."""
    rejected_rows.write.parquet(
        f"{folder}/quarantine/{name}.parquet/batch={batch_id}", mode="overwrite"
    )


def merge_and_read_history(
    batch_df: DataFrame, path: str, batch_id: int, key: list[str]
) -> DataFrame:
    """Merge a micro-batch into the log table at ``path`` and return the full history for its keys.

    Only the affected race blocks are read and rewritten, so small files don't accumulate across batches. Rows are
    tagged with their batch ID, so a replay replaces them.
    """
    tagged_df = batch_df.selectExpr("*", f"bigint({batch_id}) AS batch")
    log_table = RaceBlockTable(
        batch_df.sparkSession, path, tagged_df.schema, delivery=batch_df
    )
    log_table.replace_groups(tagged_df, ["batch"], tagged_df)
    return log_table.read_groups(batch_df, key).drop("batch")
