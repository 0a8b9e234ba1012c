"""File-based partitioned tables that support incremental, partition-level updates."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwright.operators.frames import lookup
from lapwright.runtime import materialise, with_settings
from lapwright.sources.files import Folder

# Rounds per block for a new RaceBlockTable. An existing table keeps the block size it was created with.
BLOCK_SETTING = "spark.lapwright.roundsPerBlock"
DEFAULT_BLOCK_ROUNDS = 16
# If that is unset and the first batch would span more than this many blocks, the block size grows, up to a maximum.
_BLOCKS_PER_BATCH = 64
_MAX_BLOCK_ROUNDS = 1024
# Tables without block size metadata were written with this size.
_FALLBACK_BLOCK_ROUNDS = 10_000

# Number of partitions a task can write concurrently before it falls back to sorting rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Maximum number of update keys to broadcast.
_MAX_BROADCAST_KEYS = 300_000

# Spark's readers skip names that begin with an underscore.
_PENDING = "_pending"
_UNPUBLISHED = "_unpublished"
_BLOCK_ROUNDS = "_rounds_per_block"


def _distinct_keys(groups: DataFrame, key: list[str]) -> DataFrame:
    """Return the distinct keys, with a broadcast hint if there are few enough.

    Keys are counted up front because Spark would only choose a broadcast join after shuffling the existing rows.
    """
    keys = materialise(groups.select(*key).distinct())
    return keys.hint("broadcast") if keys.count() <= _MAX_BROADCAST_KEYS else keys


class PartitionedTable:
    """A table with one folder per season, readable by any Spark job. It takes one writer at a time."""

    # Maps each partition column to the integer SQL expression that computes it.
    layout: Mapping[str, str] = {"season": "season"}
    # Whether to shuffle rows by partition before writing. Seasons are few, so each task writes its rows directly.
    gathers_rows = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format

    def read(self, partitions: Iterable[str] = ("",)) -> DataFrame:
        """Read the whole table or the given partitions, such as ``season=2020``. Missing partitions read as empty."""
        return self._load(
            self.folder.path, [name for name in partitions if self.folder.has(name)]
        )

    def read_groups(self, groups: DataFrame, key: list[str]) -> DataFrame:
        """Read the rows whose ``key`` appears in ``groups``, scanning only the matching partitions."""
        return lookup(
            self.read(self._partitions_of(groups)),
            _distinct_keys(groups, key),
            key,
            "left_semi",
        )

    def replace_partitions(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Overwrite the partitions in ``df`` and truncate those found only in ``scope``, leaving the rest unchanged."""
        self.publish_pending()
        table_existed = self.folder.has()
        self._write(df, self.folder.path, "dynamic")
        if scope is not None and table_existed:
            partition_flags = df.selectExpr(*self.layout.values(), "true AS filled")
            partition_flags = partition_flags.union(
                scope.selectExpr(*self.layout.values(), "false")
            ).toDF(*self.layout, "filled")
            stale_partitions = (
                partition_flags.groupBy(*self.layout)
                .agg(F.max("filled").alias("filled"))
                .filter("NOT filled")
            )
            self._empty(
                name
                for name in map(self._name, stale_partitions.collect())
                if self.folder.has(name)
            )

    def replace_groups(
        self, df: DataFrame, key: list[str], groups: DataFrame | None = None
    ) -> None:
        """Replace all rows whose ``key`` appears in ``groups`` with ``df``. Keys with no rows in ``df`` are deleted.

        ``groups`` defaults to the keys in ``df``.
        """
        if not self.folder.has():
            self._write(df, self.folder.path, "dynamic")
            return
        new_rows = df.selectExpr(*self.schema.names)
        if groups is None:
            groups = new_rows = materialise(new_rows)
        self.revise_groups(groups, key, lambda _: new_rows)

    def revise_groups(
        self,
        groups: DataFrame,
        key: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the rows whose ``key`` appears in ``groups`` using ``transform``. Other rows are copied unchanged."""
        affected_keys = _distinct_keys(groups, key)

        def merge_updates(existing_rows: DataFrame) -> DataFrame:
            updated_rows = transform(
                lookup(existing_rows, affected_keys, key, "left_semi")
            ).select(*self.schema.names)
            return lookup(existing_rows, affected_keys, key, "left_anti").unionByName(
                updated_rows
            )

        self._update(groups, merge_updates)

    def publish_pending(self) -> None:
        """Publish any staged partitions. Every write calls this first to complete an interrupted update."""
        if self.folder.flag(_UNPUBLISHED):
            staged_rows = self._load(f"{self.folder.path}/{_PENDING}", [""])
            self._write(staged_rows, self.folder.path, "dynamic", rebalance=False)
            self.folder.set_flag(_UNPUBLISHED, False)

    def _update(
        self, scope: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions covered by ``scope`` by applying ``transform`` to their existing rows.

        Spark overwrites a partition with a delete followed by a rename, so a failure in between would lose unchanged
        rows. The new partitions are therefore fully staged first, and the next write finishes publishing them if this
        one is interrupted. ``transform`` must be idempotent.
        """
        self.publish_pending()
        existing_partitions = [
            name for name in self._partitions_of(scope) if self.folder.has(name)
        ]
        updated_rows = transform(self._load(self.folder.path, existing_partitions))
        if not existing_partitions:
            self._write(updated_rows, self.folder.path, "dynamic")
            return
        self._write(updated_rows, f"{self.folder.path}/{_PENDING}", "static")
        self.folder.set_flag(_UNPUBLISHED, True)
        self.publish_pending()
        self._empty(
            name
            for name in existing_partitions
            if not self.folder.has(f"{_PENDING}/{name}")
        )

    def _empty(self, partitions: Iterable[str]) -> None:
        for name in partitions:
            self.read([]).drop(*self.layout).write.save(
                f"{self.folder.path}/{name}", self.file_format, "overwrite"
            )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Return the relative partition paths for ``df``. Collects one row per partition to the Spark driver."""
        return sorted(
            map(self._name, df.selectExpr(*self.layout.values()).distinct().collect())
        )

    def _name(self, values: Sequence[int]) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self.layout, values)
        )

    def _write(
        self, df: DataFrame, path: str, overwrite_mode: str, rebalance: bool = True
    ) -> None:
        """Write ``df`` to ``path`` with the given partition overwrite mode.

        Rebalancing produces well-sized files while still splitting large partitions across tasks.
        """
        partition_exprs = [
            f"{sql} AS {column}"
            for column, sql in self.layout.items()
            if column not in self.schema.names
        ]
        output_df = df.selectExpr(*self.schema.names, *partition_exprs)
        if rebalance and self.gathers_rows:
            output_df = output_df.hint("rebalance", *self.layout)
        writer = with_settings(output_df, _CONCURRENT_WRITER_SETTINGS).write
        if self.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        writer.save(
            path,
            self.file_format,
            "overwrite",
            list(self.layout),
            partitionOverwriteMode=overwrite_mode,
        )

    def _load(self, base_path: str, partitions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        if partitions:
            reader = reader.option("basePath", base_path)
        return reader.load([f"{base_path}/{name}" for name in partitions]).selectExpr(
            *self.schema.names
        )


class RaceBlockTable(PartitionedTable):
    """A frequently updated table, partitioned by season and block of consecutive rounds. Updates rewrite whole blocks.

    Each affected block costs several file system calls regardless of its row count, so a new table derives its block
    size from the races in ``delivery``, the batch about to be written.
    """

    gathers_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        delivery: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, file_format)
        self._delivery = delivery

    @cached_property
    def layout(self) -> Mapping[str, str]:
        if self.folder.has() and not self.folder.has(_BLOCK_ROUNDS):
            self.folder.set_note(_BLOCK_ROUNDS, str(_FALLBACK_BLOCK_ROUNDS))
        elif not self.folder.note(_BLOCK_ROUNDS):
            self.folder.set_note(
                _BLOCK_ROUNDS,
                self.spark.conf.get(BLOCK_SETTING, None) or str(self._fitting_rounds()),
            )
        return {
            "season": "season",
            "block": f"round div {int(self.folder.note(_BLOCK_ROUNDS))}",
        }

    def _fitting_rounds(self) -> int:
        if self._delivery is None:
            return DEFAULT_BLOCK_ROUNDS
        block_count = (
            self._delivery.selectExpr("season", f"round div {DEFAULT_BLOCK_ROUNDS}")
            .distinct()
            .count()
        )
        return min(
            DEFAULT_BLOCK_ROUNDS * max(math.ceil(block_count / _BLOCKS_PER_BATCH), 1),
            _MAX_BLOCK_ROUNDS,
        )
