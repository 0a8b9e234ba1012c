"""Parallel earliest-deadline-first (EDF) scheduling over slot ranges, equivalent to a sequential schedule.

Slots are range-partitioned. A block whose release and deadline fall in one partition is scheduled there. Only blocks
due after the end of their partition are unresolved:

1. Tentatively schedule each partition with only its own blocks. Blocks that don't fit must be deferred to a later one.
2. In one pass over the unresolved blocks, allocate each partition's free slots by deadline to those that fit or were
   deferred. A deferred block can take any slot in the partition, so only the number of free slots matters.
3. Schedule each partition again with its final set of blocks.

In a proportionate-fair schedule, a source has at most one unresolved block per partition, regardless of its size. All
steps stream their rows and buffer only pending blocks, about one per source.
"""

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, percentile_approx

from lapwright.runtime import materialise_as_parquet

MAX_SLOT = 2**63 - 1

# Rows are tuples of these fields, so they sort by earliest deadline. ``part`` is the range partition index.
_FIELDS = "deadline", "lane", "place", "release", "part"
_release = itemgetter(_FIELDS.index("release"))
_part = itemgetter(_FIELDS.index("part"))


def assign_slots(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Return the ``lane``, ``place`` and ``slot`` of each block, using up to ``num_partitions`` slot ranges.

    ``blocks`` has a string column ``lane`` and long columns ``place``, ``release`` and ``deadline``. A schedule that
    meets all deadlines must exist. Ties on deadline are broken by ascending lane.
    """
    quantiles = percentile_approx(
        "release",
        [partition_id / num_partitions for partition_id in range(num_partitions)],
    )
    starts = sorted({0, *(blocks.agg(quantiles).first()[0] or [])})
    ends = [*starts[1:], MAX_SLOT]

    @arrow_udf("long")
    def get_partition_id(slots: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, slots.to_numpy(), side="right") - 1)

    blocks = materialise_as_parquet(
        blocks.withColumns(
            {
                "part": get_partition_id("release"),
                "last_part": get_partition_id(col("deadline") - 1),
            }
        )
    )
    local_blocks = blocks.filter("part = last_part").select(*_FIELDS)
    used_slots = dict(local_blocks.groupBy("part").count().collect())

    def schedule_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, partition_rows in groupby(rows, _part):
            yield from _schedule_earliest_deadline_first(
                partition_rows, starts[partition_id]
            )

    def schedule_blocks(df: DataFrame) -> DataFrame:
        partitioned = df.select(*_FIELDS).repartitionById(
            len(starts), col("part").cast("int")
        )
        return _map_partitions(
            partitioned.sortWithinPartitions("part", "release"),
            schedule_partition,
            *_FIELDS,
            "slot",
        )

    free_slots = [
        end - start - used_slots.get(partition_id, 0)
        for partition_id, (start, end) in enumerate(zip(starts, ends))
    ]
    unresolved = schedule_blocks(blocks).filter(
        col("deadline") > lit(ends)[col("part").cast("int")]
    )
    sorted_unresolved = unresolved.repartition(1).sortWithinPartitions("part", "slot")
    reassigned = _map_partitions(
        sorted_unresolved,
        lambda rows: _reassign_unresolved_blocks(rows, ends, free_slots),
        *_FIELDS,
    )
    return schedule_blocks(local_blocks.union(reassigned)).select(
        "lane", "place", "slot"
    )


def _schedule_earliest_deadline_first(
    rows: Iterable[tuple], slot: int
) -> Iterator[tuple]:
    """Yield each row with its assigned slot appended, starting at ``slot``. ``rows`` must be sorted by release."""
    pending: list[tuple] = []
    for row in rows:
        while pending and slot < _release(row):
            yield *heappop(pending), slot
            slot += 1
        slot = max(slot, _release(row))
        heappush(pending, row)
    for offset in range(len(pending)):
        yield *heappop(pending), slot + offset


def _reassign_unresolved_blocks(
    rows: Iterator[tuple], ends: list[int], free_slots: list[int]
) -> Iterator[tuple]:
    """Assign unresolved blocks to their final partitions. ``rows`` must be sorted by partition and tentative slot."""
    pending: list[tuple] = []
    row = next(rows, None)
    for partition_id, (end, capacity) in enumerate(zip(ends, free_slots)):
        while row and (_part(row), row[-1]) < (partition_id, end):
            heappush(pending, row[:-2])
            row = next(rows, None)
        for _ in range(min(capacity, len(pending))):
            yield *heappop(pending), partition_id


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    *output_columns: str,
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples and return a DataFrame with ``output_columns``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for output_rows in batched(func(rows), 10_000):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*output_rows)],
                names=list(output_columns),
            )

    return df.mapInArrow(
        map_batches,
        ", ".join(
            f"{name} {'STRING' if name == 'lane' else 'LONG'}"
            for name in output_columns
        ),
    )
