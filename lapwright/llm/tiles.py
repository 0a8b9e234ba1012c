"""Link similar members within arbitrarily large groups, using bounded-size tasks and without materialising pairs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, expr, greatest, least, length, lit

from lapwright.operators.frames import lookup
from lapwright.runtime import scratch, shuffle_partitions, materialise_as_parquet

# Takes a tile's payloads and returns a function mapping (row index, candidate indices) to a boolean similarity mask.
type Comparison = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class BlockSize:
    """Target average size of a group's blocks. A task holds two blocks at a time; the size does not affect results."""

    rows: int = 1024
    payload_bytes: int = 4 << 20

    def share(self) -> Column:
        """Return the fraction of a block's capacity that a member uses."""
        return greatest(
            lit(1 / self.rows), least(length("payload") / self.payload_bytes, lit(1.0))
        )


def link_within_groups(
    members: DataFrame, compare: Comparison, block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Return edges (``id``, ``other``) with the same connected components as all similar pairs within each group.

    ``members`` has ``leader`` (the group's minimum ID), ``id`` and a binary ``payload``. The first pass hash-partitions
    each group into blocks, adds the leader to every block, and compares within blocks. This fully resolves small
    groups. In a large group of duplicates it links most members to the leader, so they need not be compared with each
    other. The second pass compares only the remaining members with the rest of their group, in tiles of two blocks.
    Each task emits at most one edge per row.
    """
    with scratch(members.sparkSession) as persist:
        members = persist(
            members.select("leader", "id", "payload", block_size.share().alias("share"))
        )
        block_counts = members.groupBy("leader").agg(
            ceil(F.sum("share")).alias("blocks")
        )
        large_groups = persist(block_counts.filter("blocks > 1"))
        block_ids = "if(id = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(id), blocks)))"
        joined = members.join(large_groups, "leader", "left").fillna({"blocks": 1})
        edges = materialise_as_parquet(
            _link_tiles(joined.withColumn("tile", explode(expr(block_ids))), compare)
        )
        if not large_groups.isEmpty():
            resolved = (
                edges.filter("other = leader")
                .selectExpr("leader", "id", "true AS settled")
                .distinct()
            )
            remaining = members.join(large_groups, "leader", "left_semi").join(
                resolved, ["leader", "id"], "left"
            )
            tiles = _assign_remaining_tiles(
                persist(remaining.fillna({"settled": False}))
            )
            edges = edges.union(materialise_as_parquet(_link_tiles(tiles, compare)))
        return edges.select("id", "other")


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition members into blocks and replicate them to each tile (block pair) that needs comparing.

    Blocks of ``settled`` members (already linked to the leader) are numbered last and never paired with each other.
    """
    block_counts = members.groupBy("leader").agg(
        expr("ceil(sum(if(settled, 0, share))) AS open"),
        expr("ceil(sum(if(settled, share, 0))) AS closed"),
    )
    assignments = lookup(
        members, block_counts.filter("open > 0"), ["leader"], "inner"
    ).selectExpr(
        "*",
        "if(settled, open + pmod(xxhash64(id), closed), pmod(xxhash64(id), open)) AS block",
        "explode(sequence(0L, if(settled, open, open + closed) - 1)) AS partner",
    )
    return assignments.withColumn(
        "tile", expr("greatest(block, partner) * open + least(block, partner)")
    )


def _link_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (leader, _), tile_rows in groupby(rows, itemgetter(0, 1)):
            _, _, ids, payloads = zip(*tile_rows)
            for row, root in _spanning_links(len(ids), compare(list(payloads))):
                yield leader, ids[row], ids[root]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 10_000):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*edges)],
                ["leader", "id", "other"],
            )

    df = tiles.select("leader", "tile", "id", "payload")
    df = df.repartition(shuffle_partitions(tiles.sparkSession), "leader", "tile")
    return df.sortWithinPartitions("leader", "tile", "id").mapInArrow(
        link_partition, "leader LONG, id LONG, other LONG"
    )


def _spanning_links(
    n_rows: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each non-root row to the root (first row) of its connected component.

    Visited rows are removed from the candidates. Similarity is symmetric, so the search iterates over the smaller of
    the frontier and the unvisited rows: among many duplicates, a few outliers cost one comparison call each.
    """
    unvisited = np.arange(n_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            if len(frontier) <= len(unvisited):
                is_match = is_similar(frontier.pop(), unvisited)
            else:
                frontier_rows, frontier = np.array(frontier), []
                is_match = np.array(
                    [is_similar(row, frontier_rows).any() for row in unvisited]
                )
            neighbours, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
            frontier += neighbours
            yield from ((row, root) for row in neighbours)
