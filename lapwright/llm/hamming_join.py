"""Hamming-distance self-join of signatures using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is a string of b-bit symbols, and the distance is the number of mismatched symbols. If two signatures have
fewer than ``chunks * (errors + 1)`` mismatches, then by the pigeonhole principle some chunk contains at most
``errors`` of them. Each chunk is therefore indexed once per combination of that many positions, with those positions
masked, so any two signatures within the radius are guaranteed to share a key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapwright.llm.minhash import splitmix64
from lapwright.llm.texts import to_binary_array, flatten_bytes
from lapwright.llm.tiles import BlockSize, link_within_groups


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks`` 64-bit words, with ``chunk_symbols`` symbols per word.

    Each chunk tolerates ``errors`` mismatches. Masks cover whole cells of ``cell_symbols`` symbols, so wider cells
    produce fewer but less selective keys.
    """

    chunks: int
    chunk_symbols: int
    errors: int = 1
    cell_symbols: int = 1

    def __post_init__(self):
        if (
            self.chunk_symbols % self.cell_symbols
            or not 0 <= self.errors * self.cell_symbols < self.chunk_symbols
        ):
            raise ValueError(
                "cells must divide a chunk, and errors must leave one cell standing"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols per signature."""
        return self.chunks * self.chunk_symbols

    @property
    def bits(self) -> int:
        """The number of bits per symbol."""
        return 64 // self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def pack(self, values: np.ndarray) -> pa.Array:
        """Pack each row of ``symbols`` uint64 values into a binary signature, using the low bits of each value."""
        symbols = values.reshape(-1, self.chunks, self.chunk_symbols) % np.uint64(
            1 << self.bits
        )
        chunks = (
            symbols << np.arange(self.chunk_symbols, dtype=np.uint64) * self.bits
        ).sum(axis=2)
        return to_binary_array(chunks, np.arange(len(chunks) + 1) * self.chunks).cast(
            pa.binary()
        )

    def keys(self, signatures: pa.Array) -> Iterator[np.ndarray]:
        """Yield the bucket keys of all signatures, one array per chunk and combination of masked cells."""
        cell_bits = self.bits * self.cell_symbols
        cell_masks = [
            ((1 << cell_bits) - 1) << i * cell_bits
            for i in range(self.chunk_symbols // self.cell_symbols)
        ]
        masks = np.array(
            [sum(combination) for combination in combinations(cell_masks, self.errors)],
            np.uint64,
        )
        salts = splitmix64(
            np.arange(self.chunks * len(masks), dtype=np.uint64)
        ).reshape(self.chunks, -1)
        for chunk, chunk_salts in zip(
            self._chunks(flatten_bytes(signatures)[0]).T, salts
        ):
            for mask, salt in zip(masks, chunk_salts):
                yield ((chunk | mask) ^ salt).view(np.int64)

    def compare(
        self, signatures: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that tests which candidate signatures are within the radius of a given signature."""
        chunks = self._chunks(b"".join(signatures))
        lsb_mask = sum(1 << i * self.bits for i in range(self.chunk_symbols))
        top_bits = np.uint64(lsb_mask << self.bits - 1)
        lower_bits = top_bits - np.uint64(lsb_mask)

        def is_within_radius(row: int, candidates: np.ndarray) -> np.ndarray:
            diff_bits = chunks[candidates] ^ chunks[row]
            # The addition carries into a symbol's top bit if any of its lower bits is set.
            mismatches = (
                ((diff_bits & lower_bits) + lower_bits) | diff_bits
            ) & top_bits
            return (
                np.bitwise_count(mismatches).sum(axis=1, dtype=np.int32) <= self.radius
            )

        return is_within_radius

    def _chunks(self, packed: bytes | np.ndarray) -> np.ndarray:
        return np.frombuffer(packed, np.uint64).reshape(-1, self.chunks)


def find_hamming_links(
    signatures: DataFrame, index: MultiIndex, block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Return edges (``id``, ``other``) with the same connected components as all pairs within ``index.radius``.

    ``signatures`` has columns ``id`` and ``signature``, and is read twice. A bucket's leader is its smallest id.
    Buckets with the same leader form one group, which avoids comparing similar signatures once per shared key.
    """
    members = _find_bucket_members(signatures, index).join(signatures, "id")
    return link_within_groups(
        members.withColumnRenamed("signature", "payload"), index.compare, block_size
    )


def _find_bucket_members(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``leader`` and ``id`` for every signature that shares a key, including the leaders.

    The leader is computed in two stages to limit skew. It is first chosen among the per-batch minimum ids
    (``delegate``), so a hot key groups only one row per batch, and then propagated to each delegate's other rows.
    """
    leader_expr = (
        "min(delegate) OVER (PARTITION BY key, nullif(delegate, id)) AS leader"
    )
    non_leaders = (
        _compute_batch_keys(signatures, index)
        .selectExpr("*", leader_expr)
        .filter("leader != id")
    )
    members = non_leaders.selectExpr(
        "id", "min(leader) OVER (PARTITION BY key, delegate) AS leader"
    )
    return members.selectExpr("leader", "explode(array(leader, id)) AS id").distinct()


def _compute_batch_keys(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return every ``key`` of each ``id``, along with ``delegate``, the smallest id in the batch with that key."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            ids = batch["id"].to_numpy()
            for keys in index.keys(batch["signature"]):
                _, first_indices, bucket_indices = np.unique(
                    keys, return_index=True, return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "key": keys,
                        "delegate": ids[first_indices][bucket_indices],
                        "id": ids,
                    }
                )

    return signatures.select("id", "signature").mapInArrow(
        generate_keys, "key LONG, delegate LONG, id LONG"
    )
