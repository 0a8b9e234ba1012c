"""Pack documents into training sequences by concatenating all tokens and splitting them at a fixed length.

The first pass tokenises each partition and records each document's offset within it. A prefix sum over the partition
totals gives each partition's global offset. The second pass adds the two and splits documents at sequence boundaries.
Offsets are computed without shuffling any tokens, and only the last sequence needs padding.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    rpad,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from lapwright.llm.columns import let
from lapwright.llm.texts import to_binary_array, iter_text_batches
from lapwright.llm.tokenizing import BatchTokenizer, cache_per_worker
from lapwright.runtime import materialise_as_parquet

SEQUENCE_LENGTH = 2048

_ID_BYTES = 4
_MAX_BROADCAST_RUNS = 2_000_000


def stored_order() -> Column:
    """Return an ``order`` key for a direct file scan that sorts by file and split, regardless of task assignment."""
    path = input_file_name()
    return struct(
        F.length(path).alias("digits"),
        path.alias("file"),
        input_file_block_start().alias("split"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
    order: Column | None = None,
) -> DataFrame:
    """Split documents at sequence boundaries and return one record per segment.

    The columns are ``doc_id``; ``start``, the segment's token offset in the document; ``length``; ``doc_tokens``;
    ``sequence_id``; ``offset`` in the sequence; and ``ids``. ``eos_id`` is appended to every document, so a null or
    empty text yields only that id. Every row is packed, even if its ``doc_id`` is null or duplicated, and other columns
    are ignored.

    Documents are concatenated in partition order by default. ``order`` is a sort key that reorders runs of rows; rows
    with the same key must be contiguous within a partition.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenised = materialise_as_parquet(
        _tokenise_documents(
            docs, tokenizer_path, eos_id, lit(0) if order is None else order
        )
    )
    runs = tokenised.groupBy("order", "partition").agg(
        F.min("before").alias("head"), F.sum("doc_tokens").alias("size")
    )
    run_end = F.sum("size").over(Window.orderBy("order", "partition"))
    run_key = xxhash64("order").alias("run")
    offsets = materialise_as_parquet(
        runs.select(
            "partition", run_key, (run_end - col("size") - col("head")).alias("shift")
        )
    )
    if offsets.count() <= _MAX_BROADCAST_RUNS:
        offsets = broadcast(offsets)

    doc_start = col("shift") + col("before")
    doc_end = doc_start + col("doc_tokens")

    def build_segment(ids: Column, sequence_id: Column) -> Column:
        start = greatest(doc_start, sequence_id * length)
        size = least(doc_end, (sequence_id + 1) * length) - start
        segment_ids = ids.substr(
            ((start - doc_start) * _ID_BYTES + 1).cast("int"),
            (size * _ID_BYTES).cast("int"),
        )
        return struct(
            (start - doc_start).alias("start"),
            size.alias("length"),
            "doc_tokens",
            sequence_id.alias("sequence_id"),
            (start % length).alias("offset"),
            segment_ids.alias("ids"),
        )

    sequence_ids = sequence(
        call_function("div", doc_start, lit(length)),
        call_function("div", doc_end - 1, lit(length)),
    )
    segments = let(
        col("ids"),
        lambda ids: transform(
            sequence_ids, lambda sequence_id: build_segment(ids, sequence_id)
        ),
    )
    return (
        tokenised.select("*", run_key)
        .join(offsets, ["partition", "run"])
        .select("doc_id", inline(segments))
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, ``input_ids`` and document ``boundaries`` for each ``sequence_id``.

    A short sequence is padded to ``length``, unless its size is a power of two.
    """
    sorted_segments = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("pieces")
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments, F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length).cast("int")
    )
    padding = lit(padding_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, padded_length * _ID_BYTES, padding).alias("input_ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenise_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, order: Column
) -> DataFrame:
    """Return each document's token ids, token count and token offset within its partition (``before``)."""
    get_tokenizer = cache_per_worker(
        docs.sparkSession, BatchTokenizer, Path(tokenizer_path).read_bytes()
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, token_offset = get_tokenizer(), 0
        for batch in batches:
            keys = batch.drop_columns("text")
            for texts in iter_text_batches(batch["text"], 4 << 20):
                ids, bounds = encode(texts)
                ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                yield (
                    keys[: len(texts)]
                    .append_column("before", pa.array(token_offset + bounds[:-1]))
                    .append_column("doc_tokens", pa.array(np.diff(bounds)))
                    .append_column(
                        "ids", to_binary_array(ids, bounds).cast(pa.binary())
                    )
                )
                keys = keys[len(texts) :]
                token_offset = token_offset + len(ids)

    keyed_docs = docs.select(
        order.alias("order"),
        spark_partition_id().alias("partition"),
        "doc_id",
        col("text").cast("string"),
    )
    schema = (
        keyed_docs.drop("text")
        .schema.add("before", "long")
        .add("doc_tokens", "long")
        .add("ids", "binary")
    )
    return keyed_docs.mapInArrow(tokenise_partition, schema)
