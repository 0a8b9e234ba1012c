"""Tests for sequence packing against concatenated and chunked token IDs from the reference tokenizer."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapwright.llm import queries
from lapwright.llm.packing import assemble_sequences, pack_documents, stored_order
from lapwright.llm.settings import PACKING_VOCABULARY
from lapwright.llm.tokenizing import BatchTokenizer, vocabulary_path
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [" ", "\n", " ", "́", "'s", "Σ", "<|endoftext|>", "word", "~"]
) | st.text(max_size=4)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_when_cache_overflows(name):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    batch_tokenizer = BatchTokenizer(
        Path(vocabulary_path(name)).read_bytes(), memory_bytes=500
    )

    @settings(deadline=None)
    @given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
    def assert_matches_reference(texts):
        ids, offsets = batch_tokenizer(pa.array(texts).cast(pa.large_binary()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_word_lookup_works_across_cache_pages(vocabulary, ids_of):
    batch_tokenizer = BatchTokenizer(Path(vocabulary).read_bytes())
    texts = [make_prose(seed, 60_000) for seed in range(2)]
    for text in [*texts, f"{texts[1][:999]} new {texts[0][-999:]}", texts[0][:999]]:
        assert [*batch_tokenizer(pa.array([text], pa.large_binary()))[0], 1] == ids_of(
            text
        )


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_round_trip_through_packing(odd_docs, vocabulary, ids_of):
    pieces = pack_documents(
        with_conflicting_columns(odd_docs, "order", "ids", "start"),
        vocabulary,
        length=1000,
    )
    sequences = (
        assemble_sequences(pieces, length=1000, padding_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    stream = [
        (doc_id, position, token)
        for doc_id, text in EDGE_CASE_ROWS
        for position, token in enumerate(ids_of(text))
    ]

    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(stream) // 1000))
    )
    tokens = np.frombuffer(b"".join(row.input_ids for row in sequences), "<u4").reshape(
        -1, 1000
    )
    assert tokens.ravel().tolist() == [token for *_, token in stream] + [7] * (
        -len(stream) % 1000
    )
    assert stream == [
        (piece.doc_id, piece.start + i, tokens[row.sequence_id, piece.offset + i])
        for row in sequences
        for piece in row.boundaries
        for i in range(piece.length)
    ]


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, vocabulary):
    pieces = pack_documents(
        make_documents_df(spark, [(doc_id, None) for doc_id in range(12)]),
        vocabulary,
        length=8,
    )
    assert collect_sorted(
        assemble_sequences(pieces, length=8), "n_tokens", "length(input_ids) / 4"
    ) == [(4, 4), (8, 8)]


def test_file_splits_are_packed_in_stored_order(spark, configure, vocabulary, tmp_path):
    for part, ids in enumerate([range(3), range(3, 90), range(90, 100)]):
        table = pa.table(
            {"doc_id": ids, "text": [make_prose(doc_id) for doc_id in ids]}
        )
        pq.write_table(table, tmp_path / f"part-{part}.parquet", row_group_size=10)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    pieces = pack_documents(
        spark.read.parquet(str(tmp_path)), vocabulary, order=stored_order()
    )
    assert [
        row[-1]
        for row in collect_sorted(
            pieces.where("start = 0"), "sequence_id", "offset", "doc_id"
        )
    ] == list(range(100))


def test_empty_input_returns_no_sequences(no_docs, vocabulary):
    assert assemble_sequences(pack_documents(no_docs, vocabulary)).collect() == []


def test_sample_has_full_sequences_and_valid_piece_checksums(
    spark, sample_dir, sample_docs, ids_of
):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    assert (pieces.groupby("sequence_id").length.sum().iloc[:-1] == 2048).all()
    ids_by_doc = {
        row.doc_id: np.array(ids_of(row.text), "<u4") for row in sample_docs.collect()
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
