"""Tests for syncmer anchor selection and the similarity, alignment and fingerprints built on it."""

import pytest
from pyspark.sql.functions import col, xxhash64

from lapwright.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    find_aligned_matches,
    jaccard_similarity,
    with_fingerprints,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    with_conflicting_columns,
    make_words,
)


def compute_anchors(spark, tokens, config=SyncmerConfig()):
    return (
        with_fingerprints(make_documents_df(spark, [(1, " ".join(tokens))]), config)
        .first()
        .anchors
    )


@pytest.mark.parametrize(
    "syncmers",
    [SyncmerConfig(), SyncmerConfig(5, 1), SyncmerConfig(12, 4, CHARACTER_PATTERN)],
    ids=str,
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, syncmers):
    tokens = make_words(0, 80)
    k = syncmers.k
    s = syncmers.s
    padded = (
        [""] * (k - 1)
        + (list("".join(tokens)) if syncmers.token == CHARACTER_PATTERN else tokens)
        + [""] * (k - 1)
    )
    columns = [f"token{offset}" for offset in range(s)]
    smers_df = make_df(
        spark,
        list(zip(*(padded[offset:] for offset in range(s)))),
        " STRING, ".join(columns) + " STRING",
    )
    hashes = [value for (value,) in smers_df.select(xxhash64(*columns)).collect()]
    kmers = [hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
    expected = [
        i - (k - 1)
        for i, smer_hashes in enumerate(kmers)
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])
    ]
    assert [
        anchor.position for anchor in compute_anchors(spark, tokens, syncmers)
    ] == expected
    assert (
        max(current - previous for previous, current in zip(expected, expected[1:]))
        <= k - s
    )


def test_passage_anchors_are_context_independent(spark):
    def get_passage_anchors(prefix_len, suffix_len):
        anchors = compute_anchors(
            spark,
            make_words(1, prefix_len) + make_words(2, 40) + make_words(3, suffix_len),
        )
        return [
            (pos - prefix_len, value)
            for pos, value in anchors
            if prefix_len <= pos <= prefix_len + 40 - SyncmerConfig().k
        ]

    assert (
        get_passage_anchors(0, 0)
        == get_passage_anchors(17, 0)
        == get_passage_anchors(3, 50)
        != []
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    words = make_words(4, 600)
    other_words = make_words(5, 600)
    pairs = [
        (words, words),
        (words, words[:300] + other_words[:300]),
        (words, other_words),
        ([], []),
        ([], words),
    ]
    pairs_df = make_df(
        spark,
        [tuple(map(" ".join, pair)) for pair in pairs],
        "one STRING, other STRING",
    )
    results = pairs_df.select(
        jaccard_similarity(
            *(SyncmerConfig().anchors(col(name)) for name in pairs_df.columns)
        )
    ).collect()
    assert [value for (value,) in results] == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        1,
        0,
    ]


def test_repeated_passage_aligns_to_first_document_with_correct_shift(spark):
    passage = make_words(6, 60)
    rows = [
        (
            doc_id,
            " ".join(
                make_words(doc_id, doc_id) + passage + make_words(-doc_id - 99, 20)
            ),
        )
        for doc_id in (30, 10, 20)
    ]
    matches_df = find_aligned_matches(
        make_documents_df(
            spark,
            [*rows, rows[0], (40, " ".join(make_words(7, 99))), (None, rows[0][1])],
        )
    )
    assert collect_sorted(matches_df, "doc_id", "source_id", "shift") == [
        (20, 10, -10),
        (30, 10, -20),
    ]
    for row in matches_df.collect():
        assert 0 <= row.start - row.doc_id < 6 and 0 <= row.doc_id + 60 - row.end < 6


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    results = with_fingerprints(
        with_conflicting_columns(odd_docs, "fingerprint")
    ).collect()
    text_fingerprints = {
        (" ".join((row.text or "").lower().split()), row.fingerprint) for row in results
    }
    assert len(results) == odd_docs.count()
    assert (
        len(text_fingerprints)
        == len(dict(text_fingerprints))
        == len(set(dict(text_fingerprints).values()))
    )
    assert dict(text_fingerprints)[""] == ""
    assert (
        with_fingerprints(no_docs).collect()
        == find_aligned_matches(no_docs).collect()
        == []
    )
