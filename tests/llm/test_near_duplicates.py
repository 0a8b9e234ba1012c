"""Tests for near-duplicate detection and its building blocks against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapwright.llm import queries
from lapwright.llm.components import connected_components
from lapwright.llm.hamming_join import MultiIndex, find_hamming_links
from lapwright.llm.minhash import compare_sets, compute_sketches
from lapwright.llm.near_duplicates import (
    INDEXES,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lapwright.llm.tiles import BlockSize, _spanning_links
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_prose,
    with_conflicting_columns,
    make_words,
)


def shingle_set(text):
    tokens = re.findall(rb"\S+", text.encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def apply_edits(words, seed, num_edits):
    rng, edited = random.Random(seed), list(words)
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), make_words(seed, num_edits)
    ):
        edited[position] = word
    return edited


def test_sample_components_match_sql_definition(spark, sample_dir, defined):
    result_df = queries.near_duplicate_components(spark, sample_dir)
    assert_same_rows(result_df.toArrow(), defined("near_duplicate_components"))
    assert not result_df.filter("NOT kept").isEmpty()


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force_with_small_blocks(spark, percent):
    base_words = make_words(0, 150)
    long_words = make_words(1, 400)
    texts = [apply_edits(base_words, seed, seed % 6) for seed in range(10, 130)]
    texts += [long_words[start : start + 150] for start in range(0, 250, 10)]
    texts += [base_words[:70] + make_words(seed, 30) for seed in range(200, 230)]
    at_threshold = make_words(2, 104)
    below_threshold = make_words(3, 104)
    texts += [
        at_threshold,
        at_threshold[: percent + 4],
        below_threshold,
        below_threshold[: percent + 3],
    ]
    rows = list(
        zip(random.Random(0).sample(range(-999, 999), len(texts)), map(" ".join, texts))
    )

    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    expected = reference_components(shingles, edges)
    assert (
        expected[rows[-4][0]] == expected[rows[-3][0]]
        and expected[rows[-2][0]] != expected[rows[-1][0]]
    )

    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(percent, block=BlockSize(rows=8)),
    )
    assert collect_sorted(result_df) == sorted(
        (node, len(shingles[node]), root, node == root)
        for node, root in expected.items()
    )


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_jaccard_comparison_is_exact_for_templates_and_rare_passages(percent):
    template = make_words(0, 150)
    texts = [
        apply_edits(template, seed, seed % 4)[: 50 * (seed % 7)]
        + make_words(1 + seed // 3, 40)
        for seed in range(400)
    ]
    texts = [" ".join(text) for text in [*texts, texts[5], ["alone"]]]
    shingle_sets = list(map(shingle_set, texts))
    indices = np.arange(len(texts))
    is_similar = compare_sets([text.encode() for text in texts], 5, percent)
    for i, shingles in enumerate(shingle_sets):
        intersection_sizes = np.array([len(shingles & other) for other in shingle_sets])
        union_sizes = (
            len(shingles) + np.array(list(map(len, shingle_sets))) - intersection_sizes
        )
        assert np.array_equal(
            is_similar(i, indices), 100 * intersection_sizes >= percent * union_sizes
        )


def test_grouping_handles_edge_case_rows(odd_docs):
    assert collect_sorted(
        find_near_duplicate_groups(
            with_conflicting_columns(odd_docs, "kept", "signature")
        )
    ) == [
        (None, 0, None, True),
        (None, 116, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in range(3)),
        (3, 1, 3, True),
        (3, 116, 3, True),
        (4, 1, 3, False),
        (5, 4, 5, True),
        (6, 5, 6, True),
        (7, 1, 7, True),
        (8, 39_996, 8, True),
        (9, 116, 9, True),
        (9, 116, 9, True),
        (10, 116, 9, False),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    docs = with_conflicting_columns(odd_docs, "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        None,
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_selects_cheapest_sufficient_index_for_threshold():
    assert tuple(SimilarityConfig(percent).index for percent in (85, 80, 75)) == INDEXES
    with pytest.raises(ValueError, match="would miss"):
        assert SimilarityConfig(percent=60).index


def test_signature_distances_match_binomial_mean_and_std():
    word_lists = [make_words(seed, 104) for seed in range(600)]
    texts = [
        " ".join(variant) for words in word_lists for variant in (words, words[:89])
    ]
    symbols = (
        compute_sketches(pa.array(texts, pa.large_binary()), 5, 256).minima.reshape(
            -1, 2, 256
        )
        % 256
    )
    distances = (symbols[:, 0] != symbols[:, 1]).sum(axis=1)
    assert distances.mean() == pytest.approx(256 * 0.15, abs=1)
    assert distances.std() == pytest.approx((256 * 0.15 * 0.85) ** 0.5, rel=0.12)


def test_equal_sets_have_equal_sketches_in_any_batch():
    single = compute_sketches(pa.array([make_prose(5)], pa.large_binary()), 5, 256)
    batched = compute_sketches(
        pa.array(
            ["", "a b", make_prose(5).upper().replace(" ", "\t ")], pa.large_binary()
        ),
        5,
        256,
    )
    assert all(
        np.array_equal(left[0], right[2]) for left, right in zip(single, batched)
    )


@pytest.mark.parametrize("index", [*INDEXES, MultiIndex(8, 4, errors=0)], ids=str)
def test_hamming_join_finds_pairs_at_radius_with_evenly_spread_errors(spark, index):
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(40):
        signature = rng.integers(
            0, 2**63, (index.chunks, index.chunk_symbols), np.uint64
        )
        errors = np.full(index.chunks, index.errors + 1)
        errors[rng.integers(index.chunks)] -= pair_id % 2 == 0
        error_mask = rng.permuted(
            np.arange(index.chunk_symbols) < errors[:, None], axis=1
        )
        flipped = signature ^ error_mask << rng.integers(
            0, index.bits, error_mask.shape, np.uint64
        )
        rows += zip(
            (pair_id, 100 + pair_id),
            index.pack(np.stack([signature, flipped])).to_pylist(),
        )
    links_df = find_hamming_links(
        make_df(spark, sorted(rows[:40]) + rows[40:], "id LONG, signature BINARY"),
        index,
    )
    assert collect_sorted(links_df.distinct()) == [
        (100 + pair_id, pair_id) for pair_id in range(0, 40, 2)
    ]


def test_spanning_links_need_few_comparisons_when_most_rows_are_duplicates():
    positions = np.array([0] * 500 + [1, 2, 10, 11, 20])
    queried_rows = []

    def is_similar(row, candidates):
        queried_rows.append(row)
        return abs(positions[candidates] - positions[row]) <= 1

    assert dict(_spanning_links(len(positions), is_similar)) == dict.fromkeys(
        range(1, 502), 0
    ) | {503: 502}
    assert len(queried_rows) < 12


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(400, 700))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, [*edges, *edges[:5], (5, None), (7, 7)], "id LONG, other LONG")
    )
    assert collect_sorted(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
