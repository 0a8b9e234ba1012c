"""Tests for Pfair scheduling and weighted source mixing."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from lapwright.llm import queries
from lapwright.llm.mixing import (
    SamplingConfig,
    mix_sources,
    compute_pfair_cycle,
    schedule_sources,
    build_tempered_weight_table,
    compute_tempered_weights,
    size_shares_to_weights,
)
from tests.builders import collect_sorted
from tests.llm.corpus import with_conflicting_columns


def largest_deviation(order, weights):
    total_weight = sum(weights.values())
    counts = Counter()
    max_deviation = 0
    for num_slots, source in enumerate(order, 1):
        counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(counts[name] - Fraction(weight * num_slots, total_weight))
                for name, weight in weights.items()
            ),
        )
    return max_deviation


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 700 THEN 'web' WHEN id < 900 THEN 'books' WHEN id < 990 THEN 'code' END AS source"
    return spark.range(1000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(id) AS text", source_expr
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_deviation_is_below_one_block(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(compute_pfair_cycle(weights))
        for slot in slots
    }
    assert (
        largest_deviation(
            [source_by_slot[slot] for slot in range(sum(weights))],
            dict(enumerate(weights)),
        )
        < 1
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_size", [1, 4])
def test_mixture_follows_weights_until_a_source_is_exhausted(docs, block_size):
    rows = schedule_sources(
        docs,
        {"web": 0.5, "books": 0.3, "code": 0.2, "absent": 9},
        SamplingConfig(block_size),
    ).collect()
    assert {
        (row.slot, row.block, row.selected) for row in rows if row.source is None
    } == {(None, None, False)}
    assert all(row.release <= row.slot < row.deadline for row in rows if row.source)

    block_sizes = Counter((row.slot, row.source) for row in rows if row.selected)
    slots, order = zip(*sorted(block_sizes))
    assert slots == tuple(range(len(slots)))
    assert largest_deviation(order, {"web": 5, "books": 3, "code": 2}) < 1
    assert (
        sum(size for (_, source), size in block_sizes.items() if source == "code") == 90
    )
    assert sum(size != block_size for size in block_sizes.values()) <= 1


def test_order_depends_on_seed_not_partitioning(docs, configure):
    def collect_mixed_ids(df, seed):
        return [
            row.doc_id
            for row in mix_sources(
                df, {"web": 2, None: 1}, SamplingConfig(seed=seed)
            ).collect()
        ]

    selected_df = schedule_sources(docs, {"web": 2, None: 1}).filter("selected")
    expected_ids = [
        doc_id for _, doc_id in collect_sorted(selected_df, "slot", "doc_id")
    ]
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        collect_mixed_ids(docs.repartition(7), 0)
        == expected_ids
        != collect_mixed_ids(docs, 1)
    )


def test_multiple_epochs_upsample_small_source_evenly(docs):
    mixed_rows = mix_sources(
        docs, {"web": 2, "code": 1}, SamplingConfig(epochs=5)
    ).collect()
    assert (
        largest_deviation([row.source for row in mixed_rows], {"web": 2, "code": 1}) < 1
    )
    occurrences = Counter((row.source, row.doc_id) for row in mixed_rows)
    occurrence_histogram = Counter(
        (source, count) for (source, _), count in occurrences.items()
    )
    # The 450 code rows cover 450 cycles plus the first slot of the next, which yields 901 web rows.
    assert occurrence_histogram == {("code", 5): 90, ("web", 1): 499, ("web", 2): 201}


def test_weights_can_target_shares_of_total_size(docs):
    size = expr("if(source = 'books', 12, 3)")
    mixed_df = mix_sources(
        docs, size_shares_to_weights(docs, {"books": 0.5, None: 0.5, "absent": 1}, size)
    )
    assert collect_sorted(mixed_df.groupBy(size).agg(F.sum(size))) == [
        (3, pytest.approx(2400, abs=12)),
        (12, 2400),
    ]


def test_tempering_downweights_large_sources_and_groups_unnamed_sources(docs):
    assert compute_tempered_weights(docs) == {
        "web": 418,
        "books": 200,
        "code": 90,
        None: 10,
    }
    assert compute_tempered_weights(docs, exponent=1, max_named=1) == {
        "web": 700,
        None: 300,
    }


def test_large_mixture_retains_all_rows_of_tiny_sources(spark):
    source_expr = "CASE WHEN id < 2 THEN 'tiny' WHEN id < 7 THEN 'small' ELSE concat('large', id % 2) END AS source"
    docs = spark.range(300_007).selectExpr("id AS doc_id", "'' AS text", source_expr)
    weights = compute_tempered_weights(docs)
    order = mix_sources(docs, weights).select("source").toArrow()["source"].to_pylist()
    assert (order.count("tiny"), order.count("small")) == (2, 5)
    assert weights == {"large0": 106_067, "large1": 106_067, "small": 5, "tiny": 2}

    names = sorted(weights)
    cycle = {
        slot: name
        for name, slots in zip(
            names, compute_pfair_cycle([weights[name] for name in names])
        )
        for slot in slots
    }
    assert order == [cycle[slot % len(cycle)] for slot in range(len(order))]


@pytest.mark.parametrize(
    "weights", [{"web": 10**12, "code": 1}, {"web": 0.7, "code": 1e-7 / 3}]
)
def test_source_with_tiny_weight_is_assigned_slots(docs, weights):
    rows = schedule_sources(docs, weights).filter("slot IS NOT NULL").collect()
    assert len({row.slot for row in rows}) == 790
    assert all(row.release <= row.slot < row.deadline for row in rows)
    expected_shares = {
        name: weight / sum(weights.values()) for name, weight in weights.items()
    }
    assert {row.source: row.target_share for row in rows} == pytest.approx(
        expected_shares, rel=1e-12, abs=0
    )


def test_thousands_of_sources_are_weighted_individually(spark, tmp_path):
    source_expr = "if(id < 50000, concat('large', id % 1000), concat('small', id % 5000)) AS source"
    docs = spark.range(100_000).selectExpr("id AS doc_id", "'' AS text", source_expr)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    selected_df = queries.source_schedule(spark, str(tmp_path)).filter("selected")
    for mixed_df in selected_df, corpus_pipeline.mix(spark, docs, str(tmp_path)):
        size_histogram = Counter(
            collect_sorted(
                mixed_df.groupBy("source").count(), "left(source, 5)", "count"
            )
        )
        # Each large source has weight 28 and gets one more slot in the next cycle before an exhausted small source is due.
        assert size_histogram == {("large", 29): 1000, ("small", 10): 5000}


@pytest.mark.usefixtures("many_partitions")
def test_weight_table_and_dict_produce_same_schedule(docs, no_docs):
    docs = with_conflicting_columns(docs, "weight", "lane", "place")
    weights_df = build_tempered_weight_table(docs)
    assert collect_sorted(schedule_sources(docs, weights_df)) == collect_sorted(
        schedule_sources(docs, compute_tempered_weights(docs))
    )
    assert mix_sources(no_docs, build_tempered_weight_table(no_docs)).collect() == []
    with pytest.raises(ValueError, match="whole"):
        mix_sources(docs, weights_df.withColumn("weight", lit(0.5)))


@pytest.mark.usefixtures("many_partitions")
def test_text_column_is_shuffled_only_twice_without_broadcast_joins(
    sample_docs, capsys
):
    mix_sources(sample_docs, build_tempered_weight_table(sample_docs)).explain(
        "formatted"
    )
    nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in node and "text#" in node for node in nodes) == 2


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs = with_conflicting_columns(odd_docs, "slot")
    proportional_weights = compute_tempered_weights(docs, exponent=1)
    assert collect_sorted(
        schedule_sources(docs, proportional_weights), "slot", "selected"
    ) == [(slot, True) for slot in range(docs.count())]
    assert collect_sorted(mix_sources(docs, proportional_weights)) == collect_sorted(
        docs
    )
    assert schedule_sources(no_docs, compute_tempered_weights(no_docs)).collect() == []
    assert mix_sources(docs, {"web": 0}).collect() == []


def test_every_sample_document_gets_unique_slot(spark, sample_dir, sample_docs):
    schedule_df = queries.source_schedule(spark, sample_dir)
    assert collect_sorted(
        schedule_df, "count(DISTINCT doc_id)", "count(DISTINCT slot)"
    ) == [(sample_docs.count(),) * 2]
