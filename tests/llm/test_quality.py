"""Tests for the quality rules, the line-level CRF and the additive classifier."""

import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql.functions import avg, col, expr

from lapwright.llm import queries
from lapwright.llm.additive_model import AdditiveModel, BoostingConfig
from lapwright.llm.line_crf import RULE_WEIGHTS, LineCrf
from lapwright.llm.quality_classifier import (
    FEATURES,
    log_odds_by_feature,
    fit_quality_model,
    score_quality,
)
from lapwright.llm.quality_rules import (
    fit_line_model,
    evaluate_quality,
    filter_by_quality,
    strip_boilerplate,
)
from lapwright.llm.texts import lengths_to_offsets
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    make_prose,
    with_conflicting_columns,
    make_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id LONG, label INT"


def reference_counts(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeat_words, len(words) < 50 or 2 * n_repeat_words > len(words)


def labelling_scores(model, features):
    return {
        labels: (features @ model.weights) @ labels
        + model.transitions[labels[:-1], labels[1:]].sum()
        for labels in product((0, 1), repeat=len(features))
    }


def random_crf(rng):
    return LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))


def test_viterbi_finds_best_labelling_per_document():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 8, 2, 8, 0]
    for _ in range(20):
        model, line_features = random_crf(rng), [
            rng.normal(size=(length, 3)) for length in lengths
        ]
        scores = [
            labelling_scores(model, features)
            for features in line_features
            if len(features)
        ]
        best_labels = [
            label
            for doc_scores in scores
            for label in max(doc_scores, key=doc_scores.get)
        ]
        assert (
            model.decode(
                np.concatenate(line_features), lengths_to_offsets(lengths)
            ).tolist()
            == best_labels
        )


def test_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    model = random_crf(rng)
    features = rng.normal(size=(5, 3))
    expected = np.zeros((4, 2, 2))
    for labels, score in labelling_scores(model, features).items():
        expected[range(4), labels[:-1], labels[1:]] += np.exp(score)
    np.testing.assert_allclose(
        model.marginals(features[None])[0], expected / expected[0].sum()
    )


def test_crf_learns_informative_feature_and_label_transitions():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, (200, 4)).repeat(4, axis=1)
    features = np.stack(
        [2.0 * labels - 1, np.zeros(labels.shape)], axis=-1
    ) + rng.normal(size=(200, 16, 2))
    model = LineCrf(np.zeros(2), np.zeros((2, 2))).fit(features, labels)
    decoded = model.decode(features.reshape(-1, 2), np.arange(201) * 16)
    assert (decoded == labels.ravel()).mean() > (
        (features[..., 0] > 0) == labels
    ).mean() + 0.05


def test_sample_counts_match_sql_definition_and_verdicts_match_labels(
    spark, sample_dir, sample_labels, defined
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_COLUMNS).toArrow(),
        defined("text_repetition_counts"),
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.where("NOT base_failed").join(sample_labels, "doc_id")
    pass_rates = dict(
        collect_sorted(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


def test_edge_case_counts_match_reference(odd_docs):
    docs = with_conflicting_columns(odd_docs, "kept", "n_words")
    results = evaluate_quality(docs).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in results] == [
        reference_counts(text or "") for _, text in EDGE_CASE_ROWS
    ]
    assert [row.kept for row in results] == [not row.base_failed for row in results]
    assert collect_sorted(filter_by_quality(docs), "kept", "_w") == [
        ("theirs", "theirs")
    ] * sum(row.kept for row in results)


def test_filters_by_content_ratio_and_labels_ambiguous_lines_from_context(spark):
    menu = "\n".join(" | ".join(make_words(seed, 4)) for seed in range(10, 20))
    heading = "Another short heading here"
    article = f"{make_prose(0, 60)}\n{heading}\n{make_prose(1, 60)}"
    docs = make_documents_df(
        spark,
        [
            (1, f"Home\nLogin\n{article}\n{menu}"),
            (2, f"{menu}\n{heading}\n{menu.upper()}"),
        ],
    )
    assert collect_sorted(evaluate_quality(docs), "doc_id", "base_failed", "kept") == [
        (1, False, True),
        (2, False, False),
    ]
    assert collect_sorted(strip_boilerplate(docs), "doc_id", "text") == [
        (1, article),
        (2, ""),
    ]


def test_models_use_defaults_without_documents_or_valid_labels(
    spark, odd_docs, no_docs
):
    invalid_labels = make_df(
        spark, [(None, 1), (9, None), (9, 7), (777, 1)], LABELS_SCHEMA
    )
    assert fit_line_model(odd_docs, invalid_labels).weights.tolist() == list(
        RULE_WEIGHTS.values()
    )
    model = fit_quality_model(no_docs, invalid_labels)
    assert collect_sorted(
        score_quality(odd_docs, model).select("score").distinct()
    ) == [(0.5,)]
    assert (
        evaluate_quality(no_docs).collect()
        == score_quality(no_docs, model).collect()
        == []
    )
    assert (
        collect_sorted(strip_boilerplate(odd_docs.where("doc_id < 3")), "text")
        == [("",)] * 3
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(3).random((3000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(pairs):
        model = AdditiveModel.fit(
            features[:2000], labels[:2000], BoostingConfig(pairs=pairs)
        )
        return (
            model,
            ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert list(model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracy > 0.93 and fit_and_evaluate(pairs=0)[1] < 0.6


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_docs, sample_labels, tmp_path
):
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out = scores_df.where("held_out").join(sample_labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85

    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    sample_labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    sample_docs.repartition(3).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)).toArrow(), scores_df.toArrow()
    )


def test_edge_case_scores_depend_only_on_text(spark, odd_docs):
    labels = make_df(
        spark,
        [(doc_id, int(doc_id >= 8)) for doc_id in range(11)] + [(3, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    docs = with_conflicting_columns(odd_docs, "score", "label")
    model = fit_quality_model(docs, labels, max_documents=10)
    scored = collect_sorted(score_quality(docs, model), "coalesce(text, '')", "score")
    assert len(scored) == len(EDGE_CASE_ROWS) and len(set(scored)) == len(dict(scored))
    assert 0 < dict(scored)[""] < dict(scored)[make_prose(2)] < 1
    assert set(FEATURES) < set(log_odds_by_feature(model))
