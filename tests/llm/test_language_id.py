"""Numerical checks of the byte-level GRU and tests of language identification on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, expr

from lapwright.llm import queries
from lapwright.llm.byte_gru import PADDING, ByteGru, TrainingConfig
from lapwright.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    detect_language_spans,
)
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns

BATCH = np.array(
    [[97, 98, 99, 97], [98, 98, PADDING, PADDING], [99, 97, 98, 98]], np.uint8
).T
LABELS = np.array([0, 2, 1])


@pytest.fixture
def network():
    untrained = ByteGru.untrained(3, 3, np.random.default_rng(0))
    return ByteGru(
        *(
            weights.astype(float) * scale
            for weights, scale in zip(vars(untrained).values(), (1, 8, 8))
        )
    )


@pytest.fixture(scope="module")
def model(sample_docs):
    return fit_language_model(
        sample_docs, per_language=60, training=TrainingConfig(steps=120)
    )


def test_backpropagation_matches_finite_differences(network):
    def compute_loss():
        return -np.log(
            network.probabilities(BATCH)[:, LABELS, range(3)][BATCH != PADDING]
        ).mean()

    for name, gradients in network.gradient(BATCH, LABELS).items():
        weights = getattr(network, name)
        indices = [
            index
            for index in np.ndindex(weights.shape)
            if name != "from_byte" or index[2] in (97, 98, PADDING)
        ]
        for index in indices:
            baseline_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-6


def test_network_is_bidirectional_and_ignores_padding(network):
    probabilities = network.probabilities(BATCH)
    np.testing.assert_allclose(
        probabilities[:2, :, 1], network.probabilities(BATCH[:2, 1:2])[..., 0]
    )
    for position in (0, -1):
        perturbed_batch = BATCH.copy()
        perturbed_batch[position, 0] = 120
        assert (
            network.probabilities(perturbed_batch)[:, :, 0] != probabilities[:, :, 0]
        ).all()


def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_docs, tmp_path
):
    masked_lang = expr("if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang)")
    sample_docs.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = (
        queries.language_predictions(spark, str(tmp_path))
        .where("held_out")
        .join(sample_docs, "doc_id")
        .toPandas()
    )
    assert (predictions.lang_pred == predictions.lang).groupby(
        predictions.lang
    ).mean().min() > 0.95
    assert predictions.score.between(0.25, 1).all()


def test_detects_language_shares_and_spans_across_mixed_text(spark, model, sample_docs):
    def get_sample_text(lang, num_bytes):
        longest_docs = (
            sample_docs.where(col("lang") == lang)
            .where("text NOT RLIKE '[!|#]'")
            .orderBy(desc("n_chars"))
        )
        return (
            " ".join(row.text for row in longest_docs.take(5))
            .encode()[:num_bytes]
            .decode(errors="ignore")
        )

    german = get_sample_text("de", 3000)
    french = get_sample_text("fr", 9000)
    (shares,) = model.pooled(pa.array([german + french]))
    assert dict(zip(model.languages, shares)) == pytest.approx(
        {"de": 0.25, "en": 0, "es": 0, "fr": 0.75}, abs=0.06
    )

    spans = (
        detect_language_spans(make_documents_df(spark, [(1, german + french)]), model)
        .first()
        .lang_spans
    )
    labels = np.array([lang for start, end, lang in spans for _ in range(start, end)])
    assert (labels == ["de"] * len(german) + ["fr"] * len(french)).mean() > 0.95


def test_spans_cover_every_character_of_edge_case_texts(odd_docs, model):
    for row in detect_language_spans(odd_docs, model).collect():
        assert [
            i for start, end, _ in row.lang_spans for i in range(start, end)
        ] == list(range(len(row.text or "")))


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (20, "12 345 !?"), (21, "語")]),
        "score",
        "lang_pred",
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else [UNDETERMINED])
        assert row.score == (max(row.lang_probabilities.values()) if has_letter else 0)
    assert len(
        {(row.text, row.lang_pred, round(row.score, 4)) for row in predictions}
    ) == len({row.text for row in predictions})


def test_training_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert fit_language_model(
        with_conflicting_columns(odd_docs, "place"), training=TrainingConfig(steps=2)
    ).languages == ["de", "en"]
    empty_model = fit_language_model(no_docs)
    assert set(
        collect_sorted(identify_languages(odd_docs, empty_model), "lang_pred", "score")
    ) == {(UNDETERMINED, 0)}
    assert identify_languages(no_docs, empty_model).collect() == []
