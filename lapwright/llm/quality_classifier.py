"""Score document quality with an additive model over document-level text statistics.

Scores are interpretable because each comes from a sum of lookup table entries; ``log_odds_by_feature`` returns the
tables. The only input is ``text``, so identical texts get identical scores. A null text is scored as an empty one, for
which all features are zero.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapwright.llm.additive_model import AdditiveModel, BoostingConfig
from lapwright.llm.columns import per_text, with_struct_fields
from lapwright.llm.learning import sample_labelled_documents
from lapwright.llm.line_counts import Lines

# Each feature is a ratio of two per-text counts, given as (numerator, denominator).
FEATURES = {
    "log_words": ("log_words", "texts"),
    "word_length": ("chars", "words"),
    "line_length": ("words", "lines"),
    "distinct_words": ("distinct_words", "words"),
    "repeated_words": ("repeats", "words"),
    "stutters": ("stutters", "words"),
    "page_furniture": ("furniture", "words"),
    "punctuation": ("punctuation", "words"),
    "capitals": ("upper", "chars"),
    "digits": ("digits", "chars"),
    "symbols": ("symbols", "chars"),
    "exclamations": ("exclamations", "chars"),
    "duplicate_lines": ("duplicate", "lines"),
    "capitalised_lines": ("opens", "lines"),
    "finished_lines": ("closes", "lines"),
}


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for a batch of texts."""
    lines = Lines(texts)
    counts = {name: lines.per_text(values) for name, values in lines.counts.items()}
    counts |= {
        "texts": 1,
        "lines": np.diff(lines.bounds),
        "distinct_words": lines.distinct_words,
    }
    counts["log_words"] = np.log1p(counts["words"])
    return {
        name: counts[numer] / np.maximum(counts[denom], 1)
        for name, (numer, denom) in FEATURES.items()
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on at most ``max_documents`` documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``)."""
    features = per_text(text_features, ", ".join(f"{name} DOUBLE" for name in FEATURES))
    sample = sample_labelled_documents(docs, labels, features, max_documents)
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(
        feature_matrix, sample["label"].to_numpy().astype(float), config
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``, the predicted probability of label 1, without a shuffle."""

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": model.probabilities(
                np.column_stack(list(text_features(texts).values()))
            )
        }

    return with_struct_fields(docs, per_text(score_batch, "score DOUBLE"))


def log_odds_by_feature(model: AdditiveModel) -> dict[str, np.ndarray]:
    """Return the model's log-odds tables, keyed by feature name."""
    names = list(FEATURES)
    return {
        " x ".join(names[feature] for feature in term): table
        for term, table in model.tables.items()
    }
