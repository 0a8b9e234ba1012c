"""Rule-based quality filtering: classify lines as content or boilerplate, and keep documents that are mostly content.

Each row is evaluated on its own ``text`` in a single pass with no shuffle, so duplicate rows get the same result and
IDs may be null. Null text is treated as empty: all its counts are zero, and it fails the minimum length rule.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from lapwright.llm.columns import per_text, with_struct_fields
from lapwright.llm.learning import sample_labelled_documents
from lapwright.llm.line_counts import Lines
from lapwright.llm.line_crf import CONTENT, RULE_WEIGHTS, LineCrf, extract_line_features
from lapwright.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SEQUENCE_LINES = 16
_QUALITY_RESULT_SCHEMA = """n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG,
    base_failed BOOLEAN, kept BOOLEAN, n_lines LONG, n_content_lines LONG, content_share DOUBLE"""


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 6
) -> LineCrf:
    """Train the line CRF on documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    Samples up to ``max_lines`` consecutive lines from the middle of up to ``max_documents`` documents. Lines inherit
    their document's label, and the excerpts are concatenated so that training sequences include transitions between
    content and boilerplate. With fewer than 16 labelled lines, the model falls back to its default rule weights.
    """

    def extract_excerpt_features(texts: pa.Array) -> dict[str, pa.Array]:
        lines = Lines(texts)
        lengths = np.diff(lines.bounds)
        n_sampled = np.minimum(lengths, max_lines)
        features = extract_line_features(lines)[
            concat_ranges(lines.bounds[:-1] + (lengths - n_sampled) // 2, n_sampled)
        ]
        packed = to_binary_array(
            features, lengths_to_offsets(n_sampled) * len(RULE_WEIGHTS)
        )
        return {"n_lines": pa.array(n_sampled), "features": packed.cast(pa.binary())}

    sample = sample_labelled_documents(
        docs,
        labels,
        per_text(extract_excerpt_features, "n_lines LONG, features BINARY"),
        max_documents,
    )
    line_labels = np.repeat(sample["label"].to_numpy(), sample["n_lines"].to_numpy())
    n_train_lines = len(line_labels) - len(line_labels) % _SEQUENCE_LINES
    if not n_train_lines:
        return LineCrf()
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()),
        count=n_train_lines * len(RULE_WEIGHTS),
    )
    label_sequences = (
        line_labels[:n_train_lines].astype(int).reshape(-1, _SEQUENCE_LINES)
    )
    return LineCrf().fit(features.reshape(*label_sequences.shape, -1), label_sequences)


def evaluate_quality(
    docs: DataFrame, model: LineCrf = LineCrf(), min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics and pass/fail flags to ``docs``, replacing any existing columns with the same names.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words that belong to a repeated trigram.
    - ``base_failed``: whether there are fewer than 50 words, or more than half of them are repeated.
    - ``n_lines``: number of non-blank lines.
    - ``n_content_lines``: number of lines classified as content.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``kept``: whether the document passes the base rules and meets ``min_content_share``.
    """
    return with_struct_fields(docs, _quality_result_column(model, min_content_share))


def filter_by_quality(
    docs: DataFrame, model: LineCrf = LineCrf(), min_content_share: float = 0.5
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as ``kept``, with their columns unchanged."""
    return docs.filter(_quality_result_column(model, min_content_share)["kept"])


def strip_boilerplate(docs: DataFrame, model: LineCrf = LineCrf()) -> DataFrame:
    """Remove boilerplate lines from ``text``, leaving an empty string if there are no content lines."""

    def strip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        lines = Lines(texts)
        is_content = model.decode(extract_line_features(lines), lines.bounds) == CONTENT
        data, line_offsets = flatten_bytes(lines.texts.filter(is_content))
        joined = to_binary_array(
            data, line_offsets[lengths_to_offsets(lines.per_text(is_content))]
        ).cast(pa.binary())
        return {"text": pc.ascii_rtrim(joined.view(pa.string()), "\n")}

    return with_struct_fields(docs, per_text(strip_batch, "text STRING"))


def _quality_result_column(model: LineCrf, min_content_share: float) -> Column:
    def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        lines = Lines(texts)
        is_content = model.decode(extract_line_features(lines), lines.bounds) == CONTENT
        totals = {name: lines.per_text(counts) for name, counts in lines.counts.items()}
        content_share = lines.per_text(lines.counts["chars"] * is_content) / np.maximum(
            totals["chars"], 1
        )
        base_failed = (totals["words"] < MIN_WORDS) | (
            100 * totals["repeats"] > MAX_REPEATED_PERCENT * totals["words"]
        )
        return {
            "n_words": totals["words"],
            "word_chars": totals["chars"],
            "n_symbols": totals["symbols"],
            "n_dup_lines": totals["duplicate"],
            "n_repeat_words": totals["repeats"],
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "n_lines": np.diff(lines.bounds),
            "n_content_lines": lines.per_text(is_content),
            "content_share": content_share,
        }

    return per_text(evaluate_batch, _QUALITY_RESULT_SCHEMA)
