"""Language identification using a recurrent network that labels every byte of a text.

Texts are split into consecutive windows that are processed bidirectionally, so hundreds of windows can be batched
regardless of text length. Document probabilities are mean-pooled over all bytes, so for a multilingual text they give
the proportion of each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    desc,
    element_at,
    expr,
    lit,
    map_from_arrays,
    when,
)

from lapwright.llm.byte_gru import PADDING, ByteGru, TrainingConfig
from lapwright.llm.columns import per_text, unused_column_prefix, with_struct_fields
from lapwright.llm.texts import lengths_to_offsets, flatten_bytes, concat_ranges

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Sized so that the matrices for one time step fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its labels. ``network`` is None if there was no training data."""

    languages: list[str]
    network: ByteGru | None

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of probabilities averaged over all bytes, with zeros for empty texts."""
        windows, offsets, lengths = _split_into_windows(texts)
        window_sums = np.zeros((len(windows) + 1, len(self.languages)))
        for batch_slice, probabilities in self._read(windows):
            window_sums[batch_slice] = probabilities.sum(axis=0).T
        text_sums = np.add.reduceat(window_sums, offsets[:-1]) * (lengths > 0)[:, None]
        return np.minimum(text_sums / np.maximum(lengths, 1)[:, None], 1)

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of characters with the same predicted language, based on their first bytes."""
        windows, window_offsets, _ = _split_into_windows(texts)
        labels = np.full(windows.shape, len(self.languages), np.int32)
        for batch_slice, probabilities in self._read(windows):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        is_char_start = (windows != PADDING) & (windows >> 6 != 0b10)
        labels = labels[is_char_start]
        char_offsets = lengths_to_offsets(is_char_start.sum(axis=1))[window_offsets]

        boundaries = np.union1d(char_offsets, np.flatnonzero(np.diff(labels)) + 1)
        span_offsets = np.searchsorted(boundaries, char_offsets)
        text_starts = np.repeat(char_offsets[:-1], np.diff(span_offsets))
        languages = pa.array([*self.languages, UNDETERMINED]).take(
            labels[boundaries[:-1]]
        )
        spans = pa.record_batch(
            {
                "start": boundaries[:-1] - text_starts,
                "end": boundaries[1:] - text_starts,
                "lang": languages,
            }
        )
        return pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), spans.to_struct_array()
        )

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows) if self.network else 0, _WINDOWS_PER_BATCH):
            batch_slice = slice(start, min(start + _WINDOWS_PER_BATCH, len(windows)))
            yield batch_slice, self.network.probabilities(
                np.ascontiguousarray(windows[batch_slice].T)
            )


def fit_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    max_documents: int = 50_000,
    max_windows: int = 4,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Hash-based stratified sampling selects about ``per_language`` rows per language, regardless of its frequency. The
    sample is capped at ``max_documents`` rows, each contributing up to ``max_windows`` windows spread across its text.
    Windows are deduplicated within each language.
    """
    last_window_expr = f"(octet_length(text) - 1) DIV {WINDOW_BYTES}"
    indices_expr = f"transform(sequence(1, {max_windows}), i -> (i * ({last_window_expr} + 1)) DIV {max_windows + 1})"
    window_expr = (
        f"substring(CAST(text AS BINARY), int(n * {WINDOW_BYTES} + 1), {WINDOW_BYTES})"
    )
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "text", "CAST(lang AS STRING) AS lang"
    )
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_documents)
    )
    sample_rank = expr(f"pmod(xxhash64(doc_id, text), {2**52}) / {2**52} * count")
    sampled_docs = (
        labelled.join(broadcast(language_counts), "lang")
        .filter((sample_rank < per_language) & _has_letter())
        .select(
            sample_rank.alias("place"),
            "lang",
            expr(
                f"transform(array_distinct({indices_expr}), n -> {window_expr}) AS windows"
            ),
        )
        .orderBy("place", "lang")
        .limit(max_documents)
    )
    examples = sorted(
        {
            (row.lang, bytes(window))
            for row in sampled_docs.collect()
            for window in row.windows
        }
    )
    if not examples:
        return LanguageModel([], None)
    window_languages, windows = zip(*examples)
    languages, labels = np.unique(window_languages, return_inverse=True)
    return LanguageModel(
        languages.tolist(),
        ByteGru.fit(_split_into_windows(pa.array(windows))[0], labels, training),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the ``lang_probabilities`` map, based only on ``text``.

    Existing columns with these names are replaced. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the language that sorts first. No shuffle is required.
    """

    def predict_probabilities(texts: pa.Array) -> dict[str, pa.Array]:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(model.languages)
        return {
            "pooled": pa.ListArray.from_arrays(
                offsets, model.pooled(texts).ravel().round(6)
            )
        }

    temp_column = unused_column_prefix(docs)
    languages = lit(model.languages).cast("ARRAY<STRING>")
    probabilities = col(temp_column)
    max_probability = array_max(probabilities)
    has_prediction = _has_letter() & max_probability.isNotNull()
    predicted_language = element_at(
        languages, array_position(probabilities, max_probability).cast("int")
    )
    output_columns = {
        "lang_pred": when(has_prediction, predicted_language).otherwise(UNDETERMINED),
        "score": when(has_prediction, max_probability).otherwise(0.0),
        "lang_probabilities": when(
            has_prediction, map_from_arrays(languages, probabilities)
        ),
    }
    return (
        docs.withColumn(
            temp_column,
            per_text(predict_probabilities, "pooled ARRAY<DOUBLE>")["pooled"],
        )
        .withColumns(output_columns)
        .drop(temp_column)
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the unpooled predictions as character spans from ``start`` to ``end`` (exclusive).

    The spans cover the whole text. A null or empty text has no spans.
    """
    schema = "lang_spans ARRAY<STRUCT<start: LONG, end: LONG, lang: STRING>>"
    return with_struct_fields(
        docs, per_text(lambda texts: {"lang_spans": model.spans(texts)}, schema)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a matrix with one padded byte window per row, each text's row offsets, and each text's byte length."""
    data, byte_offsets = flatten_bytes(texts)
    lengths = np.diff(byte_offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW_BYTES))
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, PADDING, np.uint8)
    padded[concat_ranges(window_offsets[:-1] * WINDOW_BYTES, lengths)] = data
    return padded.reshape(-1, WINDOW_BYTES), window_offsets, lengths
