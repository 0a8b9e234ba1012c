"""Split batches of texts into words and shingles, stored as flat arrays. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_BYTES = pa.large_binary()


def iter_text_batches(
    texts: pa.Array, target_bytes: int = 1 << 20
) -> Iterator[pa.Array]:
    """Yield consecutive UTF-8 batches of about ``target_bytes``, treating nulls as empty. Texts are never split."""
    texts = texts.cast(_BYTES).fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts.slice(start, stop - start)
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(_BYTES)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array (the inverse of ``flatten_bytes``). ``offsets`` are in elements of ``data``, not bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        _BYTES, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(np.ravel(data))]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, using sort-based deduplication."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix, so that two rows share an integer code if and only if they are equal."""
    return (
        to_binary_array(rows, np.arange(len(rows) + 1) * rows.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )


class WordBatch:
    """A batch of texts split into dictionary-encoded words.

    ``data`` holds the bytes of each text followed by a newline, delimited by the offsets in ``text_bounds``. Word ``i``
    is ``data[starts[i]:ends[i]]`` and equals ``vocabulary[codes[i]]``. ``bounds`` holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar(b"", _BYTES)
        newline = pa.scalar(b"\n", _BYTES)
        self.data, self.text_bounds = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(_BYTES), empty, newline)
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        encoded = to_binary_array(
            self.data[in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def shingles(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of per-word ``values`` for each shingle of ``width`` words, and the row offsets of each text.

        A text with at least one but fewer than ``width`` words produces a single zero-padded row.
        """
        n_words = np.diff(self.bounds)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        shingles = sliding_window_view(np.pad(values, (0, width)), width)[
            concat_ranges(self.bounds[:-1], n_shingles)
        ]
        offsets = lengths_to_offsets(n_shingles)
        short_text_indices = np.flatnonzero((n_words > 0) & (n_words < width))
        shingles[offsets[short_text_indices]] *= (
            np.arange(width) < n_words[short_text_indices, None]
        )
        return shingles, offsets
