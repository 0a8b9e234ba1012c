"""MinHash sketches (Broder, 1997) and exact Jaccard similarity for the shingle sets of texts."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapwright.llm.texts import (
    WordBatch,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    factorise_rows,
)


class Sketches(NamedTuple):
    """The size, 128-bit digest and MinHash values of each text's shingle set.

    The MinHash values are rehashed so that any subset of their bits can be used.
    """

    sizes: np.ndarray
    digests: list[bytes]
    minima: np.ndarray


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on uint64 values in which every output bit depends on every input bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def compute_sketches(texts: pa.Array, width: int, num_permutations: int) -> Sketches:
    """Compute a MinHash sketch for each text from its shingles of ``width`` words."""
    words = _split_lowercase_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    shingle_rows, offsets = words.shingles(word_hashes[words.codes], width)
    shingle_sets = _build_shingle_sets(
        splitmix64(
            shingle_rows
            @ (splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1))
        ),
        offsets,
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)

    hashes = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = splitmix64(np.arange(num_permutations, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = np.zeros((num_permutations, len(shingle_sets)), np.uint64)
    min_hashes[:, sizes > 0] = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers
    ]
    return Sketches(
        sizes, list(map(xxhash.xxh3_128_digest, shingle_sets)), splitmix64(min_hashes.T)
    )


def compare_sets(
    texts: list[bytes], width: int, percent: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that tests which candidates have at least ``percent``% Jaccard similarity to a given text.

    Shingles are compared exactly, word for word. Every text must contain at least one word.
    """
    words = _split_lowercase_words(pa.array(texts, pa.large_binary()))
    shingle_rows, offsets = words.shingles(words.codes + 1, width)
    shingle_sets = _build_shingle_sets(factorise_rows(shingle_rows), offsets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    count_overlaps = _make_overlap_counter(np.concatenate(shingle_sets), sizes)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        intersection_sizes = count_overlaps(row, candidates)
        return 100 * intersection_sizes >= percent * (
            sizes[row] + sizes[candidates] - intersection_sizes
        )

    return is_similar


def _make_overlap_counter(
    shingles: np.ndarray, sizes: np.ndarray
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that computes the intersection sizes between one set and a list of candidate sets.

    ``shingles`` holds the concatenated sets as small integer IDs. Shingles found in at least 1 in 64 sets, such as
    template text, are stored in a bitmap per set. Rarer ones are looked up in an inverted index. Neither structure
    uses more memory than the sets, and a query never has to scan all the sets.
    """
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    frequency = np.bincount(shingles)
    is_common = frequency * 64 >= len(sizes)
    common_mask = is_common[shingles]
    bit_positions = (np.cumsum(is_common, dtype=np.uint64) - is_common)[
        shingles[common_mask]
    ]
    bitmaps = np.zeros((len(sizes), np.count_nonzero(is_common) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids[common_mask], bit_positions // 64), 1 << bit_positions % 64
    )

    postings = set_ids[~common_mask][np.argsort(shingles[~common_mask])]
    posting_lengths = frequency * ~is_common
    posting_offsets = lengths_to_offsets(posting_lengths)
    set_offsets = lengths_to_offsets(sizes)

    def count_overlaps(row: int, candidates: np.ndarray) -> np.ndarray:
        query = shingles[set_offsets[row] : set_offsets[row + 1]]
        rare_counts = np.bincount(
            postings[concat_ranges(posting_offsets[query], posting_lengths[query])],
            minlength=len(sizes),
        )
        return rare_counts[candidates] + np.bitwise_count(
            bitmaps[candidates] & bitmaps[row]
        ).sum(axis=1, dtype=np.int64)

    return count_overlaps


def _split_lowercase_words(texts: pa.Array) -> WordBatch:
    return WordBatch(pc.ascii_lower(texts.view(pa.large_string())))


def _build_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [
        distinct(shingles[start:stop]) for start, stop in pairwise(offsets.tolist())
    ]
