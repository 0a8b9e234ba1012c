"""Per-line statistics for a batch of texts, used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapwright.llm.texts import (
    WordBatch,
    to_binary_array,
    lengths_to_offsets,
    distinct,
    factorise_rows,
)

# Character classes within words, identified by the first UTF-8 byte.
_CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "exclamations": b"!",
    "punctuation": b".,;:?",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_OTHER = len(_CHARACTER_CLASSES)
_NO_CHARACTER = len(_CHARACTER_CLASSES) + 1

# Words that are typical of a web page's menus, banners and footers.
BOILERPLATE_WORDS = """© advertisement cart click contact cookie cookies copyright faq home javascript login menu
    newsletter policy privacy register share sitemap skip subscribe terms""".split()


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES.values()):
        table[list(class_bytes)] = class_id
    table[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = _NO_CHARACTER
    return table


_BYTE_CLASS_TABLE = _build_byte_class_table()


class Lines:
    """The non-blank lines in a batch of texts, with per-line statistics.

    ``texts`` holds the lines, including their line feeds, and ``bounds`` holds each text's line offsets.
    ``counts`` contains the following for each line:

    - ``chars``: the number of code points in words. Each character class also has its own count.
    - ``words``: the number of words.
    - ``repeats``: words in a trigram that occurs more than once in the text.
    - ``stutters``: words equal to the previous word.
    - ``furniture``: boilerplate words.
    - ``duplicate``: whether the line duplicates an earlier line of the text (0 or 1).
    - ``opens``: whether the line starts with an uppercase or non-ASCII character (0 or 1).
    - ``closes``: whether the line ends a sentence (0 or 1).
    """

    def __init__(self, texts: pa.Array):
        words = WordBatch(texts)
        byte_offsets = np.concatenate([[0], np.flatnonzero(words.data == 0x0A) + 1])
        word_offsets = np.searchsorted(words.starts, byte_offsets)
        non_blank_lines = np.flatnonzero(np.diff(word_offsets))
        first_word = word_offsets[non_blank_lines]
        last_word = word_offsets[non_blank_lines + 1] - 1
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(words.bounds)
        )

        self.bounds = np.searchsorted(first_word, words.bounds)
        self.texts = to_binary_array(words.data, byte_offsets).take(non_blank_lines)
        text_word_keys = text_ids.astype(np.int64) << 32 | words.codes
        self.distinct_words = np.bincount(
            distinct(text_word_keys) >> 32, minlength=len(texts)
        )

        lowercase_vocab = pc.ascii_lower(words.vocabulary.view(pa.large_string()))
        word_flags = {
            "repeats": _in_repeated_window(words.codes, text_ids),
            "stutters": np.diff(text_word_keys, prepend=-1) == 0,
            "furniture": pc.is_in(
                lowercase_vocab, pa.array(BOILERPLATE_WORDS, pa.large_string())
            ).to_numpy(False)[words.codes],
        }
        class_counts = _count_character_classes(
            words.data, byte_offsets[non_blank_lines]
        )
        self.counts = {
            **dict(zip(_CHARACTER_CLASSES, class_counts.T)),
            "chars": class_counts[:, :_NO_CHARACTER].sum(axis=1),
            "words": last_word - first_word + 1,
            **{
                name: np.add.reduceat(flags, first_word, dtype=np.int64)
                for name, flags in word_flags.items()
            },
            "duplicate": _flag_duplicates(
                text_ids[first_word], self.texts.dictionary_encode().indices.to_numpy()
            ),
            "opens": np.isin(
                words.data[words.starts[first_word]],
                list(_CHARACTER_CLASSES["upper"] + _CHARACTER_CLASSES["non_ascii"]),
            ),
            "closes": np.isin(words.data[words.ends[last_word] - 1], list(b".!?\"'")),
        }

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])


def _count_character_classes(data: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """Return a (lines, classes) matrix of counts. Blank lines between two starts contribute only whitespace."""
    num_classes = _NO_CHARACTER + 1
    lengths = np.diff(line_starts, prepend=0, append=len(data))
    flat_indices = np.repeat(
        np.arange(len(lengths)) * num_classes, lengths
    ) + _BYTE_CLASS_TABLE.take(data)
    return np.bincount(flat_indices, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )[1:]


def _in_repeated_window(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    trigram_ids = factorise_rows(
        np.column_stack(
            [text_ids[:-2], text_ids[2:], codes[:-2], codes[1:-1], codes[2:]]
        )
    )
    starts = np.flatnonzero(
        (np.bincount(trigram_ids)[trigram_ids] > 1) & (text_ids[:-2] == text_ids[2:])
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated


def _flag_duplicates(text_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[
        np.unique(text_ids.astype(np.int64) << 32 | codes, return_index=True)[1]
    ] = False
    return is_duplicate
