"""Batch tokenisation of texts using a ``tokenizers`` definition."""

import os
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lapwright.llm.texts import WordBatch, lengths_to_offsets

_PAGE_BYTES = 1 << 20
_WORD_SEPARATOR = b" ~ "


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], object], vocabulary: bytes
) -> Callable:
    """Return a getter for use in tasks that lazily evaluates ``factory(vocabulary)`` once per Python worker.

    The vocabulary is broadcast, so executors don't need access to its file. Each worker reuses its copy across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["vocabulary"])
        return broadcast.value["built"]

    return get_or_create


class BatchTokenizer:
    """Batch encoder that produces the same token IDs as the underlying tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, a text's IDs are the concatenation of its words' IDs. Each distinct word is
    then tokenised once and cached, up to ``memory_bytes``, which is many times faster on natural language. The cache is
    a list of pages, so it can grow and shrink without being copied.
    """

    def __init__(self, definition: bytes, memory_bytes: int = 56 << 20):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_type = pa.list_(
            pa.uint16()
            if max(self._tokenizer.get_vocab().values()) < 2**16
            else pa.uint32()
        )
        self._memory_bytes = memory_bytes
        self._mark_ids = self._encode(pa.array([_WORD_SEPARATOR])).values.to_numpy()
        self._pages = [self._page_of(pa.array([], pa.binary()))]
        probe = b" It's  a\ttest,\n\nof\x0b12\x0cwords\r. "
        self._by_word = (
            self._encode(pa.array([probe])).flatten()
            == self._encode(pa.array(probe.split())).flatten()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the UTF-8 ``texts`` and the offsets that delimit each text."""
        if self._by_word:
            words = WordBatch(texts)
            ids = self._look_up(words.vocabulary.cast(pa.binary())).take(words.codes)
            offsets = ids.offsets.take(words.bounds)
        else:
            ids = self._encode(texts)
            offsets = ids.offsets
        return ids.values.to_numpy().astype(np.uint32), offsets.to_numpy().astype(
            np.int64
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token IDs of the given distinct words, tokenising and caching any cache misses."""
        cache = pa.concat_tables(self._pages)
        vocab_indices = pc.index_in(cache["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        page = self._page_of(vocabulary.take(miss_indices))
        self._remember(page)
        chunks = [
            *cache["ids"].filter(vocab_indices.is_valid()).chunks,
            page["ids"].combine_chunks(),
        ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, page: pa.Table) -> None:
        while (
            sum(cached_page.nbytes for cached_page in self._pages) > self._memory_bytes
        ):
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            del self._pages[len(self._pages) // 2 :]
        if self._pages and self._pages[-1].nbytes < _PAGE_BYTES:
            page = pa.concat_tables([self._pages.pop(), page]).combine_chunks()
        self._pages.append(page)

    def _page_of(self, words: pa.Array) -> pa.Table:
        chunks = [
            self._encode_together(words[start : start + 1024])
            for start in range(0, len(words), 1024)
        ]
        return pa.table(
            {
                "word": words,
                "ids": pa.chunked_array(chunks, self._ids_type).combine_chunks(),
            }
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words joined by a separator to amortise the per-text overhead, which costs as much as encoding a word.

        Falls back to encoding words individually if the separator and word counts differ, e.g. if a word contains one.
        """
        joined = [
            _WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR
            for batch in batched(words.to_numpy(False), 64)
        ]
        ids = self._encode(pa.array(joined)).values.to_numpy()
        separator_indices = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(separator_indices) != len(words):
            return self._encode(words)
        offsets = lengths_to_offsets(np.diff(separator_indices, prepend=-1) - 1).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], self._ids_type)]
        for start in range(0, len(texts), 256):
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + 256].to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], self._ids_type)
            )
        return pa.concat_arrays(encoded)
