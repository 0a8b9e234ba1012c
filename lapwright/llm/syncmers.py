"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark SQL functions.

A k-mer is a sequence of ``k`` consecutive tokens. It is a closed syncmer, and is selected as an anchor, if its first
or last s-mer (``s`` consecutive tokens) has the minimum hash of all its s-mers. Selection depends only on the k-mer,
so a passage has the same anchors regardless of context, and every passage of ``2k - s - 1`` tokens has at least one.

Matching is case-insensitive. Text is padded at both ends, so even a single token produces an anchor. Null text is
treated as empty: it has no anchors and an empty fingerprint, and matches only other empty texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lapwright.llm.columns import let, with_struct_fields
from lapwright.operators.frames import lookup
from lapwright.runtime import materialise_as_parquet

WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"\S"


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths in tokens, where each token is a match of the ``token`` regex.

    About two in every ``k - s + 1`` k-mers are selected. Use ``CHARACTER_PATTERN`` for scripts without word separators.
    """

    k: int = 8
    s: int = 2
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k - 2:
            raise ValueError("the inner length s must lie between 1 and k - 3")

    def anchors(self, text: Column) -> Column:
        """Return an ordered array of anchors, each with the zero-based ``position`` of its first token and a ``hash``.

        Anchors that start in the padding have negative positions.
        """
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.token), 0)
        padding = array_repeat(lit(""), self.k - 1)
        smer_hashes = let(concat(padding, tokens, padding), self._inner_hashes)
        return let(smer_hashes, self._closed)

    def _inner_hashes(self, tokens: Column) -> Column:
        starts = sequence(lit(0), size(tokens) - self.s)
        return transform(
            starts, lambda pos: xxhash64(*(tokens[pos + i] for i in range(self.s)))
        )

    def _closed(self, hashes: Column) -> Column:
        last = self.k - self.s

        def is_closed_syncmer(pos: Column) -> Column:
            return least(hashes[pos], hashes[pos + last]) <= least(
                *(hashes[pos + i] for i in range(1, last))
            )

        def build_anchor(pos: Column) -> Column:
            covering_hashes = (hashes[pos + i] for i in (*range(0, last, self.s), last))
            return struct(
                (pos - (self.k - 1)).alias("position"),
                xxhash64(*covering_hashes).alias("hash"),
            )

        n_kmers = size(hashes) - last
        starts = when(n_kmers >= self.k, sequence(lit(0), n_kmers - 1)).otherwise(
            array().cast("ARRAY<INT>")
        )
        return transform(F.filter(starts, is_closed_syncmer), build_anchor)


def fingerprint(anchors: Column) -> Column:
    """Join the anchor hashes, in order, into a string of space-separated hexadecimal values."""
    return array_join(transform(anchors["hash"], lambda value: F.hex(value)), " ")


def jaccard_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Compute the Jaccard similarity (0 to 1) of two texts' anchor sets."""
    hashes = anchors["hash"], other_anchors["hash"]
    return coalesce(
        try_divide(size(array_intersect(*hashes)), size(array_union(*hashes))), lit(1.0)
    )


def with_fingerprints(
    docs: DataFrame,
    syncmers: SyncmerConfig = SyncmerConfig(),
    text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add or replace the ``{prefix}anchors`` and ``{prefix}fingerprint`` columns of ``docs``.

    Rows are processed independently with no shuffle, and identical texts get identical fingerprints.
    """

    def build_struct(anchors: Column) -> Column:
        return struct(
            anchors.alias(f"{prefix}anchors"),
            fingerprint(anchors).alias(f"{prefix}fingerprint"),
        )

    return with_struct_fields(docs, let(syncmers.anchors(col(text)), build_struct))


def find_aligned_matches(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig(), min_anchors: int = 3
) -> DataFrame:
    """Find passages duplicated from earlier documents, using shared anchors with the same relative offset.

    Each anchor is joined only to its first occurrence, in the lowest ``doc_id`` that contains it, so a passage shared
    by a million documents produces a million rows rather than all pairs. Returns one row per ``doc_id``, ``source_id``
    and ``shift`` (source position minus document position), with ``n_anchors`` and the token range they span in the
    document, from ``start`` (inclusive) to ``end`` (exclusive). ``end`` can exceed the text length if an anchor
    overlaps the padding. Rows with a null ID are dropped, and duplicate rows are counted once.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    anchors = materialise_as_parquet(
        valid_docs.select("doc_id", inline(syncmers.anchors(col("text"))))
    )
    sources = anchors.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    matched = lookup(
        anchors, sources.filter("first.doc_id < last_id"), ["hash"], "inner"
    ).filter("first.doc_id < doc_id")
    alignment_keys = col("first.doc_id").alias("source_id"), expr(
        "first.position - position AS shift"
    )
    return (
        matched.groupBy("doc_id", *alignment_keys)
        .agg(
            count_distinct("position").alias("n_anchors"),
            greatest(F.min("position"), lit(0)).alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
        )
        .filter(col("n_anchors") >= min_anchors)
    )
