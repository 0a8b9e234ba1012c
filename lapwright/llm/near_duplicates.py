"""Near-duplicate detection using b-bit MinHash signatures, a Hamming join and exact verification.

Each document is represented by its set of five-word shingles, with ASCII letters lowercased; a shorter document has a
single shingle of all its words. Two documents are linked if the Jaccard similarity of their shingle sets meets the
threshold, and each connected component is a duplicate group.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The Hamming join connects representatives with similar signatures into candidate groups.
3. Within each candidate group, links are verified on the full shingle sets. Only verified links form the final groups.

There are therefore no false positives. The join finds every pair within its radius, and a pair exactly at the threshold
falls outside it with a probability below 1 in 10,000. More similar pairs are missed far less often.

Null texts, texts without words and rows with a null ``doc_id`` are never linked. Rows that share a ``doc_id`` are
treated as one document with the links of all its texts.
"""

from dataclasses import dataclass
from functools import partial
from math import comb

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number

from lapwright.llm.columns import per_text, unused_column_prefix, with_struct_fields
from lapwright.llm.components import connected_components
from lapwright.llm.hamming_join import MultiIndex, find_hamming_links
from lapwright.llm.minhash import compare_sets, compute_sketches
from lapwright.llm.tiles import BlockSize, link_within_groups
from lapwright.runtime import scratch, materialise_as_parquet

MAX_MISS_RATE = 1e-4

# With 128, 180 and 896 keys per document, these support thresholds down to 85, 80 and 75 percent respectively.
INDEXES = (
    MultiIndex(32, 8, cell_symbols=2),
    MultiIndex(30, 6),
    MultiIndex(32, 8, errors=2),
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. ``percent`` is the Jaccard threshold; the first index within ``MAX_MISS_RATE`` is used."""

    percent: int = 80
    shingle_words: int = 5
    indexes: tuple[MultiIndex, ...] = INDEXES
    block: BlockSize = BlockSize()

    @property
    def index(self) -> MultiIndex:
        for index in self.indexes:
            if self.miss_rate(index) <= MAX_MISS_RATE:
                return index
        raise ValueError(
            f"these indexes would miss too many pairs at {self.percent} percent"
        )

    def miss_rate(self, index: MultiIndex) -> float:
        """Return the probability that a pair exactly at the threshold falls outside the index's Hamming radius."""
        p_mismatch = (1 - self.percent / 100) * (1 - 2**-index.bits)
        symbols = index.symbols
        missed_distances = range(index.radius + 1, symbols + 1)
        return sum(
            comb(symbols, n) * p_mismatch**n * (1 - p_mismatch) ** (symbols - n)
            for n in missed_distances
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    ``kept`` flags that smallest id. Rows with a null id have no component and are kept. Other columns are ignored.
    """
    sketches = materialise_as_parquet(_sketch_documents(docs, config))
    duplicates = _find_duplicates(docs, sketches, config)
    with_components = sketches.filter("id IS NOT NULL").join(duplicates, "id", "left")
    return with_components.unionByName(
        sketches.filter("id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per duplicate group, with all its columns: the smallest ``doc_id``, then the smallest text.

    All rows with a null id are kept. Only rows with a repeated id are ranked in a window; the rest are just filtered.
    """
    with scratch(docs.sparkSession) as materialise:
        sketches = materialise(_sketch_documents(docs, config))
        duplicates = _find_duplicates(docs, sketches, config).select("id")
        repeated_ids = (
            sketches.groupBy("id")
            .count()
            .filter("id IS NOT NULL AND count > 1")
            .select("id")
        )
        repeated_ids = materialise_as_parquet(
            repeated_ids.join(duplicates, "id", "anti")
        )
    temp_col = unused_column_prefix(docs)
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    same_id = col("doc_id") == col(temp_col)
    unique_docs = docs.join(
        duplicates.union(repeated_ids).toDF(temp_col), same_id, "anti"
    )
    ranked = docs.join(repeated_ids.toDF(temp_col), same_id, "semi").withColumn(
        temp_col, row_number().over(window)
    )
    return unique_docs.union(ranked.filter(col(temp_col) == 1).drop(temp_col))


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("CAST(doc_id AS LONG) AS id", "CAST(text AS STRING) AS text")


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    index = config.index
    shingle_words = config.shingle_words

    def sketch_batch(texts: pa.Array) -> dict[str, pa.Array]:
        shingle_counts, digests, minhashes = compute_sketches(
            texts, shingle_words, index.symbols
        )
        return {
            "n_shingles": pa.array(shingle_counts),
            "digest": pa.array(digests),
            "signature": index.pack(minhashes),
        }

    return with_struct_fields(
        _select_id_and_text(docs),
        per_text(sketch_batch, "n_shingles LONG, digest BINARY, signature BINARY"),
    ).drop("text")


def _find_duplicates(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``id`` and ``component_id`` for every document that doesn't have the smallest id in its group."""
    with scratch(docs.sparkSession) as materialise:
        eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        representatives = materialise(
            eligible.groupBy("digest", "signature").agg(F.min("id").alias("id"))
        )
        candidate_links = find_hamming_links(
            representatives.drop("digest"), config.index, config.block
        )

        candidate_groups = connected_components(candidate_links)
        members = candidate_groups.selectExpr(
            "component_id AS leader", "explode(array(id, component_id)) AS id"
        )
        texts = (
            _select_id_and_text(docs)
            .filter(col("text").rlike(r"\S"))
            .selectExpr("id", "CAST(text AS BINARY) AS payload")
        )
        compare = partial(
            compare_sets, width=config.shingle_words, percent=config.percent
        )
        verified_links = link_within_groups(
            texts.join(materialise(members.distinct()), "id"), compare, config.block
        )

        exact_links = eligible.join(
            representatives.selectExpr("digest", "id AS other"), "digest"
        ).select("id", "other")
        return connected_components(verified_links.union(exact_links))
