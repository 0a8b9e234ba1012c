"""From raw documents to packed training tokens: filter, deduplicate, pseudonymise, mix and pack.

Each stage reads the previous stage's output and is checkpointed to Parquet before the next begins, so losing an
executor recomputes at most part of one stage. Run ``python corpus_pipeline.py TABLES OUTPUT`` to write the sequences.

Every stage returns an empty DataFrame for empty input. All but the last pass extra columns through unchanged,
regardless of their names, and process texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lapwright.llm.mixing import mix_sources, build_tempered_weight_table
from lapwright.llm.near_duplicates import drop_near_duplicates
from lapwright.llm.packing import assemble_sequences, pack_documents, stored_order
from lapwright.llm.pseudonyms import pseudonymise_text
from lapwright.llm.quality_rules import fit_line_model, filter_by_quality
from lapwright.llm.settings import (
    PACKING_VOCABULARY,
    get_pseudonym_key,
    read_corpus_table,
    read_quality_labels,
)
from lapwright.llm.tokenizing import vocabulary_path
from lapwright.runtime import scratch, session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts count as too short. The filter depends only on the text, so duplicate rows are kept or dropped
    together and ids may be null.
    """
    return filter_by_quality(
        docs, fit_line_model(docs, read_quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (similarity of 0.8 or more).

    The row with the smallest id is kept, with ties broken by the smallest text. Texts without words never match, and
    rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms. Text length is preserved, so ``n_chars`` remains valid.

    Null and empty texts are unchanged, and duplicate rows produce identical output.
    """
    return docs.withColumn(
        "text", pseudonymise_text(col("text"), get_pseudonym_key(spark))["text"]
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources using tempered weights, downsampling the large ones.

    Rows with a null source are treated as one source. Every row counts as a document, including duplicates and rows
    with a null id or text. Ties between scheduling deadlines are broken by source sort order.
    """
    return mix_sources(docs, build_tempered_weight_table(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into the segments of packed sequences, in the mixture's stored order.

    Every row is packed, even if its id is null or duplicated. A null or empty text yields only the end token.
    """
    segments = pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), order=stored_order()
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("pseudonyms", pseudonymise),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments with their token ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        # Packing persists its own tokens, so its result remains valid after the checkpoints are deleted.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
