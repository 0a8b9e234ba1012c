"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id`` and ``quality``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from lapwright.llm.language_id import fit_language_model, identify_languages
from lapwright.llm.licenses import scan_licenses
from lapwright.llm.mixing import schedule_sources, build_tempered_weight_table
from lapwright.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from lapwright.llm.packing import pack_documents, stored_order
from lapwright.llm.pseudonyms import pseudonymise_documents
from lapwright.llm.quality_classifier import fit_quality_model, score_quality
from lapwright.llm.quality_rules import fit_line_model, evaluate_quality
from lapwright.llm.settings import (
    PACKING_VOCABULARY,
    get_pseudonym_key,
    read_corpus_table,
    read_quality_labels,
)
from lapwright.llm.tokenizing import vocabulary_path

MIN_QUALITY_SCORE = 0.3


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(percent=85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, its content share, and whether it passes the quality rules."""
    docs = _read_texts(spark, data_dir)
    return evaluate_quality(
        docs, fit_line_model(docs, read_quality_labels(spark, data_dir))
    ).drop("text")


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a mixture that downweights large sources, and whether the mixture includes it."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return schedule_sources(docs, build_tempered_weight_table(docs)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token IDs."""
    chunks = pack_documents(
        _read_texts(spark, data_dir),
        vocabulary_path(PACKING_VOCABULARY),
        order=stored_order(),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` fold (one of five)."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_model(docs, labels.filter(~is_held_out))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the ``held_out`` fold (one of three)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching sentences as evidence."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, and add a list and count of the replacements."""
    pseudonymised = pseudonymise_documents(
        _read_texts(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymised.withColumn("n_replaced", size("pseudonyms").cast("long"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` cast to a string. Rows with a null ID are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
