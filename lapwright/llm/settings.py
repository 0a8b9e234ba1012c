"""Input tables, vocabularies and the pseudonymisation key shared by the predefined queries and the corpus pipeline."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from lapwright.sources.files import Folder
from lapwright.sources.tables import table_path

PACKING_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"

KEY_SETTING = "spark.lapwright.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "lapwright trial run"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(table_path(folder, table_name))


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (1 = good, 0 = bad), or return an empty DataFrame if there is no labels table."""
    if not Folder(spark, table_path(folder, "labels")).has():
        return spark.range(0).selectExpr("id AS doc_id", "int(id) AS label")
    return read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the Spark config. If unset, warn and fall back to a public key suitable only for testing."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anybody can reverse these pseudonyms",
            stacklevel=2,
        )
    return key or _INSECURE_DEFAULT_KEY
