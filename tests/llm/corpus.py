"""Builders for small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def make_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate lines of twelve random words, each line capitalised and ending in a full stop."""
    words = make_words(seed, num_words)
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Ünï cödé no break 😀 \x00 İ ſ\r\n\n\nend\n",
    "a b c a b c a b c\na b\na b\n",
    "x" * 70_000,
    make_prose(1, 40_000),
    make_prose(2),
    make_prose(2),
]

# All edge-case texts, plus a duplicate row, a duplicate id with different text, and rows with null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (9, make_prose(2)),
    (3, make_prose(3)),
    (None, make_prose(2)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, cycling through languages and sources, including null."""
    document_rows = [
        (
            doc_id,
            text,
            ("en", "de", None)[i % 3],
            ("web", "books", "web", None)[i % 4],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return make_df(spark, document_rows, DOCUMENTS_SCHEMA)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples, coalesced to three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and temporary columns."""
    return df.withColumns(
        dict.fromkeys(
            [*names, "_w", "_wlane", "id", "count", "odd.name"], lit("theirs")
        )
    )
