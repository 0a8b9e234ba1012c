"""Helpers for adding computed columns to a DataFrame of documents, regardless of its other columns."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, transform

from lapwright.llm.texts import iter_text_batches


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that no column name in ``df`` starts with."""
    prefix = "_w"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as top-level columns, replacing any with the same names.

    The struct is passed through ``explode`` so that filter pushdown doesn't evaluate it a second time.
    """
    temp_column = unused_column_prefix(df)
    exploded_df = df.withColumn(temp_column, explode(array(struct_column)))
    fields = exploded_df.schema[temp_column].dataType.fieldNames()
    return exploded_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def per_text(
    compute: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]], schema: str
) -> Column:
    """Build a struct column by applying ``compute`` to ``text`` in batches of about 1 MB. Texts are never split."""

    @arrow_udf(schema)
    def from_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(compute(batch)).to_struct_array()
                for batch in iter_text_batches(texts)
            ]
        )

    return from_text(col("text").cast("string"))
