"""Shared helpers for creating, reshaping and joining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lapwright.functions.sql import literal, explode_records, over, struct


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from non-empty ``rows`` and a flat ``name TYPE, ...`` schema, without Python workers."""
    fields = [field.split() for field in schema.split(",")]
    columns = ", ".join(
        f"CAST(col{i} AS {data_type}) AS {name}"
        for i, (name, data_type) in enumerate(fields, 1)
    )
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT {columns} FROM VALUES {values}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(
    df: DataFrame,
    id_vars: Sequence[str],
    value_vars: Sequence[str],
    var_name: str,
    value_template: str = "double({})",
) -> DataFrame:
    """Unpivot ``value_vars`` into ``var_name`` and ``value`` columns, applying the SQL ``value_template`` to each."""
    return df.selectExpr(
        *id_vars,
        explode_records(
            {var_name: literal(col), "value": value_template.format(col)}
            for col in value_vars
        ),
    )


def with_total(df: DataFrame, *columns: str) -> DataFrame:
    """Add a copy of each row with ``columns`` set to null, so that grouping by them also yields a grand total.

    Rows where all ``columns`` are already null are not duplicated and count only toward the grand total.
    """
    all_null = " AND ".join(f"{column} IS NULL" for column in columns)
    return df.selectExpr(
        "*", f"explode(if({all_null}, array(true), array(false, true))) AS _overall"
    ).selectExpr(
        *(f"if(_overall, NULL, {column}) AS {column}" for column in columns),
        f"* EXCEPT (_overall, {', '.join(columns)})",
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    return (
        df.selectExpr("*", f"row_number() {over(key, order_by)} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality.

    The result includes the join key as the struct ``_key``; a window partitioned by it needs no further shuffle.
    """
    key_struct = f"{struct(key)} AS _key"
    return left.selectExpr("*", key_struct).join(
        right.selectExpr(key_struct, f"* EXCEPT ({', '.join(key)})"), "_key", how
    )


def lookup(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``summary`` that was just aggregated by ``key``, using null-safe equality.

    Adaptive query execution splits skewed partitions only if both join sides come directly from a shuffle. A plain
    join would reuse the aggregation's partitioning instead; wrapping the join key in a struct prevents that.
    """
    return join_null_safe(rows, summary, key, how).drop("_key")
