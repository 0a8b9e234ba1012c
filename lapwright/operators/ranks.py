"""Running totals ordered by value, for groups of any size. Used for ranks, ROC curves and percentile positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapwright.functions.numeric import significant_bits
from lapwright.functions.sql import UNBOUNDED_FRAME, named_columns, over
from lapwright.operators.frames import join_null_safe
from lapwright.runtime import shuffle_partitions


def value_bucket(spark: SparkSession, value_expr: str) -> str:
    """Build an order-preserving bucket expression for a double.

    Each power of two has at least 32 buckets per shuffle partition. For well-distributed values, a bucket thus holds
    a fraction of one task's data, and the bucket count scales with cluster size rather than row count.
    """
    return significant_bits(value_expr, shuffle_partitions(spark).bit_length() + 6)


def running_totals(
    aggregated_df: DataFrame, by: Sequence[str], value_expr: str, weights: Sequence[str]
) -> DataFrame:
    """Add three sums of each weight ``w`` within each ``by`` group, ordered by the double expression ``value_expr``.

    ``w_through`` sums rows whose value is at most the current row's, ``w_tied`` sums rows with an equal value, and
    ``w_total`` sums the whole group. ``aggregated_df`` should already be aggregated by value. Each value bucket is
    summed independently and offset by the totals of the preceding buckets, so no task processes a whole group.
    """
    bucket_key = [*by, "_bucket"]
    bucketed_df = aggregated_df.selectExpr(
        "*", f"{value_bucket(aggregated_df.sparkSession, value_expr)} AS _bucket"
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_key)
        .agg(*named_columns(**{w: f"sum({w})" for w in weights}))
        .selectExpr(
            *bucket_key,
            *(f"sum({w}) {over(by, ['_bucket'])} - {w} AS {w}_below" for w in weights),
            *(
                f"sum({w}) {over(by, ['_bucket'], UNBOUNDED_FRAME)} AS {w}_total"
                for w in weights
            ),
        )
    )
    ties_window = over(
        ["_key"], [value_expr], "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    return join_null_safe(
        bucketed_df, offsets_df.hint("shuffle_hash"), bucket_key
    ).selectExpr(
        *aggregated_df.columns,
        *(
            f"{w}_below + sum({w}) {over(['_key'], [value_expr])} AS {w}_through"
            for w in weights
        ),
        *(f"sum({w}) {ties_window} AS {w}_tied" for w in weights),
        *(f"{w}_total" for w in weights),
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    value_expr: str,
    weights: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Add ``running_totals`` to unaggregated rows by aggregating them by value and joining the sums back.

    The aggregates are salted by ``row_key`` to distribute the join across many tasks when values are skewed.
    """
    salt_expr = (
        f"pmod(xxhash64({', '.join(row_key)}), {shuffle_partitions(df.sparkSession)})"
    )
    join_key = [*by, "_value", "_salt"]
    salted_df = df.selectExpr("*", f"{value_expr} AS _value", f"{salt_expr} AS _salt")
    aggregated_df = salted_df.groupBy(*join_key).agg(
        *named_columns(**{w: f"sum({w})" for w in weights})
    )
    totals_df = running_totals(aggregated_df, by, "_value", weights).drop(*weights)
    return join_null_safe(salted_df, totals_df.hint("merge"), join_key).drop(
        "_key", "_value", "_salt"
    )
