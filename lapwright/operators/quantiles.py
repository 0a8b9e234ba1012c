"""Exact percentiles and moments for groups of any size.

Spark's built-in exact ``percentile`` holds all of a group's distinct values in one task's memory. This module counts
values, sums the counts per value bucket, and sorts only the few buckets that contain a requested percentile position.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapwright.functions.numeric import significant_bits
from lapwright.functions.sql import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    literal,
    named_columns,
    over,
    struct,
)
from lapwright.operators.frames import join_null_safe, lookup, melt
from lapwright.operators.ranks import running_totals, value_bucket
from lapwright.runtime import materialise

STATISTICS = (
    "n",
    "null_rows",
    "distinct_values",
    "mean_value",
    "std_dev",
    "min_value",
    "max_value",
)

# With this many significant bits, a bucket's width is about 1% of its value.
_COARSE_BITS = 7


def percentile_column(point: int) -> str:
    """Return the column name that ``describe_histogram`` uses for a percentile, e.g. p05 or p50."""
    return f"p{point:02d}"


def histogram(df: DataFrame, by: Sequence[str], value_expr: str = "value") -> DataFrame:
    """Count occurrences of each value per group, including null, as the columns ``value`` and ``weight``."""
    return df.groupBy(*by, expr(f"double({value_expr}) AS value")).agg(
        *named_columns(weight="count(*)")
    )


def describe_histogram(
    counts_df: DataFrame,
    by: Sequence[str],
    percentiles: Iterable[int] = (50,),
    groups: DataFrame | None = None,
    fixed_groups: bool = False,
) -> DataFrame:
    """Compute the ``STATISTICS`` and linearly interpolated ``percentiles`` for each group of a ``histogram``.

    Nulls count only toward ``null_rows``; ``std_dev`` is the sample standard deviation. ``groups`` lists groups to
    include even if they are empty. A value may appear in several rows of a group, which affects only ``distinct_values``.

    Set ``fixed_groups`` if the number of groups doesn't grow with the data, as with seasons or measures. The target
    buckets, at most two per group and percentile, are then broadcast to avoid shuffling the histogram again.
    """
    counts_df = counts_df.selectExpr(*by, "value", "weight")
    if groups is not None:
        counts_df = counts_df.union(groups.selectExpr(*by, "double(NULL)", "0L"))
    bucketed_df = counts_df.selectExpr(
        "*", f"{value_bucket(counts_df.sparkSession, 'value')} AS bucket"
    )
    positions = _percentile_positions(percentiles)
    target_buckets_df = _summarise_buckets(bucketed_df, by).filter(
        _covers_percentile(positions, "below", "below + filled")
    )
    candidates_df = join_null_safe(
        bucketed_df,
        target_buckets_df.hint("broadcast" if fixed_groups else "shuffle_hash"),
        [*by, "bucket"],
    )
    cumulative_df = candidates_df.selectExpr(
        "*",
        f"below + sum(weight) {over(['_key'], ['value'], CUMULATIVE_FRAME)} AS through",
    )
    return _aggregate_percentiles(cumulative_df, by, positions)


def describe_values(
    df: DataFrame, by: Sequence[str], percentiles: Iterable[int] = (50,)
) -> DataFrame:
    """Summarize ``value`` like ``describe_histogram`` for a fixed number of groups, omitting ``distinct_values``.

    Use this for high-cardinality values, whose histogram would be as large as the input. One pass finds the coarse
    buckets containing a requested percentile and a second counts only their values, so ``df`` should be materialized.
    """
    bucket_key = [*by, "bucket"]
    positions = _percentile_positions(percentiles)
    values_df = df.selectExpr(*by, "double(value) AS value", "1L AS weight")
    bucketed_df = values_df.selectExpr(
        "*", f"{significant_bits('value', _COARSE_BITS)} AS bucket"
    )
    bucket_stats_df = _summarise_buckets(bucketed_df, by).filter(
        _covers_percentile(positions, "below", "below + filled")
    )
    target_buckets_df = materialise(bucket_stats_df).hint("broadcast")
    counts_df = histogram(
        lookup(
            bucketed_df, target_buckets_df.select(*bucket_key), bucket_key, "left_semi"
        ),
        bucket_key,
    )
    candidates_df = lookup(
        running_totals(materialise(counts_df), bucket_key, "value", ["weight"]),
        target_buckets_df,
        bucket_key,
        "inner",
    )
    return _aggregate_percentiles(
        candidates_df.selectExpr("*", "below + weight_through AS through"),
        by,
        positions,
    ).drop("distinct_values")


def _percentile_positions(percentiles: Iterable[int]) -> dict[str, str]:
    return {
        percentile_column(percentile): f"({percentile} * (n - 1) / 100)"
        for percentile in percentiles
    }


def _covers_percentile(positions: Mapping[str, str], start: str, end: str) -> str:
    return " OR ".join(
        [
            "n = 0",
            *(f"({pos} > {start} - 1 AND {pos} < {end})" for pos in positions.values()),
        ]
    )


def _aggregate_percentiles(
    cumulative_df: DataFrame, by: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Aggregate each group's statistics and percentiles from values and their cumulative counts (``through``)."""
    return (
        cumulative_df.filter(
            _covers_percentile(positions, "through - weight", "through")
        )
        .groupBy(*by)
        .agg(
            *named_columns(
                **{name: f"max({name})" for name in STATISTICS},
                found="collect_list(struct(through, value))",
            )
        )
        .selectExpr(
            "* EXCEPT (found)",
            *(f"{_interpolate(pos)} AS {name}" for name, pos in positions.items()),
        )
    )


def describe_columns(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percentiles: Iterable[int] = (50,),
) -> DataFrame:
    """Return one row per group, with a struct of ``describe_histogram`` statistics for each of ``columns``."""
    group_key = [*by, "_column"]
    stats_df = describe_histogram(
        histogram(melt(df, by, columns, "_column"), group_key), group_key, percentiles
    )
    stats_struct = struct(name for name in stats_df.columns if name not in group_key)
    return stats_df.groupBy(*by).agg(
        *named_columns(
            **{
                column: f"first(if(_column = {literal(column)}, {stats_struct}, NULL), true)"
                for column in columns
            }
        )
    )


def _summarise_buckets(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the values in and below each bucket, and attach the group-level statistics.

    Values are centered on the bucket value before summing to keep the standard deviation numerically stable.
    """
    group_window = over(by, ["bucket"], UNBOUNDED_FRAME)
    squared_error = "squares + 2 * shift * (bucket - mean_value) + filled * pow(bucket - mean_value, 2)"
    return (
        bucketed_df.groupBy(*by, "bucket")
        .agg(
            *named_columns(
                filled="sum(if(value IS NULL, 0, weight))",
                empty="sum(if(value IS NULL, weight, 0))",
                different="count(value)",
                low="min(value)",
                high="max(value)",
                shift="sum(weight * (value - bucket))",
                squares="sum(weight * (value - bucket) * (value - bucket))",
            )
        )
        .selectExpr(
            "*",
            f"sum(filled) {over(by, ['bucket'])} - filled AS below",
            f"sum(filled) {group_window} AS n",
            f"sum(empty) {group_window} AS null_rows",
            f"sum(different) {group_window} AS distinct_values",
            f"try_divide(sum(bucket * filled + shift) {group_window}, sum(filled) {group_window}) AS mean_value",
            f"min(low) {group_window} AS min_value",
            f"max(high) {group_window} AS max_value",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN n < 2 THEN NULL WHEN min_value = max_value THEN 0D
                ELSE sqrt(greatest(sum({squared_error}) {group_window}, 0D) / (n - 1)) END AS std_dev""",
        )
    )


def _interpolate(position: str) -> str:
    """Build SQL that linearly interpolates at a 0-based fractional position between adjacent values in ``found``."""
    lower, upper = (
        f"array_min(filter(found, it -> it.through > {round_fn}({position})).value)"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({position} % 1) * ({upper} - {lower})"
