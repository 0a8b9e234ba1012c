"""Exploratory analysis of the model features before training. Accepts any DataFrame with the features and target."""

from itertools import combinations

from pyspark.sql import DataFrame

from lapwright.functions.numeric import percent
from lapwright.functions.sql import array, literal, named_columns, explode_records
from lapwright.ml.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ROW_KEY,
    SOURCE_GROUPS,
    TARGET,
)
from lapwright.operators.correlation import Pair, correlations
from lapwright.operators.frames import create_literal_df, melt, union_all, with_total
from lapwright.operators.quantiles import describe_histogram, histogram

REDUNDANCY_THRESHOLD = 0.70
LOW_COVERAGE_PCT = 80

# One representative feature each for pace, tyres and weather, which is null when the source data is missing.
_COVERAGE_MARKERS = ("pace_pct", "first_compound", "air_temp_mean")

_OUTCOME_AGGREGATES = {
    "wins": f"count_if({TARGET})",
    "non_wins": f"count_if(NOT {TARGET})",
    "win_pct": percent(f"count_if({TARGET})", "count(*)"),
}


def structure(dataset: DataFrame) -> DataFrame:
    """Summarise dataset size, duplicate keys and class balance per season. The overall total has a null season."""
    aggregates = named_columns(
        row_count="count(*)",
        seasons="count(DISTINCT season)",
        races="count(DISTINCT race_key)",
        drivers="count(DISTINCT driver_key)",
        repeated_driver_races="count(*) - count(DISTINCT struct(race_key, driver_key))",
        repeated_keys=f"count(*) - count(DISTINCT struct({ROW_KEY}))",
        null_targets=f"count_if({TARGET} IS NULL)",
        **_OUTCOME_AGGREGATES,
        column_count=literal(len(dataset.columns)),
        has_target=literal(TARGET in dataset.columns),
        has_position=literal("finish_position" in dataset.columns),
    )
    return union_all(
        [dataset.groupBy("season").agg(*aggregates), dataset.agg(*aggregates)]
    )


def coverage_by_season(
    rows: DataFrame, threshold_pct: float = LOW_COVERAGE_PCT
) -> DataFrame:
    """Compute each feature's non-null rate per season. The overall totals have a null season."""
    non_null_counts = {
        feature: f"count({feature})"
        for features in SOURCE_GROUPS.values()
        for feature in features
    }
    per_feature = explode_records(
        {
            "feature": literal(feature),
            "feature_group": literal(group),
            "filled": feature,
            "in_group": array(features),
        }
        for group, features in SOURCE_GROUPS.items()
        for feature in features
    )
    return (
        with_total(rows, "season")
        .groupBy("season")
        .agg(
            *named_columns(
                row_count="count(*)",
                wins=_OUTCOME_AGGREGATES["wins"],
                **non_null_counts,
            )
        )
        .selectExpr(
            "season",
            "row_count",
            "wins",
            f"least({', '.join(_COVERAGE_MARKERS)}) AS scarcest",
            per_feature,
        )
        .selectExpr(
            *("season", "feature", "feature_group", "row_count", "wins", "filled"),
            f"{percent('filled', 'row_count')} AS filled_pct",
            f"{percent('array_min(in_group)', 'row_count')} AS group_min_pct",
            f"{percent('array_max(in_group)', 'row_count')} AS group_max_pct",
            f"{percent('scarcest', 'row_count')} < {threshold_pct} AS low_coverage",
        )
    )


def stats_by_outcome(rows: DataFrame) -> DataFrame:
    """Compute summary statistics for each numeric feature, separately for winners and non-winners."""
    group_keys = ["feature", TARGET]
    feature_class_pairs = [
        (feature, won) for feature in NUMERIC_FEATURES for won in (True, False)
    ]
    groups = create_literal_df(
        rows.sparkSession, feature_class_pairs, f"feature STRING, {TARGET} BOOLEAN"
    )
    counts = histogram(melt(rows, [TARGET], NUMERIC_FEATURES, "feature"), group_keys)
    return describe_histogram(
        counts, group_keys, groups=groups, fixed_groups=True
    ).selectExpr(
        *group_keys,
        "n",
        "mean_value",
        "p50 AS median_value",
        "std_dev",
        "min_value",
        "max_value",
    )


def win_association(rows: DataFrame) -> DataFrame:
    """Compute each numeric feature's Pearson and Spearman correlation with the target."""
    return correlations(
        rows, [Pair(feature, TARGET) for feature in NUMERIC_FEATURES], min_rows=3
    ).selectExpr(
        "variable_x AS feature",
        "n",
        "pearson",
        "spearman",
        "abs(spearman) AS abs_spearman",
    )


def redundancy(rows: DataFrame, at_least: float = REDUNDANCY_THRESHOLD) -> DataFrame:
    """Find redundant pairs of numeric features, whose absolute Spearman correlation is ``at_least`` or higher."""
    correlations_df = correlations(
        rows, [Pair(a, b) for a, b in combinations(NUMERIC_FEATURES, 2)]
    )
    return correlations_df.filter(f"abs(spearman) >= {at_least}").selectExpr(
        "variable_x AS feature_a",
        "variable_y AS feature_b",
        "n",
        "spearman",
        "abs(spearman) AS abs_spearman",
    )


def compound_win_rates(rows: DataFrame) -> DataFrame:
    """Compute win rates by starting and by most-used tyre compound, treating null as its own category."""
    categories = melt(
        rows, [TARGET], CATEGORICAL_FEATURES, "feature", "{}"
    ).withColumnRenamed("value", "category")
    return categories.groupBy("feature", "category").agg(
        *named_columns(row_count="count(*)", **_OUTCOME_AGGREGATES)
    )


def missingness(rows: DataFrame) -> DataFrame:
    """Compare win rates when each feature is null and non-null, to detect signal that imputation would hide."""
    per_feature = explode_records(
        {
            "feature": literal(feature),
            "row_count": "count(*)",
            "wins": _OUTCOME_AGGREGATES["wins"],
            "null_rows": f"count_if({feature} IS NULL)",
            "null_winners": f"count_if({feature} IS NULL AND {TARGET})",
        }
        for feature in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    )
    return rows.selectExpr(per_feature).selectExpr(
        "feature",
        "null_rows",
        f"{percent('null_rows', 'row_count')} AS null_pct",
        "null_winners",
        "null_rows - null_winners AS null_non_winners",
        f"{percent('null_winners', 'null_rows')} AS win_pct_when_null",
        f"{percent('wins - null_winners', 'row_count - null_rows')} AS win_pct_when_present",
    )
