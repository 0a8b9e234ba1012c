"""Join results, pace, pit stops, tyres and weather into one row per entry, and compute their correlations."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, RACE_KEY
from lapwright.functions.numeric import at_nine_decimals, snap_to_zero
from lapwright.functions.sql import over
from lapwright.operators.checks import with_unique_assertion
from lapwright.operators.correlation import Pair, correlations
from lapwright.operators.frames import lookup
from lapwright.operators.quantiles import describe_columns

FACTORS = (
    "grid",
    "pace_pct",
    "pit_count",
    "pit_median_seconds",
    "stint_count",
    "compound_count",
)
OUTCOME = "finish_position"

# Maps each sample to its row filter and the column pairs to correlate. Comparing 'paced' with 'robust' shows
# whether the result is sensitive to entries with few laps.
SAMPLES = {
    "all": ("true", [("pit_median_seconds", OUTCOME)]),
    "valid_grid": ("grid > 0", [("grid", OUTCOME)]),
    "paced": ("pace_pct IS NOT NULL", [("grid", OUTCOME), ("pace_pct", OUTCOME)]),
    "robust": (
        f"pace_pct IS NOT NULL AND {OUTCOME} IS NOT NULL AND NOT reduced_sample",
        [("grid", OUTCOME), ("pace_pct", OUTCOME), ("grid", "pace_pct")],
    ),
    "robust_stopped": (
        "pace_pct IS NOT NULL AND NOT reduced_sample AND pit_count > 0",
        [("pit_count", "pace_pct"), ("pit_median_seconds", "pace_pct")],
    ),
}


def build_combined_dataset(
    results: DataFrame,
    pace: DataFrame,
    stops: DataFrame,
    strategies: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """Return exactly one row per result. Duplicate join keys in a source fail the job instead of causing fan-out."""

    def select_checked(
        name: str, df: DataFrame, key: list[str], *columns: str
    ) -> DataFrame:
        return with_unique_assertion(df.selectExpr(*key, *columns), key, name)

    combined = (
        select_checked(
            "results", results, ENTRY_KEY, "circuit_id", "grid", OUTCOME, "status"
        )
        .join(
            select_checked(
                "pace", pace, ENTRY_KEY, "pace_pct", "analysed_laps", "reduced_sample"
            ),
            ENTRY_KEY,
            "left",
        )
        .join(
            select_checked(
                "stops",
                stops,
                ENTRY_KEY,
                "pit_count",
                "extreme_count",
                "pit_median_seconds",
            ),
            ENTRY_KEY,
            "left",
        )
        .join(
            select_checked(
                "strategies", strategies, ENTRY_KEY, "stint_count", "compound_count"
            ),
            ENTRY_KEY,
            "left",
        )
        .transform(
            lookup,
            select_checked(
                "conditions", conditions, RACE_KEY, "rain_pct", "wet_tyre_pct"
            ),
            RACE_KEY,
        )
    )
    return combined.fillna({"pit_count": 0, "extreme_count": 0}).selectExpr(
        "*",
        f"grid - {OUTCOME} AS positions_gained",
        f"({OUTCOME} <= 3) IS TRUE AS top3",
        f"({OUTCOME} <= 10) IS TRUE AS top10",
    )


def summarize_race_context(combined: DataFrame) -> DataFrame:
    """Return each race's medians over its classified entries, with its rain and wet-tyre percentages."""
    median_cols = {
        "grid": "grid",
        "gained": "positions_gained",
        "pace_pct": "pace_pct",
        "pit_count": "pit_count",
    }
    condition_cols = ["rain_pct", "wet_tyre_pct"]
    classified = combined.filter(f"{OUTCOME} IS NOT NULL")
    return describe_columns(
        classified, [*RACE_KEY, *condition_cols], list(median_cols.values())
    ).selectExpr(
        *RACE_KEY,
        "pit_count.n AS driver_races",
        *(
            f"{snap_to_zero(f'{column}.p50')} AS median_{name}"
            for name, column in median_cols.items()
        ),
        *condition_cols,
    )


def compute_performance_correlations(combined: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of the column pairs in ``SAMPLES``."""
    return correlations(
        combined,
        [
            Pair(x, y, sample, predicate)
            for sample, (predicate, pairs) in SAMPLES.items()
            for x, y in pairs
        ],
    )


def compute_spearman_matrix(combined: DataFrame) -> DataFrame:
    """Return the Spearman correlation of every ordered pair among the factors and the outcome.

    The matrix is symmetric, so only the upper triangle is computed and then mirrored.
    """
    pairs = [
        Pair(x, y) for x, y in combinations_with_replacement([*FACTORS, OUTCOME], 2)
    ]
    mirror_expr = "explode(array_distinct(array(array(variable_x, variable_y), array(variable_y, variable_x))))"
    return (
        correlations(combined, pairs)
        .selectExpr(f"{mirror_expr} AS pair", "n", "spearman")
        .selectExpr("pair[0] AS variable_x", "pair[1] AS variable_y", "n", "spearman")
    )


def rank_factors_by_correlation(combined: DataFrame) -> DataFrame:
    """Rank ``FACTORS`` within each circuit by absolute Spearman correlation with finishing position."""
    rank_window = over(
        ["circuit_id"],
        [f"{at_nine_decimals('abs(spearman)')} DESC NULLS LAST", "variable_x"],
    )
    return correlations(
        combined, [Pair(factor, OUTCOME) for factor in FACTORS], ["circuit_id"]
    ).selectExpr(
        "circuit_id",
        "variable_x AS variable_name",
        "n",
        "spearman",
        "abs(spearman) AS magnitude",
        f"row_number() {rank_window} AS place",
    )
