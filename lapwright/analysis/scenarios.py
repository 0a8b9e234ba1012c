"""A heuristic score for a real or hypothetical combination of grid position, pace and pit time.

The score needs no training and is not a probability: it rates how favourable the three inputs are, from 0 to 100.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapwright.functions.numeric import at_nine_decimals, band, clip, percent
from lapwright.functions.sql import literal, named_columns, explode_records


@dataclass(frozen=True)
class Factor:
    """A scoring input where lower is better. It contributes its full weight at ``best`` and zero at ``worst``."""

    name: str
    column: str
    weight: float
    best: float
    worst: float
    band_limits: tuple[float, ...]

    @property
    def share(self) -> str:
        """The SQL expression for the factor's weighted contribution to a score between 0 and 1."""
        return f"{self.weight}D * {clip(f'({self.worst}D - {self.column}) / {self.worst - self.best}', 0, 1)}"


# Weights, ranges and band limits of the three factors.
FACTORS = (
    Factor("grid", "grid", 0.30, 1, 20, (3, 6, 10, 15)),
    Factor("pace", "pace_pct", 0.45, -3, 3, (-1.5, -0.8, 0, 0.8)),
    Factor("pit", "pit_median_seconds", 0.25, 20, 30, (22.5, 23, 23.5)),
)


def score(scenarios: DataFrame, factors: Sequence[Factor] = FACTORS) -> DataFrame:
    """Add a ``score`` column and one band column per factor, where band 1 is the most favourable."""
    return scenarios.selectExpr(
        "*",
        f"100 * ({' + '.join(factor.share for factor in factors)}) AS score",
        *(
            f"{band(at_nine_decimals(factor.column), factor.band_limits)} AS {factor.name}_band"
            for factor in factors
        ),
    )


def score_entries(entries: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Score every actual entry that started from the grid and has a pace value and a conventional stop."""
    input_cols = [factor.column for factor in FACTORS]
    valid_entries = entries.filter("grid > 0").dropna(subset=input_cols)
    return score(
        valid_entries.selectExpr(
            *dict.fromkeys([*key_cols, "season"]),
            *input_cols,
            "finish_position <=> 1 AS won",
        )
    )


def compute_band_win_rates(scored: DataFrame) -> DataFrame:
    """Compute the win rate per factor and band, to check that the band limits still discriminate between entries."""
    bands_expr = explode_records(
        {"factor": literal(factor.name), "band": f"{factor.name}_band"}
        for factor in FACTORS
    )
    return (
        scored.selectExpr("won", "score", bands_expr)
        .groupBy("factor", "band")
        .agg(
            *named_columns(
                row_count="count(*)", wins="count_if(won)", mean_score="avg(score)"
            )
        )
        .selectExpr("*", f"{percent('wins', 'row_count')} AS win_pct")
    )
