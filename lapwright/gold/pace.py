"""Normalised pace metrics that are comparable across races, circuits and weather.

Raw lap times mostly reflect fuel load, rain and safety cars, which affect all drivers alike. Each lap is therefore
compared with the median for the same race and lap number, excluding pit laps and stoppages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, MIN_SAMPLE_LAPS, STOPPAGE_RATIO
from lapwright.functions.numeric import percent, percent_delta, small_median
from lapwright.functions.sql import named_columns


def is_stoppage(ratio: float = STOPPAGE_RATIO) -> str:
    """Return a SQL predicate for ``lap_median / race_median > ratio``, which is null if the division is undefined."""
    return f"try_divide(lap_median, race_median) > {ratio}"


def comparable_delta() -> str:
    """Return a SQL expression for a lap's percentage delta from ``clean_median``, null for non-comparable laps."""
    return f"if(comparable, {percent_delta('lap_time_seconds', 'clean_median')}, NULL)"


def compute_lap_pace(
    baselines: DataFrame,
    stoppage_ratio: float = STOPPAGE_RATIO,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add comparability flags and ``pace_delta_pct`` to the output of ``compute_lap_baselines``.

    The flags are null where no driver has a time for the lap. Median columns are dropped unless listed in ``keep``.
    """
    return baselines.selectExpr(
        *ENTRY_KEY,
        "lap",
        "lap_time_seconds",
        "pit_stop",
        f"{is_stoppage(stoppage_ratio)} AS collective_event",
        "NOT (pit_stop OR collective_event) AS comparable",
        f"{comparable_delta()} AS pace_delta_pct",
        *keep,
    )


def compute_driver_pace(
    lap_pace: DataFrame,
    entry_key: list[str] = ENTRY_KEY,
    min_laps: int = MIN_SAMPLE_LAPS,
    **aggregates: str,
) -> DataFrame:
    """Compute each entry's median pace, sample size metrics and any additional ``aggregates`` over its laps."""
    return (
        lap_pace.groupBy(*entry_key)
        .agg(
            *named_columns(
                pace_pct=small_median("pace_delta_pct"),
                analysed_laps="count(pace_delta_pct)",
                available_laps="count(*)",
                **aggregates,
            )
        )
        .selectExpr("*", *sample_size_columns(min_laps))
    )


def sample_size_columns(min_laps: int) -> list[str]:
    """Return SQL expressions for coverage and the small-sample flag, from ``analysed_laps`` and ``available_laps``."""
    return [
        f"{percent('analysed_laps', 'available_laps')} AS pace_coverage_pct",
        f"analysed_laps < {min_laps} AS reduced_sample",
    ]
