"""Pace by compound, tyre age and stint phase.

The default pace metric is ``context_delta_pct``, the whole field's delta on the lap, which reflects the conditions a
tyre is used in. Pass ``delta_col="lap_delta_pct"`` to use the driver's delta relative to the field instead.
"""

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, IN_RACE_SESSION, RACE_KEY
from lapwright.functions.numeric import band
from lapwright.functions.sql import find_by_key, is_in, literal, named_columns, over
from lapwright.gold.baselines import (
    MAX_GROUP_ROWS,
    repartition_by_race,
    find_skewed_keys,
)
from lapwright.operators.frames import create_literal_df, union_all, with_total
from lapwright.operators.quantiles import describe_histogram
from lapwright.runtime import materialise
from lapwright.silver.crosswalk import driver_ids, join_driver_ids
from lapwright.sources.tables import Silver

AGE_LIMITS = (5, 10, 15, 20, 30, 40)
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
PHASES = ("start", "middle", "end")

_COLUMNS = [*ENTRY_KEY, "lap_number", "stint", "compound", "tyre_life", "delta"]
_STATISTICS = {
    "mean_delta_pct": "mean_value",
    "p25_delta_pct": "p25",
    "median_delta_pct": "p50",
    "p75_delta_pct": "p75",
}
_QUARTILES = ("p25_delta_pct", "p75_delta_pct")


def join_tyre_laps_with_pace(
    silver: Silver,
    crosswalk: DataFrame,
    context: DataFrame,
    delta_col: str = "context_delta_pct",
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Join race-session tyre records with their driver id and, for comparable laps, the lap's ``delta``.

    The laps are already partitioned by race, so the tyres are shuffled once to co-partition them. Only skewed races,
    with more than ``max_group_rows`` lap and tyre records combined, are joined at lap level instead.
    """
    tyres = silver.tyres.filter(IN_RACE_SESSION)
    lap_deltas = context.filter("comparable").selectExpr(
        *ENTRY_KEY, "lap AS lap_number", f"{delta_col} AS delta"
    )
    skewed_races = find_skewed_keys(
        tyres.select(*RACE_KEY).union(silver.laps.select(*RACE_KEY)),
        RACE_KEY,
        max_group_rows,
    )
    if skewed_races is None:
        return _join_by_race(
            repartition_by_race(tyres, silver.laps), crosswalk, lap_deltas
        )
    unskewed_dfs, skewed_dfs = (
        [df.join(skewed_races, RACE_KEY, how) for df in (tyres, crosswalk, lap_deltas)]
        for how in ("anti", "semi")
    )
    return _join_by_race(*unskewed_dfs).union(_join_by_lap(*skewed_dfs))


def _join_by_race(
    tyres: DataFrame, crosswalk: DataFrame, lap_deltas: DataFrame
) -> DataFrame:
    codes_by_race = (
        driver_ids(crosswalk)
        .groupBy(*RACE_KEY)
        .agg(*named_columns(codes="collect_list(struct(timing_code, driver_id))"))
    )
    deltas_by_entry = lap_deltas.groupBy(*ENTRY_KEY).agg(
        *named_columns(laps="collect_list(struct(lap_number, delta))")
    )
    deltas_by_race = deltas_by_entry.groupBy(*RACE_KEY).agg(
        *named_columns(cars="collect_list(struct(driver_id, laps))")
    )
    return (
        tyres.join(codes_by_race.hint("merge"), RACE_KEY)
        .selectExpr(
            "* EXCEPT (codes)",
            f"{find_by_key('codes', 'timing_code')}.driver_id AS driver_id",
        )
        .filter("driver_id IS NOT NULL")
        .join(deltas_by_race.hint("merge"), RACE_KEY, "left")
        .selectExpr("*", f"{find_by_key('cars', 'driver_id')}.laps AS laps")
        .selectExpr("*", f"{find_by_key('laps', 'lap_number')}.delta AS delta")
        .select(*_COLUMNS)
    )


def _join_by_lap(
    tyres: DataFrame, crosswalk: DataFrame, lap_deltas: DataFrame
) -> DataFrame:
    tyres_with_driver = join_driver_ids(tyres, crosswalk)
    return tyres_with_driver.join(
        lap_deltas.hint("merge"), [*ENTRY_KEY, "lap_number"], "left"
    ).select(*_COLUMNS)


def summarize_pace_by_compound(tyre_laps: DataFrame) -> DataFrame:
    """Aggregate pace by compound and season. Rows with a null season roll up all seasons."""
    return _summarize_by_season(tyre_laps.filter("compound IS NOT NULL"), ["compound"])


def summarize_pace_by_tyre_age(tyre_laps: DataFrame) -> DataFrame:
    """Aggregate pace by compound, tyre age band and season. Rows with a null season roll up all seasons."""
    labels = [
        f"{low + 1}-{high}" for low, high in zip((0, *AGE_LIMITS), AGE_LIMITS)
    ] + [f"{AGE_LIMITS[-1] + 1}+"]
    laps_with_age_band = tyre_laps.filter(
        "compound IS NOT NULL AND tyre_life >= 1"
    ).selectExpr(
        "*",
        f"element_at({literal(labels)}, {band('tyre_life', AGE_LIMITS)}) AS age_band",
    )
    return _summarize_by_season(laps_with_age_band, ["compound", "age_band"]).drop(
        *_QUARTILES
    )


def with_stint_lap(tyre_laps: DataFrame) -> DataFrame:
    """Add ``stint_lap``, counted from the first lap on that set of tyres, and drop rows with a null stint or delta."""
    partition_cols = [*ENTRY_KEY, "stint", "compound"]
    return (
        tyre_laps.filter("stint IS NOT NULL")
        .selectExpr(
            "*",
            f"bigint(lap_number) - min(lap_number) {over(partition_cols)} + 1 AS stint_lap",
        )
        .filter("delta IS NOT NULL")
    )


def summarize_pace_by_stint_phase(tyre_laps: DataFrame) -> DataFrame:
    """Aggregate pace for each third of a stint, per dry compound, so that short and long stints are comparable."""
    laps_with_phase = (
        with_stint_lap(tyre_laps)
        .selectExpr("*", f"max(stint_lap) {over([*ENTRY_KEY, 'stint'])} AS top")
        .selectExpr(
            "*",
            f"element_at({literal(PHASES)}, {band('3 * stint_lap', ['top', '2 * top'])}) AS phase",
        )
        .filter(is_in("compound", DRY_COMPOUNDS))
    )
    compound_phases = [
        (compound, phase) for compound in DRY_COMPOUNDS for phase in PHASES
    ]
    groups = create_literal_df(
        tyre_laps.sparkSession, compound_phases, "compound STRING, phase STRING"
    )
    return _summarize_lap_counts(
        _count_laps(laps_with_phase, groups.columns), groups.columns, groups
    ).drop("seasons", *_QUARTILES)


def summarize_pace_by_stint_lap(tyre_laps: DataFrame) -> DataFrame:
    """Aggregate pace by compound and stint lap, giving each compound's degradation curve."""
    group_cols = ["compound", "stint_lap"]
    return _summarize_lap_counts(
        _count_laps(
            with_stint_lap(tyre_laps).filter("compound IS NOT NULL"), group_cols
        ),
        group_cols,
    )


def _summarize_by_season(tyre_laps: DataFrame, group_cols: list[str]) -> DataFrame:
    lap_counts = _count_laps(tyre_laps, group_cols).selectExpr(
        "*", "lap_season AS season"
    )
    return _summarize_lap_counts(
        with_total(lap_counts, "season"), [*group_cols, "season"]
    )


def _count_laps(tyre_laps: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count laps per delta and per driver as separate grouping sets, so that the lap-level join runs only once."""
    key_cols = [*group_cols, "lap_season"]
    return materialise(
        tyre_laps.filter("delta IS NOT NULL")
        .selectExpr(*group_cols, "season AS lap_season", "delta AS value", "driver_id")
        .groupingSets(
            [[*key_cols, "value"], [*key_cols, "driver_id"]],
            *key_cols,
            "value",
            "driver_id",
        )
        .agg(*named_columns(weight="count(*)"))
    )


def _summarize_lap_counts(
    lap_counts: DataFrame, group_cols: list[str], groups: DataFrame | None = None
) -> DataFrame:
    delta_stats = describe_histogram(
        lap_counts.filter("value IS NOT NULL"), group_cols, (25, 50, 75), groups
    )
    distinct_counts = (
        lap_counts.filter("value IS NULL")
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                drivers="count(DISTINCT driver_id)",
                seasons="count(DISTINCT lap_season)",
            )
        )
    )
    return (
        union_all([delta_stats, distinct_counts])
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                laps="max(n)",
                drivers="coalesce(max(drivers), 0)",
                seasons="coalesce(max(seasons), 0)",
            ),
            *named_columns(
                **{name: f"max({statistic})" for name, statistic in _STATISTICS.items()}
            ),
        )
    )
