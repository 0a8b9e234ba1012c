"""Refresh the whole historical analysis: every quality, result, pace, pit, tyre, weather and statistics table."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from lapwright.analysis import (
    combined,
    extremes,
    lap_times,
    pace,
    pit_stops,
    results,
    tyre_pace,
    tyres,
    weather,
)
from lapwright.analysis.study import AnalysisTables
from lapwright.operators.frames import create_literal_df
from lapwright.quality import gaps, profiles, reconciliation
from lapwright.runtime import run_concurrently, materialise, materialise_in_place
from lapwright.silver import crosswalk
from lapwright.sources.files import write_table
from lapwright.sources.tables import LOGICAL_KEYS, Silver, table_path

SECTIONS: dict[str, dict[str, Callable[[AnalysisTables], DataFrame]]] = {
    "quality": {
        "table_coverage": lambda t: profiles.table_coverage(t.silver.tables()),
        "null_profile": lambda t: profiles.null_profile(t.silver.tables()),
        "duplicate_keys": lambda t: profiles.duplicate_keys(
            t.silver.tables(), LOGICAL_KEYS
        ),
        "orphans": lambda t: gaps.referential_integrity(t.silver, t.crosswalk),
        "missing_times_by_status": lambda t: gaps.missing_times_by_status(
            t.silver.results
        ),
        "gaps_by_season": lambda t: gaps.gaps_by_season(t.silver),
        "missing_laps": lambda t: gaps.missing_laps(t.silver.results, t.silver.laps),
        "crosswalk_coverage": lambda t: crosswalk.coverage(
            t.silver.tyres, t.silver.results
        ),
        "tyre_lap_reconciliation": lambda t: reconciliation.tyres_against_laps(
            t.silver, t.crosswalk
        ),
    },
    "results": {
        "race_overview": lambda t: results.race_overview(t.silver.results),
        "driver_podiums": lambda t: results.driver_podiums(t.silver.results),
        "winner_grid_shares": lambda t: results.winner_grid_shares(t.silver.results),
        "position_movement": lambda t: results.position_movement(t.silver.results),
    },
    "pace": {
        "lap_time_distribution": lambda t: lap_times.distribution(t.silver.laps),
        "lap_time_bands": lambda t: lap_times.time_bands(t.silver.laps),
        "slow_laps_by_season": lambda t: lap_times.slow_laps_by_season(t.silver.laps),
        "collective_slow_laps": lambda t: lap_times.collective_slow_laps(t.silver.laps),
        "trimmed_summary": lambda t: pace.compute_trimmed_summary(
            t.silver.laps, t.silver.pit_stops, t.lap_context
        ),
        "threshold_sweep": lambda t: pace.sweep_thresholds(t.lap_context),
        "lap_comparability": lambda t: pace.summarize_lap_comparability(t.lap_context),
        "representative_pace": lambda t: pace.join_pace_with_results(
            t.pace, t.silver.results
        ),
        "extreme_rankings": lambda t: extremes.extreme_rankings(
            t.silver, t.lap_context, t.pace
        ),
    },
    "pit_stops": {
        "durations_by_season": lambda t: pit_stops.summarize_durations_by_season(
            t.silver.pit_stops
        ),
        "stops_by_driver_race": lambda t: pit_stops.join_stops_with_outcomes(
            t.stops, t.silver.results, t.pace
        ),
        "outcomes_by_stop_count": lambda t: pit_stops.summarize_outcomes_by_stop_count(
            t.silver.results, t.stops, t.pace
        ),
        "extreme_stop_context": lambda t: t.extreme_stops,
        "extreme_stop_causes": lambda t: pit_stops.summarize_extreme_stop_causes(
            t.extreme_stops
        ),
    },
    "tyres": {
        "stint_audit": lambda t: tyres.audit_stints(t.silver.tyres, t.crosswalk),
        "compound_usage": lambda t: tyres.compute_compound_usage(t.silver.tyres),
        "stint_lengths": lambda t: tyres.summarize_stint_lengths(t.silver.tyres),
        "strategies": lambda t: t.strategies,
        "strategy_frequency": lambda t: tyres.compute_strategy_frequency(t.strategies),
        "compound_pace": lambda t: tyre_pace.summarize_pace_by_compound(t.tyre_laps),
        "tyre_age_pace": lambda t: tyre_pace.summarize_pace_by_tyre_age(t.tyre_laps),
        "stint_phase_pace": lambda t: tyre_pace.summarize_pace_by_stint_phase(
            t.tyre_laps
        ),
    },
    "weather": {
        "by_session": lambda t: weather.summarize_by_session(t.silver.weather),
        "distribution": lambda t: weather.distribution(t.silver.weather),
        "temperature_correlation": lambda t: weather.compute_temperature_correlation(
            t.silver.weather
        ),
        "rain_and_wet_tyres": lambda t: t.conditions,
    },
    "statistics": {
        "combined_base": lambda t: t.base,
        "combined_base_coverage": lambda t: profiles.column_fill(t.base),
        "race_context": lambda t: combined.summarize_race_context(t.base),
        "performance_correlations": lambda t: combined.compute_performance_correlations(
            t.base
        ),
        "spearman_matrix": lambda t: combined.compute_spearman_matrix(t.base),
        "association_ranking": lambda t: combined.rank_factors_by_correlation(t.base),
    },
}


def run(
    silver: Silver,
    folder: str,
    seasons: Collection[int] | None = None,
    sections: Collection[str] = SECTIONS,
) -> DataFrame:
    """Write the tables as Parquet, one subfolder per section, and return each table's row and column counts.

    ``seasons`` filters the input for all sections. Shared intermediate tables are computed once.
    """
    analysis_tables = AnalysisTables(
        silver if seasons is None else silver.in_seasons(seasons),
        materialise,
        materialise_in_place,
    )

    def build_and_write(section: str, name: str) -> tuple:
        written_df = write_table(
            SECTIONS[section][name](analysis_tables),
            table_path(f"{folder}/{section}", name),
        )
        return section, name, written_df.count(), len(written_df.columns)

    table_stats = run_concurrently(
        silver.spark,
        (
            partial(build_and_write, section, name)
            for section in sections
            for name in SECTIONS[section]
        ),
    )
    return create_literal_df(
        silver.spark,
        table_stats,
        "section STRING, table_name STRING, row_count BIGINT, column_count INT",
    )
