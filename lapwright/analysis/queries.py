"""Query entry points for the analyses. Each takes a SparkSession and a directory of silver tables."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.analysis import (
    combined,
    pace,
    pit_stops,
    scenarios,
    tyre_pace,
    tyres,
    weather,
    winners,
)
from lapwright.analysis.study import AnalysisTables
from lapwright.domain import ENTRY_KEY, ENTRY_SURROGATE_KEYS
from lapwright.gold.star import StarSchema, measured_results
from lapwright.ml import dataset
from lapwright.runtime import materialise, materialise_as_parquet, new_workspace_path
from lapwright.sources.files import write_report
from lapwright.sources.tables import Silver


def _load_analysis_tables(spark: SparkSession, data_dir: str) -> AnalysisTables:
    return AnalysisTables(Silver.open(spark, data_dir))


def lap_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's deltas from the race and field medians, with pit and stoppage flags."""
    return _load_analysis_tables(spark, data_dir).lap_context.drop("pace_delta_pct")


def representative_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's typical pace per race, with spread, coverage and result."""
    tables = _load_analysis_tables(spark, data_dir)
    return pace.join_pace_with_results(tables.pace, tables.silver.results)


def lap_comparability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lap times and deltas by flag and by season."""
    columns = (
        "season",
        "pit_stop",
        "collective_event",
        "comparable",
        "lap_time_seconds",
        "lap_delta_pct",
    )
    return pace.summarize_lap_comparability(
        materialise_as_parquet(
            _load_analysis_tables(spark, data_dir).lap_context.select(*columns)
        )
    )


def pace_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the laps and entries flagged by alternative stoppage thresholds and minimum sample sizes."""
    return pace.sweep_thresholds(_load_analysis_tables(spark, data_dir).lap_context)


def percentile_trimmed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lap times, deltas and stop durations per season, trimmed at their overall percentiles."""
    tables = _load_analysis_tables(spark, data_dir)
    deltas = materialise_as_parquet(
        tables.lap_context.select("season", "pace_delta_pct")
    )
    return pace.compute_trimmed_summary(
        tables.silver.laps, tables.silver.pit_stops, deltas
    )


def pit_duration_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pit-stop durations per circuit and season."""
    return pit_stops.summarize_durations_by_season(
        Silver.open(spark, data_dir).pit_stops
    )


def pit_driver_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pit-stop summary per race, joined with their result and pace."""
    tables = _load_analysis_tables(spark, data_dir)
    return pit_stops.join_stops_with_outcomes(
        tables.stops, tables.silver.results, tables.pace
    )


def pit_count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and pace by stop count."""
    tables = _load_analysis_tables(spark, data_dir)
    return pit_stops.summarize_outcomes_by_stop_count(
        tables.silver.results, tables.stops, tables.pace
    )


def extreme_pit_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extremely long stops, flagging stoppages on the same or an adjacent lap."""
    return _load_analysis_tables(spark, data_dir).extreme_stops


def extreme_pit_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each season's extremely long stops that are attributable to a stoppage."""
    return pit_stops.summarize_extreme_stop_causes(
        _load_analysis_tables(spark, data_dir).extreme_stops
    )


def stint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each recorded stint's compounds, missing laps, tyre age and driver."""
    tables = _load_analysis_tables(spark, data_dir)
    return tyres.audit_stints(tables.silver.tyres, tables.crosswalk)


def compound_usage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each compound's share of laps, per season and overall."""
    return tyres.compute_compound_usage(Silver.open(spark, data_dir).tyres)


def stint_length_by_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stint lengths by compound."""
    return tyres.summarize_stint_lengths(Silver.open(spark, data_dir).tyres)


def tyre_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's sequence of compounds per race."""
    return _load_analysis_tables(spark, data_dir).strategies


def strategy_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each tyre strategy per season."""
    return tyres.compute_strategy_frequency(
        _load_analysis_tables(spark, data_dir).strategies
    )


def compound_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the field's pace by compound, per season and overall."""
    return tyre_pace.summarize_pace_by_compound(
        _load_analysis_tables(spark, data_dir).tyre_laps
    )


def tyre_age_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the field's pace by compound and tyre age, per season and overall."""
    return tyre_pace.summarize_pace_by_tyre_age(
        _load_analysis_tables(spark, data_dir).tyre_laps
    )


def stint_phase_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the field's pace for each third of a stint, per dry compound."""
    return tyre_pace.summarize_pace_by_stint_phase(
        _load_analysis_tables(spark, data_dir).tyre_laps
    )


def stint_lap_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drivers' pace relative to the field by compound and stint lap."""
    tables = _load_analysis_tables(spark, data_dir)
    tyre_laps = tyre_pace.join_tyre_laps_with_pace(
        tables.silver, tables.crosswalk, tables.lap_context, "lap_delta_pct"
    )
    return tyre_pace.summarize_pace_by_stint_lap(tyre_laps)


def weather_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather readings per session."""
    return weather.summarize_by_session(Silver.open(spark, data_dir).weather)


def weather_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each weather measure."""
    return weather.distribution(Silver.open(spark, data_dir).weather)


def temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between air and track temperature, per race and overall."""
    return weather.compute_temperature_correlation(Silver.open(spark, data_dir).weather)


def rain_and_wet_tyres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's percentage of readings with rain and of laps on wet-weather tyres."""
    return _load_analysis_tables(spark, data_dir).conditions


def lap_weather_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weather at the end of every lap."""
    silver = Silver.open(spark, data_dir)
    return weather.estimate_lap_weather(silver.laps, silver.weather)


def combined_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join results, pace, stops, tyres and weather into one row per driver and race."""
    return _load_analysis_tables(spark, data_dir).base


def race_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's median grid position, positions gained, pace and stop count, with its weather."""
    return combined.summarize_race_context(_load_analysis_tables(spark, data_dir).base)


def performance_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate grid, pace and pit-stop metrics with the result, with and without small lap samples."""
    return combined.compute_performance_correlations(
        _load_analysis_tables(spark, data_dir).base
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlations among grid, pace, stops, stints and finishing position."""
    return combined.compute_spearman_matrix(_load_analysis_tables(spark, data_dir).base)


def finish_association_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factors within each circuit by strength of correlation with finishing position."""
    return combined.rank_factors_by_correlation(
        _load_analysis_tables(spark, data_dir).base
    )


def driver_vs_race_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver with the winner of the same race, and also write the comparison as a CSV report."""
    comparison = winners.compare_with_race_winner(
        materialise(dataset.from_silver(Silver.open(spark, data_dir)))
    )
    write_report(
        comparison, new_workspace_path(spark, "winners"), "driver_vs_race_winner"
    )
    return comparison


def driver_vs_winner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's race with the historical profile of all winners."""
    return winners.compare_with_winner_profile(
        materialise(dataset.from_silver(Silver.open(spark, data_dir)))
    )


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each driver's race from 0 to 100 on grid, pace and pit time."""
    silver = Silver.open(spark, data_dir)
    input_cols = [
        *ENTRY_KEY,
        "finish_position",
        *(factor.column for factor in scenarios.FACTORS),
    ]
    return scenarios.score_entries(
        StarSchema(silver).with_keys(
            lambda: measured_results(silver).select(*input_cols)
        ),
        ENTRY_SURROGATE_KEYS,
    )


def scenario_band_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate for each band of grid, pace and pit time."""
    return scenarios.compute_band_win_rates(
        scenarios.score_entries(
            measured_results(Silver.open(spark, data_dir)), ENTRY_KEY
        )
    )
