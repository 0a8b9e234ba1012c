"""Tests for analysis options and validation checks. Default outputs are covered in ``test_definitions``."""

import pytest

from lapwright.analysis import combined, scenarios, tyre_pace, tyres, weather, winners
from lapwright.analysis.study import AnalysisTables
from lapwright.operators.frames import create_literal_df
from lapwright.sources.tables import Silver
from tests.builders import table, collect_sorted
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def study(spark, tiny_dir):
    return AnalysisTables(Silver.open(spark, tiny_dir))


def test_hypothetical_scenarios_are_clipped_and_banded(spark):
    rows = [(1, -9.0, 5.0), (3, -0.8, 22.5 + 1e-12), (4, None, 23.5), (30, 9.0, 59.0)]
    input_df = create_literal_df(
        spark, rows, "grid INT, pace_pct DOUBLE, pit_median_seconds DOUBLE"
    )
    assert collect_sorted(
        scenarios.score(input_df),
        "grid",
        "round(score, 2)",
        "grid_band",
        "pace_band",
        "pit_band",
    ) == [
        (1, 100, 1, 1, 1),
        (3, 74.09, 1, 2, 1),
        (4, None, 2, None, 3),
        (30, 0, 5, 5, 4),
    ]


def test_name_filter_is_case_insensitive_and_preserves_race_winners(spark, expected):
    dataset = spark.createDataFrame(expected["model_dataset"])
    assert expected["driver_vs_race_winner"].num_rows
    expected_rows = expected.query(
        "FROM driver_vs_race_winner SEMI JOIN (FROM gold_dim_driver WHERE full_name ILIKE '%el%') USING (driver_key)"
    )
    assert expected_rows.num_rows
    assert_same_rows(
        winners.compare_with_race_winner(dataset, "eL").toArrow(), expected_rows
    )


def test_combined_dataset_rejects_duplicate_join_keys(study):
    duplicated_stops = study.stops.union(study.stops)
    with pytest.raises(Exception, match="stops has more than one row"):
        combined.build_combined_dataset(
            study.silver.results,
            study.pace,
            duplicated_stops,
            study.strategies,
            study.conditions,
        ).collect()


def test_stint_audit_rejects_duplicate_crosswalk_keys(study):
    with pytest.raises(Exception, match="the crosswalk has more than one row"):
        tyres.audit_stints(
            study.silver.tyres, study.crosswalk.union(study.crosswalk)
        ).collect()


@pytest.mark.usefixtures("many_partitions")
def test_tyre_lap_join_is_unchanged_when_oversized_race_is_split(study):
    sources = study.silver, study.crosswalk, study.lap_context
    max_race_rows = (
        study.silver.laps.groupBy("season", "round")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )
    split_df = tyre_pace.join_tyre_laps_with_pace(
        *sources, max_group_rows=max_race_rows - 1
    )
    assert_same_rows(
        split_df.toArrow(), tyre_pace.join_tyre_laps_with_pace(*sources).toArrow()
    )


def test_null_track_temperatures_still_return_overall_correlation_row(spark):
    readings = table(
        spark, "weather_readings", [{"air_temp": 20.0}, {"air_temp": 21.0}]
    )
    assert collect_sorted(weather.compute_temperature_correlation(readings)) == [
        (None, None, 0, None, None)
    ]
