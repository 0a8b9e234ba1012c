"""Tests for physical plan properties that affect performance at scale but go unnoticed on small datasets."""

import re

import pytest

from lapwright.analysis import tyre_pace
from lapwright.analysis.study import AnalysisTables
from lapwright.gold import pace
from lapwright.gold.baselines import compute_lap_baselines
from lapwright.gold.star import StarSchema, with_entry_keys
from lapwright.operators.frames import lookup
from lapwright.runtime import materialise
from lapwright.silver.datasets import LAPS
from lapwright.silver.loading import read_entries, select_silver_rows
from lapwright.sources.tables import read_table
from tests.builders import make_large_lap_table, table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_driver_pace_uses_one_shuffle_and_no_join(sample, plan_of):
    plan = plan_of(
        pace.compute_driver_pace(
            pace.compute_lap_pace(compute_lap_baselines(sample.laps, sample.pit_stops))
        )
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    assert "race_name" not in plan


def test_lap_structs_are_built_before_collect_list(sample, plan_of):
    assert "partial_collect_list(timing#" in plan_of(
        compute_lap_baselines(sample.laps, sample.pit_stops)
    )


def extract_shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.mark.usefixtures("many_partitions")
def test_tyres_laps_and_crosswalk_are_each_shuffled_once_by_race(sample, plan_of):
    analysis = AnalysisTables(sample)
    tyre_laps_df = tyre_pace.join_tyre_laps_with_pace(
        sample, materialise(analysis.crosswalk.repartition(2)), analysis.lap_context
    )
    assert (
        extract_shuffle_keys(plan_of(tyre_pace.with_stint_lap(tyre_laps_df)))
        == ["season, round"] * 3
    )


@pytest.mark.usefixtures("many_partitions")
def test_entry_key_join_shuffles_only_by_race(sample, plan_of):
    keyed_df = with_entry_keys(
        *StarSchema(sample).build("paced_laps", "keyed_lap_entries").values()
    )
    assert extract_shuffle_keys(plan_of(keyed_df)) == ["season, round"] * 2


def test_star_schema_does_not_reshuffle_laps_for_pace(sample, plan_of):
    star = StarSchema(sample)
    assert "Exchange" not in plan_of(star.entry_pace) + plan_of(star.fact_laps)


def test_partition_count_scales_beyond_session_default_for_large_lap_tables(
    spark, monkeypatch
):
    monkeypatch.setattr("lapwright.gold.baselines.LAPS_PER_TASK", 1000)
    assert (
        compute_lap_baselines(
            make_large_lap_table(spark), table(spark, "pit_stops", [])
        ).rdd.getNumPartitions()
        == 20
    )


def test_oversized_races_are_split_off_before_shuffle_by_race(sample, plan_of):
    plan = plan_of(
        compute_lap_baselines(sample.laps, sample.pit_stops, max_group_rows=1000)
    )
    race_shuffle_pos = re.search(
        r"Exchange hashpartitioning\(season#\d+, round#\d+L, \d", plan
    ).start()
    lap_shuffle_pos = re.search(
        r"Exchange hashpartitioning\(season#\d+, round#\d+L, lap#", plan
    ).start()
    assert (
        race_shuffle_pos
        < plan.index("LeftAnti")
        < lap_shuffle_pos
        < plan.index("LeftSemi")
    )


def test_lap_load_parses_and_shuffles_documents_once(spark, sample_dir, plan_of):
    plan = plan_of(
        select_silver_rows(
            LAPS, read_entries(LAPS, read_table(spark, sample_dir, "bronze_documents"))
        )
    )
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("many_partitions")
def test_lookup_uses_skew_join_for_hot_key(spark, configure, plan_of):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "10k" for setting in size_settings})
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id % 1000, -1) AS race"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("race").count(), ["race"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_season_filter_is_pushed_down_to_scan(sample, plan_of):
    assert "PushedFilters: [In(season" in plan_of(sample.in_seasons([2019, 2020]).laps)
