"""Tests for gold-layer pace rules, their query plans and table publishing."""

import pyarrow as pa
import pytest

from lapwright.analysis.pace import lap_context
from lapwright.gold import pace, publishing
from lapwright.gold.baselines import compute_lap_baselines
from lapwright.gold.star import TABLES, StarSchema, with_entry_keys
from lapwright.operators.checks import CheckFailed, run_checks
from lapwright.sources.tables import Silver
from tests import awkward_tables
from tests.builders import table, collect_sorted
from tests.comparison import assert_same_rows

# Maps each check to the table to corrupt and the values to override in one row (None duplicates the row instead).
CORRUPTION_CASES = {
    "dim_race_unique": ("dim_race", None),
    "dim_driver_unique": ("dim_driver", None),
    "dim_team_unique": ("dim_team", None),
    "weather_key_unique": ("fact_weather", None),
    "driver_race_grain": ("fact_driver_race", None),
    "laps_grain": ("fact_laps", None),
    "pit_grain": ("fact_pit_stops", None),
    "stint_grain": ("fact_stints", None),
    "driver_race_fk_race": ("fact_driver_race", {"race_key": -1}),
    "driver_race_fk_driver": ("fact_driver_race", {"driver_key": -1}),
    "laps_fk_race": ("fact_laps", {"race_key": -1}),
    "laps_fk_driver": ("fact_laps", {"driver_key": -1}),
    "pit_classification": (
        "fact_pit_stops",
        {"duration_seconds": 60.0, "extreme": True},
    ),
    "pit_classification_extreme": (
        "fact_pit_stops",
        {"duration_seconds": 60.5, "extreme": None},
    ),
    "pace_bounds": ("fact_driver_race", {"pace_coverage_pct": 100.5}),
    "pace_count": ("fact_driver_race", {"analysed_laps": 3, "available_laps": 2}),
    "stint_consistency": ("stints", {"compounds_recorded": 2}),
}


@pytest.fixture(scope="module")
def sound_tables(spark, tiny_dir):
    tables = StarSchema(Silver.open(spark, tiny_dir)).build(*TABLES, "stints")
    return tables | {"stints": tables["stints"].filter("compounds_recorded <= 1")}


@pytest.mark.parametrize("check", CORRUPTION_CASES)
def test_corrupted_table_fails_only_the_targeted_check(spark, sound_tables, check):
    table_name, overrides = CORRUPTION_CASES[check]
    valid_table = sound_tables[table_name].toArrow()
    first_row, *other_rows = valid_table.to_pylist()
    rows = (
        [first_row | overrides, *other_rows]
        if overrides
        else [first_row, first_row, *other_rows]
    )
    schema = pa.schema([field.with_nullable(True) for field in valid_table.schema])
    tables = sound_tables | {
        table_name: spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    }
    violations = dict(
        collect_sorted(
            run_checks(publishing.build_star_checks(tables, tables["stints"])),
            "check_name",
            "violations",
        )
    )
    assert violations == dict.fromkeys(CORRUPTION_CASES, 0) | {check: 1}


def test_lap_keys_are_unchanged_when_race_exceeds_entry_limit(sample):
    laps, entries = StarSchema(sample).build("paced_laps", "keyed_lap_entries").values()
    entry_counts = sorted(
        count
        for (count,) in collect_sorted(entries.groupBy("race_key").count(), "count")
    )
    assert entry_counts[0] < entry_counts[-1]
    assert_same_rows(
        with_entry_keys(laps, entries, entry_counts[-1] - 1).toArrow(),
        with_entry_keys(laps, entries).toArrow(),
    )


@pytest.mark.usefixtures("many_partitions")
def test_facts_are_unchanged_when_skewed_driver_and_team_keys_are_split(
    sample, expected
):
    star = StarSchema(sample, max_key_rows=5)
    assert star.hot_drivers.parts and star.hot_teams.parts
    for name, df in star.build(
        "fact_driver_race", "fact_laps", "fact_pit_stops", "fact_stints"
    ).items():
        assert_same_rows(df.toArrow(), expected[f"gold_{name}"])


def test_pace_comparison_excludes_pit_laps_and_stoppages(spark):
    lap_times = {
        1: (90.0, 100.0, 130.0),
        2: (90.0, 90.0, None),
        3: (400.0, 400.0, 400.0),
        4: (None, None, None),
    }
    laps = [
        {"lap": lap_number, "driver_id": driver, "lap_time_seconds": time}
        for lap_number, driver_times in lap_times.items()
        for driver, time in zip("abc", driver_times)
    ]
    stops = [{"driver_id": "c", "lap": 1, "stop": stop} for stop in (1, 2)] + [
        {"driver_id": "a", "stop": 1}
    ]
    baselines = compute_lap_baselines(
        table(spark, "lap_times", laps), table(spark, "pit_stops", stops)
    )

    columns = "lap", "collective_event", "comparable"
    assert collect_sorted(
        pace.compute_lap_pace(baselines).filter("driver_id = 'a'"),
        *columns,
        "pace_delta_pct",
    ) == [
        (1, False, True, pytest.approx(100 * (90 / 95 - 1))),
        (2, False, True, 0),
        (3, True, False, None),
        (4, None, None, None),
    ]
    assert collect_sorted(
        lap_context(baselines).filter("driver_id = 'a' AND lap = 4"), *columns
    ) == [(4, False, True)]
    counts = collect_sorted(
        pace.compute_driver_pace(pace.compute_lap_pace(baselines)),
        "driver_id",
        "analysed_laps",
        "available_laps",
    )
    assert counts == [("a", 2, 4), ("b", 2, 4), ("c", 0, 4)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("limit", [225, 8], ids=["oversized races", "oversized fields"])
def test_lap_baselines_are_unchanged_when_oversized_groups_are_split(
    spark, sample, tmp_path, limit
):
    for silver in (sample, Silver.open(spark, awkward_tables.write(str(tmp_path)))):
        split_df = compute_lap_baselines(
            silver.laps, silver.pit_stops, max_group_rows=limit
        )
        assert_same_rows(
            split_df.toArrow(),
            compute_lap_baselines(silver.laps, silver.pit_stops).toArrow(),
        )


def test_publish_writes_all_tables_or_none(sample, expected, tmp_path):
    published = publishing.publish(
        StarSchema(sample), str(tmp_path), publishing.DEFAULT_WARNING_CHECKS
    )
    assert {path.stem for path in tmp_path.iterdir()} == {
        f"gold_{name}" for name in TABLES
    }
    for name, df in published.items():
        assert_same_rows(df.toArrow(), expected[f"gold_{name}"])
        assert all(file.endswith(".zstd.parquet") for file in df.inputFiles())

    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(CheckFailed, match="stint_consistency"):
        publishing.publish(StarSchema(sample), str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == files_before


def test_duplicate_silver_rows_fail_grain_checks(spark, tiny_dir, tmp_path):
    duplicated_tables = {
        name: df.union(df) for name, df in Silver.open(spark, tiny_dir).tables().items()
    }
    with pytest.raises(CheckFailed, match="driver_race_grain.*laps_grain.*pit_grain"):
        publishing.publish(
            StarSchema(Silver.of(spark, duplicated_tables)),
            str(tmp_path),
            publishing.DEFAULT_WARNING_CHECKS,
        )
    assert not any(tmp_path.iterdir())
