"""Tests for silver loading and table maintenance, using synthetic documents, some deliberately malformed."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lapwright.operators.checks import CheckFailed, run_checks
from lapwright.silver import crosswalk, datasets, gate, loading, maintenance
from lapwright.sources.documents import read_document_files
from lapwright.sources.tables import Silver, read_table, table_path
from tests.builders import (
    make_document,
    make_envelope,
    make_lap,
    make_results_body,
    table,
    collect_sorted,
)
from tests.comparison import assert_same_rows

EVENT = {
    "event_name": "São Brás Trophy",
    "event_location": "São Brás",
    "circuit": "Ring",
}
SESSION = {
    "season": 2020,
    "session": "R",
    "event_name": " são  BRAS trophy",
    "location": "Sao Brás",
    "circuit": "RING",
    "event_date": "2020-05-01 00:00:00",
    "laps": [{"Driver": "ADA", "LapNumber": 1.0}],
}


def test_load_quarantines_invalid_records_and_rerun_overwrites_only_its_seasons(
    spark, tmp_path
):
    def load(documents):
        silver_df = loading.load(
            datasets.RESULTS,
            table(spark, "bronze_documents", documents),
            None,
            str(tmp_path),
        )
        quarantine_df = spark.read.parquet(
            table_path(f"{tmp_path}/quarantine", "race_results")
        )
        return collect_sorted(
            silver_df, "season", "round", "driver_id", "finish_position"
        ), collect_sorted(quarantine_df, "doc_id", "reason")

    rows, quarantined_rows = load(
        [
            make_document(1, "results", make_results_body("a", None, " a ", "A")),
            make_document(2, "results", make_results_body("superseded"), round=2),
            make_document(3, "results", make_results_body("cut", "off")[:-20], round=2),
            make_document(4, "results", make_results_body("b"), season=2021),
            make_document(
                5, "results", make_envelope({"Results": "none"}), season=2021, round=2
            ),
        ]
    )
    assert rows == [(2020, 1, "A", 4), (2020, 1, "a", 1), (2021, 1, "b", 1)]
    assert quarantined_rows == [
        (1, "missing_key"),
        (3, "unreadable"),
        (5, "no_records"),
    ]

    rows, quarantined_rows = load([make_document(6, "results", make_results_body("c"))])
    assert rows == [(2020, 1, "c", 1), (2021, 1, "b", 1)]
    assert quarantined_rows == [(5, "no_records")]


def test_rerun_clears_season_when_all_its_documents_are_rejected(
    spark, sample_dir, tmp_path
):
    documents_df, events_df = (
        read_table(spark, sample_dir, name)
        for name in ("bronze_documents", "expected_events")
    )
    loading.load_all(documents_df, events_df, f"{tmp_path}/used")
    silver = Silver.open(spark, f"{tmp_path}/used")
    latest_seasons = {
        name: silver.table(dataset.table).agg(F.max("season")).first()[0]
        for name, dataset in datasets.DATASETS.items()
    }
    season_filter = " OR ".join(
        f"dataset = '{name}' AND season = {season}"
        for name, season in latest_seasons.items()
    )
    malformed_df = documents_df.filter(season_filter).withColumns(
        {
            "doc_id": expr("-doc_id - 1"),
            "landed_at": expr("landed_at + INTERVAL 9 YEARS"),
            "body": lit("{"),
        }
    )

    def list_other_season_files():
        table_dirs = {
            name: tmp_path / "used" / f"{dataset.table}.parquet"
            for name, dataset in datasets.DATASETS.items()
        }
        files = (
            (name, file)
            for name, table_dir in table_dirs.items()
            for file in table_dir.glob("season=*/*")
        )
        return {
            file
            for name, file in files
            if file.parent.name != f"season={latest_seasons[name]}"
        }

    original_files = list_other_season_files()
    loading.load_all(
        malformed_df.union(documents_df.filter(season_filter)),
        events_df,
        f"{tmp_path}/used",
    )
    loading.load_all(malformed_df.union(documents_df), events_df, f"{tmp_path}/fresh")
    rerun_silver, fresh_silver = (
        Silver.open(spark, f"{tmp_path}/{name}") for name in ("used", "fresh")
    )
    for name, dataset in datasets.DATASETS.items():
        actual_df = rerun_silver.table(dataset.table)
        assert actual_df.filter(f"season = {latest_seasons[name]}").isEmpty()
        assert_same_rows(
            actual_df.toArrow(),
            fresh_silver.table(dataset.table).select(*actual_df.columns).toArrow(),
        )
    assert original_files and list_other_season_files() == original_files


def test_non_object_entry_does_not_affect_valid_entries(spark):
    results_body = make_envelope(
        {
            "Results": [
                {"Driver": {"driverId": "a"}},
                "n/a",
                {"Driver": {"driverId": "b"}},
            ]
        }
    )
    laps_body = json.dumps(
        {
            "Laps": [
                7,
                {
                    "number": 1.0,
                    "Timings": [["?"], {"driverId": "a", "time": "1:30.500"}],
                },
            ]
        }
    )
    documents_df = table(
        spark,
        "bronze_documents",
        [
            make_document(1, "results", results_body),
            make_document(2, "laps", laps_body),
        ],
    )
    assert collect_sorted(
        loading.read_entries(datasets.RESULTS, documents_df),
        "ordinal",
        "driver_id",
        "outcome",
    ) == [
        (0, "a", "written"),
        (1, None, "keyless"),
        (2, "b", "written"),
    ]
    silver_df = loading.select_silver_rows(
        datasets.LAPS, loading.read_entries(datasets.LAPS, documents_df)
    )
    assert collect_sorted(silver_df, "lap", "driver_id", "lap_time_seconds") == [
        (1, "a", 90.5)
    ]


def test_calendar_deduplication_keeps_earliest_race_date(spark):
    def make_calendar(doc_id, *dates):
        races = [
            {
                "season": "2020",
                "round": "7",
                "date": date,
                "raceName": f"listing {doc_id}",
            }
            for date in dates
        ]
        body = {
            "MRData": {
                "RaceTable": {"Races": [*races, {"season": "2020", "round": "?"}]}
            }
        }
        return make_document(doc_id, "calendar", json.dumps(body), round=doc_id)

    documents = [
        make_calendar(1, None, "2020-06-02"),
        make_calendar(2, "2020-06-01"),
        make_calendar(3, "2020-06-01"),
    ]
    entries_df = loading.read_entries(
        datasets.CALENDAR, table(spark, "bronze_documents", documents)
    )
    assert collect_sorted(
        loading.select_silver_rows(datasets.CALENDAR, entries_df), "round", "race_name"
    ) == [(7, "listing 2")]
    count_columns = "received", "keyless", "removed", "written", "duplicate_groups"
    assert collect_sorted(
        loading.build_load_report(datasets.CALENDAR, entries_df), *count_columns
    ) == [(7, 3, 3, 1, 1)]


def test_json_files_load_like_bronze_documents(spark, tmp_path):
    partition_dir = tmp_path / "dataset=results/season=2020/round=3/circuit_id=ring"
    partition_dir.mkdir(parents=True)
    (partition_dir / "notes.txt").write_text("no document")
    for age, driver in enumerate(["newer", "older"]):
        (partition_dir / f"{driver}.json").write_text(
            json.dumps(json.loads(make_results_body(driver)), indent=2)
        )
        os.utime(partition_dir / f"{driver}.json", (0, 1_700_000_000 - age))
    entries_df = loading.read_entries(
        datasets.RESULTS, read_document_files(spark, str(tmp_path))
    )
    assert collect_sorted(entries_df, "season", "round", "driver_id") == [
        (2020, 3, "newer")
    ]


def test_validation_reports_first_applicable_rejection_reason(spark, tmp_path):
    cases = [
        ({}, None),
        ({"season": 2019, "event_name": "Other"}, "season"),
        ({"event_name": None, "location": "Elsewhere"}, "event_name"),
        ({"location": "Elsewhere"}, "location"),
        ({"circuit": "Oval"}, "circuit"),
        ({"event_date": "2021-05-01"}, "event_date"),
        ({"laps": "n/a"}, "no_records"),
    ]
    documents = [
        make_document(i, "tyres", json.dumps(SESSION | overrides), round=i)
        for i, (overrides, _) in enumerate(cases)
    ]
    documents += [
        make_document(7, "tyres", "[]", round=7),
        make_document(8, "tyres", json.dumps(SESSION), season=2021),
    ]
    events_df = table(spark, "expected_events", [EVENT])
    validation_df = gate.run_validation(
        table(spark, "bronze_documents", documents), events_df, str(tmp_path)
    )
    expected_reasons = [
        *(reason for _, reason in cases),
        "unreadable",
        "no_expected_event",
    ]
    assert collect_sorted(validation_df, "doc_id", "reason") == list(
        enumerate(expected_reasons)
    )
    assert collect_sorted(
        spark.read.parquet(table_path(str(tmp_path), "accepted_documents")), "doc_id"
    ) == [(0,)]
    assert (
        spark.read.parquet(table_path(str(tmp_path), "rejected_documents")).count() == 8
    )


def test_lap_without_timings_does_not_affect_other_laps(spark):
    laps = [
        make_lap(1, "a"),
        {"number": "2", "Timings": "n/a"},
        {"number": "3"},
        None,
        make_lap("?", "a"),
        make_lap(4, "b", "a", "a"),
    ]
    documents_df = table(
        spark,
        "bronze_documents",
        [make_document(1, "laps", json.dumps({"Laps": laps}))],
    )
    assert collect_sorted(
        loading.read_entries(datasets.LAPS, documents_df),
        "lap",
        "driver_id",
        "track_position",
        "outcome",
    ) == [
        (None, "a", 1, "keyless"),
        (1, "a", 1, "written"),
        (4, "a", 2, "written"),
        (4, "a", 3, "removed"),
        (4, "b", 1, "written"),
    ]


def test_refresh_fully_replaces_incoming_races_and_is_idempotent(spark, tmp_path):
    existing_rows = [
        {"round": race, "lap": 1, "driver_id": driver}
        for race in (1, 2)
        for driver in "ab"
    ]
    documents = [
        make_document(1, "laps", json.dumps({"Laps": [make_lap(1, "c")]})),
        make_document(2, "laps", "{", round=2),
    ]
    lap_table = maintenance.lap_table(spark, str(tmp_path))
    for _ in range(2):
        maintenance.seed_laps(lap_table, table(spark, "lap_times", existing_rows))
        maintenance.refresh_laps(lap_table, table(spark, "bronze_documents", documents))
        rows = collect_sorted(lap_table.read(), "round", "driver_id", "refreshed")
        assert rows == [(1, "c", True), (2, "a", False), (2, "b", False)]


def test_merge_preserves_other_seasons_and_rejects_unpartitioned_table(spark, tmp_path):
    existing_df = table(
        spark,
        "race_results",
        [{"season": season, "driver_id": "old"} for season in (2019, 2020)],
    )
    new_documents = [
        make_document(1, "results", make_results_body("new")),
        make_document(2, "results", "{", season=2019),
    ]
    bronze_inputs = table(spark, "bronze_documents", new_documents), table(
        spark, "expected_events", []
    )
    existing_df.write.parquet(table_path(f"{tmp_path}/flat", "race_results"))
    with pytest.raises(CheckFailed, match="one folder per season"):
        maintenance.merge_documents(*bronze_inputs, f"{tmp_path}/flat")

    maintenance.write_by_season(
        Silver.of(spark, {"race_results": existing_df}), str(tmp_path), ["race_results"]
    )
    original_files = set(tmp_path.glob("race_results.parquet/season=2019/*"))
    maintenance.merge_documents(*bronze_inputs, str(tmp_path))
    assert collect_sorted(
        Silver.open(spark, str(tmp_path)).results, "season", "driver_id"
    ) == [(2019, "old"), (2020, "new")]
    assert set(tmp_path.glob("race_results.parquet/season=2019/*")) == original_files
    assert collect_sorted(
        spark.read.parquet(table_path(f"{tmp_path}/quarantine", "race_results")),
        "doc_id",
    ) == [(2,)]


def test_consolidation_rejects_duplicate_pit_stops_but_writes_other_tables(
    spark, tiny_dir, tmp_path
):
    tables = Silver.open(spark, tiny_dir).tables()
    tables["pit_stops"] = tables["pit_stops"].union(tables["pit_stops"].limit(1))
    maintenance.write_by_season(Silver.of(spark, tables), f"{tmp_path}/seasons")
    with pytest.raises(maintenance.ConsolidationFailed) as exc_info:
        maintenance.consolidate(spark, f"{tmp_path}/seasons", f"{tmp_path}/whole")
    assert list(exc_info.value.failures) == ["pit_stops"]
    assert {path.stem for path in (tmp_path / "whole").iterdir()} == set(tables) - {
        "pit_stops"
    }


def test_consolidation_matches_columns_by_name(spark, tmp_path):
    source_path = table_path(f"{tmp_path}/seasons", "race_calendar")
    spark.sql("SELECT 1L AS round, 'Old' AS race_name").write.parquet(
        f"{source_path}/season=2019"
    )
    spark.sql(
        "SELECT 'ring' AS circuit_id, 'New' AS race_name, 2L AS round"
    ).write.parquet(f"{source_path}/season=2020")
    report_df = maintenance.consolidate(
        spark, f"{tmp_path}/seasons", f"{tmp_path}/whole", "race_calendar"
    )
    assert collect_sorted(report_df) == [("race_calendar", 2, 2, 2, 0, 0)]
    consolidated_df = spark.read.parquet(
        table_path(f"{tmp_path}/whole", "race_calendar")
    )
    assert collect_sorted(consolidated_df, "season", "race_name", "circuit_id") == [
        (2019, "Old", None),
        (2020, "New", "ring"),
    ]


def test_consolidation_never_overwrites_source(spark, tmp_path):
    with pytest.raises(CheckFailed, match="source folder"):
        maintenance.consolidate(spark, str(tmp_path), f"file:{tmp_path}/other/../")


def test_strict_crosswalk_is_not_published_with_unmatched_codes(
    spark, sample, tmp_path
):
    with pytest.raises(CheckFailed, match="all_codes_matched"):
        crosswalk.publish(
            sample.tyres, sample.results, str(tmp_path), require_full_match=True
        )
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]


def test_crosswalk_checks_detect_invalid_matches(sample):
    valid_df = (
        crosswalk.build(sample.tyres, sample.results)
        .filter(crosswalk.MATCHED)
        .orderBy(*crosswalk.COLUMNS)
        .limit(1)
    )
    invalid_df = valid_df.drop("driver_id", "driver_code", "match_method").selectExpr(
        "*", "'AMBIGUOUS_NUMBER' AS match_method"
    )
    report_df = run_checks(
        crosswalk.build_checks(
            valid_df.unionByName(invalid_df, allowMissingColumns=True)
        )
    )
    assert collect_sorted(report_df, "violations") == [(1,)] * 4
