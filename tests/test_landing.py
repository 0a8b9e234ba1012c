"""Tests for landing synthetic API responses, including malformed ones, and reading back the bronze documents."""

import pytest

from lapwright.domain import SESSION_KEY
from lapwright.landing.bronze import BronzeFolder
from lapwright.landing.laps import land_laps, get_checkpoint_table
from lapwright.landing.pit_stops import land_pit_stops
from lapwright.landing.plan import landing_plan
from lapwright.landing.results import land_results
from lapwright.landing.sessions import land_sessions
from lapwright.silver import datasets
from lapwright.silver.loading import read_entries, select_silver_rows
from lapwright.sources.tables import read_table
from tests.builders import (
    make_envelope,
    make_lap,
    make_response,
    make_results_body,
    table,
    collect_sorted,
)
from tests.comparison import assert_same_rows

# Two laps for three drivers across three pages, so that both laps span a page boundary.
RESULTS = make_response(1, "results", make_results_body("a", "b", "c", laps=2))
LAP_PAGES = [
    make_response(
        10 + offset,
        "laps",
        make_envelope({"Laps": laps}, offset, 2, 6),
        page_offset=offset,
    )
    for offset, laps in {
        0: [make_lap(1, "a", "b")],
        2: [make_lap(1, "c"), make_lap(2, "a")],
        4: [make_lap(2, "b", "c")],
    }.items()
]
ALL_TIMINGS = [(lap_number, driver) for lap_number in (1, 2) for driver in "abc"]


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeFolder(spark, str(tmp_path))


def make_pit_stop_page(page_id, race, asked, stops, total, offset=None):
    entries = [
        {"driverId": "a", "stop": str(stop), "duration": "22.500"} for stop in stops
    ]
    body = make_envelope(
        {"PitStops": entries}, asked if offset is None else offset, 2, total
    )
    return make_response(page_id, "pit_stops", body, round=race, page_offset=asked)


def test_results_are_overwritten_by_corrections_but_not_failed_responses(spark, bronze):
    responses = [
        make_response(1, "results", make_results_body("a")),
        make_response(2, "results", make_results_body("a", "b")[:-9]),
        make_response(3, "results", None, http_status=None),
        make_response(4, "results", make_envelope(None), round=2),
    ]
    report = land_results(table(spark, "api_pages", responses), bronze)
    assert collect_sorted(report, "round", "status", "page_id", "results") == [
        (1, "landed", 1, 1),
        (2, "no_data", None, None),
    ]

    land_results(
        table(
            spark,
            "api_pages",
            [*responses, make_response(5, "results", make_results_body("b"))],
        ),
        bronze,
    )
    assert collect_sorted(bronze.read(), "dataset", "round", "body") == [
        ("results", 1, make_results_body("b"))
    ]


def test_lands_only_complete_pit_stop_downloads(spark, bronze):
    responses = [
        make_pit_stop_page(1, race=1, asked=2, stops=[9], total=3),
        make_pit_stop_page(2, race=1, asked=2, stops=[3], total=3),
        make_pit_stop_page(3, race=1, asked=0, stops=[1, 2], total=3),
        make_pit_stop_page(4, race=1, asked=1, stops=[2, 3], total=3),
        make_pit_stop_page(5, race=2, asked=0, stops=[1, 2], total=5),
        make_pit_stop_page(6, race=2, asked=4, stops=[5], total=5),
        make_pit_stop_page(7, race=3, asked=0, stops=[1, 2], total=5),
        make_pit_stop_page(8, race=3, asked=2, stops=[1, 2], total=5, offset=0),
        make_pit_stop_page(9, race=4, asked=0, stops=[1], total=2),
        make_pit_stop_page(10, race=5, asked=0, stops=[1], total="many"),
    ]
    report = land_pit_stops(table(spark, "api_pages", responses + responses), bronze)
    assert collect_sorted(report.drop("season")) == [
        (1, "complete", 2, 3, 3, None),
        (2, "interrupted", 1, 2, 5, 2),
        (3, "stalled", 2, 4, 5, None),
        (4, "count_mismatch", 1, 1, 2, None),
        (5, "interrupted", 0, 0, None, 0),
    ]
    stops = read_entries(datasets.PIT_STOPS, bronze.read())
    assert collect_sorted(stops, "round", "ordinal", "stop", "circuit_id") == [
        (1, i, i + 1, "ring") for i in range(3)
    ]


@pytest.mark.parametrize(
    "later_log", [LAP_PAGES[2:], LAP_PAGES[1:], [RESULTS, *LAP_PAGES]], ids=len
)
def test_laps_resume_from_checkpoint_without_duplicates(spark, bronze, later_log):
    def land_batch(responses):
        report = land_laps(table(spark, "api_pages", responses), bronze.read(), bronze)
        return collect_sorted(report, "status", "timings", "next_offset")

    assert land_batch([RESULTS, *LAP_PAGES[:2]]) == [("interrupted", 4, 4)]
    assert collect_sorted(get_checkpoint_table(bronze).read(), "resume_offset") == [
        (4,)
    ]
    assert bronze.read().isEmpty()

    assert land_batch(later_log) == [("complete", 6, None)]
    assert get_checkpoint_table(bronze).read().isEmpty()
    assert (
        collect_sorted(read_entries(datasets.LAPS, bronze.read()), "lap", "driver_id")
        == ALL_TIMINGS
    )


CORRECTION = make_response(
    20,
    "laps",
    make_envelope({"Laps": [make_lap(1, "a", "b", time="1:11.111")]}, 0, 2, 6),
)
WRONG_RESULTS = make_response(0, "results", make_results_body("a", laps=3))


@pytest.mark.parametrize(
    "pieces",
    [
        [[RESULTS, *LAP_PAGES[:2]], [CORRECTION, LAP_PAGES[2]]],
        [[CORRECTION, LAP_PAGES[2]], LAP_PAGES[:2], [RESULTS]],
        [[RESULTS], [WRONG_RESULTS, CORRECTION, *LAP_PAGES]],
    ],
    ids=["late correction", "results after the laps", "results before the laps"],
)
def test_incremental_load_lands_same_document_as_full_load(spark, tmp_path, pieces):
    def land_batches(dir_name, batches):
        bronze = BronzeFolder(spark, str(tmp_path / dir_name))
        for batch in batches:
            report = collect_sorted(
                land_laps(table(spark, "api_pages", batch), bronze.read(), bronze),
                "status",
            )
        assert report == [("complete",)]
        assert get_checkpoint_table(bronze).read().isEmpty()
        return collect_sorted(bronze.read(), "circuit_id", "body")

    full_load_rows = land_batches("whole", [[row for batch in pieces for row in batch]])
    assert "1:11.111" in full_load_rows[0][1]
    assert land_batches("pieces", pieces) == full_load_rows


def test_rerun_skips_already_landed_laps(spark, bronze):
    pages_df = table(spark, "api_pages", [RESULTS, *LAP_PAGES])
    statuses = [
        land_laps(pages_df, bronze.read(), bronze).first().status for _ in range(2)
    ]
    assert statuses == ["complete", "already_landed"]
    assert bronze.read().count() == 1


def test_sessions_round_trip_through_bronze_documents(
    spark, sample_dir, sample, bronze
):
    events = read_table(spark, sample_dir, "expected_events")
    landed_df = land_sessions(sample, events, bronze.read(), bronze).filter(
        "status = 'landed'"
    )
    rerun_df = land_sessions(sample, events, bronze.read(), bronze).filter(
        "status = 'landed'"
    )
    assert collect_sorted(rerun_df.select("dataset").distinct()) == [("weather",)]
    assert bronze.read().count() == landed_df.count()

    for dataset in (datasets.TYRES, datasets.WEATHER):
        source_df = sample.table(dataset.table).join(
            landed_df.filter(f"dataset = '{dataset.name}'"), SESSION_KEY, "left_semi"
        )
        columns = [
            *SESSION_KEY,
            *(
                column
                for column in dataset.entry_columns
                if column in source_df.columns
            ),
        ]
        loaded_df = select_silver_rows(
            dataset, read_entries(dataset, bronze.read(), events)
        )
        assert_same_rows(
            loaded_df.select(*columns).toArrow(), source_df.select(*columns).toArrow()
        )


def test_landing_plan_filters_by_circuit(spark, sample_dir, expected):
    full_plan = expected["landing_plan"]
    circuit = full_plan["circuit_id"].drop_null()[0].as_py()
    plan = landing_plan(read_table(spark, sample_dir, "bronze_documents"), circuit)
    assert_same_rows(
        plan.toArrow(),
        expected.query(f"FROM landing_plan WHERE circuit_id = '{circuit}'"),
    )
