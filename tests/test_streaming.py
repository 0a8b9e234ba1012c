"""Tests that each streaming job's final output matches its SQL definition, regardless of arrival order or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapwright.sources.partitioned import BLOCK_SETTING
from lapwright.sources.tables import table_path
from lapwright.streaming import batches, driver_pace, lap_pages, page_progress, results
from tests.builders import make_document, make_results_body, table, collect_sorted
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("job", "source", "definition"),
    [
        (lap_pages, "api_pages", "stream_lap_pages"),
        (page_progress, "api_pages", "stream_page_progress"),
        (results, "bronze_documents", "stream_results_upsert"),
        (driver_pace, "lap_times", "stream_driver_pace"),
    ],
)
def test_job_handles_out_of_order_data_and_batch_replay(
    spark, sample_dir, sample, expected, tmp_path, monkeypatch, job, source, definition
):
    source_table = pq.read_table(table_path(sample_dir, source))
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(source_table)), 3)
    ):
        pq.write_table(source_table.take(row_indices), inbox_dir / f"{i}.parquet")

    original_apply_batch = job.apply_batch
    applied_batch_ids = []

    def fail_once_before_commit(batch, batch_id, **kwargs):
        original_apply_batch(batch, batch_id, **kwargs)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise InterruptedError

    def run_stream():
        static_inputs = [sample.pit_stops] if job is driver_pace else []
        job.start(
            batches.read_inbox(spark, str(inbox_dir), source, 1),
            *static_inputs,
            str(tmp_path),
        ).awaitTermination()

    monkeypatch.setattr(job, "apply_batch", fail_once_before_commit)
    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert applied_batch_ids == [0, 1, 1, 2]
    assert_same_rows(job.read(spark, str(tmp_path)).toArrow(), expected[definition])


def test_single_race_batch_rewrites_one_block_per_table(spark, configure, tmp_path):
    def process_batch(batch_id, races):
        laps = [
            {"round": race, "lap": batch_id, "driver_id": "a", "lap_time_seconds": 90.0}
            for race in races
        ]
        driver_pace.apply_batch(
            table(spark, "lap_times", laps),
            batch_id,
            table(spark, "pit_stops", []),
            str(tmp_path),
        )
        return set(tmp_path.glob("*.parquet/season=*/**/*.parquet"))

    configure({BLOCK_SETTING: 5})
    files_before = process_batch(0, range(50))
    configure({BLOCK_SETTING: 1000})
    for batch_id in (1, 2, 2):
        files_after = process_batch(batch_id, [12])
    assert len(files_before) == len(files_after) == 2 * 10
    assert [file.parent.name for file in files_before - files_after] == [
        "block=2",
        "block=2",
    ]
    laps_per_race = dict(
        collect_sorted(
            driver_pace.read(spark, str(tmp_path)), "round", "available_laps"
        )
    )
    assert laps_per_race == dict.fromkeys(range(50), 1) | {12: 3}


def test_large_first_batch_increases_block_size_and_later_batches_reuse_it(
    spark, tmp_path
):
    for batch_id, races in enumerate([range(0, 2048, 16), [32]]):
        laps = [
            {"round": race, "lap": batch_id, "driver_id": "a", "lap_time_seconds": 90.0}
            for race in races
        ]
        driver_pace.apply_batch(
            table(spark, "lap_times", laps),
            batch_id,
            table(spark, "pit_stops", []),
            str(tmp_path),
        )
        assert len(list(tmp_path.glob("*.parquet/season=*/block=*"))) == 2 * 64
    laps_per_race = dict(
        collect_sorted(
            driver_pace.read(spark, str(tmp_path)), "round", "available_laps"
        )
    )
    assert laps_per_race == dict.fromkeys(range(0, 2048, 16), 1) | {32: 2}


def test_batch_race_range_is_pushed_down_to_pit_stop_scan(spark, sample, capsys):
    laps_df = table(spark, "lap_times", [{"round": 3}, {"round": 5}])
    driver_pace.filter_stops_to_races(laps_df, sample.pit_stops).explain("formatted")
    assert (
        "EqualTo(season,2020), GreaterThanOrEqual(round,3), LessThanOrEqual(round,5)"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_uses_multiple_batches_and_copies_table_only_if_too_few_files(
    spark, sample, tmp_path, files
):
    sample.pit_stops.repartition(files).write.parquet(
        table_path(str(tmp_path), "pit_stops")
    )
    stream_df = batches.replay_table(
        spark, str(tmp_path), "pit_stops", f"{tmp_path}/inbox"
    )
    batch_sizes = []
    batches.start(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{tmp_path}/progress",
        None,
    ).awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == sample.pit_stops.count()
    assert (tmp_path / "inbox").exists() == (files == 1)


def test_upsert_replaces_race_only_with_newer_parseable_document(spark, tmp_path):
    def process_batch(batch_id, doc_id, body):
        documents_df = table(
            spark, "bronze_documents", [make_document(doc_id, "results", body)]
        )
        results.apply_batch(documents_df, batch_id, str(tmp_path))
        return [
            driver
            for (driver,) in collect_sorted(
                results.read(spark, str(tmp_path)), "driver_id"
            )
        ]

    # The documents are synthetic; one is deliberately truncated.
    assert process_batch(0, 2, make_results_body("a", "b")) == ["a", "b"]
    assert process_batch(1, 9, make_results_body("c")[:-5]) == ["a", "b"]
    assert process_batch(2, 3, make_results_body("b")) == ["b"]
    assert process_batch(3, 5, make_results_body(None)) == []
    assert process_batch(4, 4, make_results_body("late")) == []
    quarantine_df = spark.read.parquet(
        table_path(f"{tmp_path}/quarantine", results.NAME)
    )
    assert collect_sorted(quarantine_df, "doc_id", "reason") == [
        (5, "missing_key"),
        (9, "unreadable"),
    ]
