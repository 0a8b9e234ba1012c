"""Tests for partitioned table updates, including recovery from an interrupted write."""

import pytest

from lapwright.domain import RACE_KEY
from lapwright.operators.frames import create_literal_df
from lapwright.silver import maintenance
from lapwright.sources.partitioned import PartitionedTable
from lapwright.sources.tables import Silver
from tests.builders import make_large_lap_table, collect_sorted
from tests.effort import count_shuffled_rows

SCHEMA = "season INT, round BIGINT, note STRING"
STORED = [(2019, 1, "old"), (2020, 1, "old"), (2020, 1, "older"), (2020, 2, "old")]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/notes", SCHEMA)
    table.replace_partitions(create_literal_df(spark, STORED, SCHEMA))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert (
        collect_sorted(PartitionedTable(spark, f"{tmp_path}/none", SCHEMA).read()) == []
    )


def test_replace_groups_preserves_other_groups_and_partitions(spark, table, tmp_path):
    original_files = sorted((tmp_path / "notes/season=2019").iterdir())
    for _ in range(2):
        table.replace_groups(
            create_literal_df(spark, [(2020, 1, "new"), (2021, 1, "new")], SCHEMA),
            RACE_KEY,
        )
        assert collect_sorted(table.read()) == [
            (2019, 1, "old"),
            (2020, 1, "new"),
            (2020, 2, "old"),
            (2021, 1, "new"),
        ]
    assert sorted((tmp_path / "notes/season=2019").iterdir()) == original_files


def test_groups_without_new_rows_are_deleted_even_if_partition_becomes_empty(
    spark, table
):
    groups_df = create_literal_df(spark, [(2019, 1, None), (2020, 1, None)], SCHEMA)
    table.replace_groups(groups_df.limit(0), RACE_KEY, groups_df)
    assert collect_sorted(table.read()) == [(2020, 2, "old")]


def test_interrupted_overwrite_recovers_without_data_loss(
    spark, table, tmp_path, monkeypatch
):
    original_write = table._write

    def truncate_partition_and_fail(rows, path, *args, **kwargs):
        if path != table.folder.path:
            return original_write(rows, path, *args, **kwargs)
        rows.limit(0).drop("season").write.parquet(
            f"{path}/season=2020", mode="overwrite"
        )
        raise InterruptedError

    updates_df = create_literal_df(spark, [(2020, 1, "new")], SCHEMA)
    monkeypatch.setattr(table, "_write", truncate_partition_and_fail)
    with pytest.raises(InterruptedError):
        table.replace_groups(updates_df, RACE_KEY)
    assert collect_sorted(table.read()) == [(2019, 1, "old")]

    reopened_table = PartitionedTable(spark, f"{tmp_path}/notes", SCHEMA)
    reopened_table.replace_groups(updates_df, RACE_KEY)
    assert collect_sorted(reopened_table.read()) == [
        (2019, 1, "old"),
        (2020, 1, "new"),
        (2020, 2, "old"),
    ]


def test_write_by_season_and_consolidation_do_not_shuffle_laps(spark, tmp_path):
    def write_and_consolidate():
        maintenance.write_by_season(
            Silver.of(spark, {"lap_times": make_large_lap_table(spark)}),
            f"{tmp_path}/in",
            ["lap_times"],
        )
        report_df = maintenance.consolidate(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", "lap_times"
        )
        assert collect_sorted(report_df) == [("lap_times", 2, 20_000, 20_000, 0, 0)]

    original_conf = spark.conf.getAll
    assert count_shuffled_rows(spark, write_and_consolidate) < 2000
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("many_partitions")
def test_replacing_race_does_not_shuffle_season_partition(spark, tmp_path):
    laps_df = make_large_lap_table(spark)
    table = PartitionedTable(spark, f"{tmp_path}/laps", laps_df.schema)
    table.replace_partitions(laps_df)
    assert (
        count_shuffled_rows(
            spark,
            lambda: table.replace_groups(
                laps_df.filter("round = 3 AND lap < 10"), RACE_KEY
            ),
        )
        < 100
    )
    assert collect_sorted(table.read()) == collect_sorted(
        laps_df.filter("round != 3 OR lap < 10")
    )


def test_first_write_skips_stale_partition_lookup(spark, tmp_path):
    scope_df = spark.range(6).selectExpr("int(2020 + id % 3) AS season", "id AS round")
    table = PartitionedTable(spark, f"{tmp_path}/table", scope_df.schema)
    assert (
        count_shuffled_rows(
            spark,
            lambda: table.replace_partitions(scope_df.filter("round < 2"), scope_df),
        )
        == 0
    )
    assert collect_sorted(table.read()) == [(2020, 0), (2021, 1)]
    table.replace_partitions(scope_df.filter("round = 3"), scope_df)
    assert collect_sorted(table.read()) == [(2020, 3)]
