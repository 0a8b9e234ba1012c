"""End-to-end tests of the multi-stage pipelines, run through the CLI."""

import pytest

from lapwright.catalog import QUERIES
from lapwright.cli import main
from lapwright.gold import publishing
from lapwright.operators.checks import CheckFailed
from lapwright.plans import queries, win_model
from lapwright.plans.analysis_report import SECTIONS
from lapwright.sources.tables import table_path
from tests.builders import collect_sorted
from tests.comparison import ExpectedResults, assert_same_rows

CENTRAL_FACT_SQL = """SELECT season, round, driver_id, fact.* FROM gold_fact_driver_race fact
    JOIN gold_dim_race USING (race_key) JOIN gold_dim_driver USING (driver_key)"""


def run(command, *args, **paths):
    return main([command, *args, *(f"--{name}={path}" for name, path in paths.items())])


@pytest.fixture(scope="module")
def expected_from_bronze(sample_dir):
    return ExpectedResults.from_documents(sample_dir)


def query_central_fact(expected):
    for name in ("gold_fact_driver_race", "gold_dim_race", "gold_dim_driver"):
        assert expected[name].num_rows
    return expected.query(CENTRAL_FACT_SQL)


def test_restarted_pipeline_builds_same_star_schema(
    spark, sample_dir, expected_from_bronze, tmp_path
):
    for stage in ("silver", "gold"):
        assert run("build", "--start-at", stage, inputs=sample_dir, lake=tmp_path) == 0
        for name, df in publishing.read_tables(spark, f"{tmp_path}/gold").items():
            assert_same_rows(df.toArrow(), expected_from_bronze[f"gold_{name}"])


def test_pipeline_returns_central_fact_with_natural_keys(spark, tiny_dir):
    actual_df = QUERIES["bronze_to_gold_run"](spark, tiny_dir)
    assert_same_rows(
        actual_df.toArrow(),
        query_central_fact(ExpectedResults.from_documents(tiny_dir)),
    )


def test_refresh_reports_new_rows_and_pace_changes(spark, sample_dir, expected):
    expected_merged = ExpectedResults.from_documents(sample_dir, merged=True)
    expected_merged.database.register("earlier", query_central_fact(expected))
    expected_merged.database.register("later", query_central_fact(expected_merged))
    expected_rows = expected_merged.query(
        """SELECT later.*, earlier.race_key IS NULL AS is_new, earlier.pace_pct AS previous_pace_pct,
        earlier.available_laps AS previous_available_laps
        FROM later LEFT JOIN earlier USING (season, round, driver_id)"""
    )
    actual_df = QUERIES["gold_refresh_run"](spark, sample_dir)
    assert_same_rows(actual_df.toArrow(), expected_rows)
    assert (
        not actual_df.filter("is_new").isEmpty()
        and not actual_df.filter("pace_pct != previous_pace_pct").isEmpty()
    )


def test_repeated_refresh_matches_full_rebuild_from_merged_tables(
    spark, tiny_dir, tmp_path
):
    expected_merged = ExpectedResults.from_documents(tiny_dir, merged=True)
    assert run("adopt", silver=tiny_dir, lake=tmp_path) == 0
    for _ in range(2):
        assert run("refresh", inputs=tiny_dir, lake=tmp_path) == 0
    for name, df in publishing.read_tables(spark, f"{tmp_path}/gold").items():
        assert_same_rows(df.toArrow(), expected_merged[f"gold_{name}"])


def test_saved_model_reproduces_holdout_predictions(spark, tiny_dir, tmp_path):
    assert run("gold", silver=tiny_dir, output=tmp_path / "gold") == 0
    assert run("compare", "--name", "a", gold=tmp_path / "gold", output=tmp_path) == 0
    assert (
        spark.read.csv(f"{tmp_path}/driver_vs_race_winner.csv", header=True).count() > 0
    )
    assert run("train", gold=tmp_path / "gold", output=tmp_path) == 0
    assert (
        run(
            "predict",
            "--seasons",
            "2025",
            model=tmp_path / "model",
            gold=tmp_path / "gold",
            output=tmp_path,
        )
        == 0
    )

    def read_report(name):
        return spark.read.csv(f"{tmp_path}/{name}.csv", header=True, inferSchema=True)

    columns = "grid", "won", "probability", "race_rank"
    predictions = collect_sorted(read_report("predictions"), *columns)
    assert predictions and predictions == collect_sorted(
        read_report("reports/holdout_predictions").filter("season = 2025"), *columns
    )
    assert collect_sorted(
        read_report("reports/holdout_roc_curve"), "min(tpr)", "max(tpr)", "max(fpr)"
    ) == [(0, 1, 1)]
    assert (
        read_report("reports/{initial,tuned,final}_metrics")
        .filter("fit_seconds * predict_seconds > 0")
        .count()
        == 7
    )

    scoring_df = win_model.build_scoring_dataset(
        publishing.read_tables(spark, f"{tmp_path}/gold"), [2025]
    )
    unlabelled_scores_df = win_model.score(
        scoring_df.drop("won"), f"{tmp_path}/model", str(tmp_path)
    )
    assert collect_sorted(unlabelled_scores_df, "probability") == sorted(
        (row[2],) for row in predictions
    )
    with pytest.raises(CheckFailed, match="missing columns: pit_count"):
        win_model.score(
            scoring_df.drop("pit_count"), f"{tmp_path}/model", str(tmp_path)
        )


def test_loaded_tables_can_be_consolidated(spark, tiny_dir, tmp_path):
    expected = ExpectedResults(tiny_dir)
    assert run("load", "--datasets", "laps", inputs=tiny_dir, lake=tmp_path) == 0
    assert (
        run(
            "consolidate",
            "--dataset",
            "lap_times",
            silver=tmp_path / "silver",
            output=tmp_path,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(table_path(str(tmp_path), "lap_times")).toArrow(),
        expected["silver_laps"],
    )
