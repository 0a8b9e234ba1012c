"""End-to-end win model pipeline on the published star schema: train, evaluate, save, explain and score."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapwright.domain import ENTRY_KEY, RACE_KEY
from lapwright.functions.sql import literal
from lapwright.gold.publishing import read_tables
from lapwright.ml import dataset, evaluation, exploration, reports, splitting, tuning
from lapwright.ml.features import (
    CATEGORICAL_FEATURES,
    MODEL_SEASONS,
    NUMERIC_FEATURES,
    NUMERIC_AND_RAIN_FEATURES,
    TARGET,
    TEST_SEASONS,
)
from lapwright.ml.models import FINAL_FOREST, FOREST, TUNED, UNTUNED, Candidate
from lapwright.ml.serving import WinModel
from lapwright.ml.training import Setup, Stopwatch, out_of_fold
from lapwright.operators.checks import require_columns
from lapwright.operators.frames import union_all
from lapwright.runtime import run_concurrently, materialise
from lapwright.sources.files import write_report
from lapwright.sources.tables import table_path


def run(
    spark: SparkSession,
    gold_folder: str,
    folder: str,
    test_seasons: Collection[int] = TEST_SEASONS,
    circuit_id: str | None = None,
    param_grid: Sequence[Candidate] = (),
    final: Candidate | None = FINAL_FOREST,
    setup: Setup = Setup(),
) -> DataFrame:
    """Write the datasets, reports and final model to ``folder`` and return metrics per stage and model.

    Stage 'initial' cross-validates the untuned models. Stage 'tuned' cross-validates each model's best candidate in
    ``param_grid``, or its default tuned hyperparameters if it has none. Stage 'final' scores the test seasons once,
    after model selection, using the ``final`` candidate, or the tuned random forest if ``final`` is None.

    The first two stages run concurrently because full-depth forests leave cores idle that the other fits can use.
    """
    report_folder = f"{folder}/reports"
    gold_tables = read_tables(spark, gold_folder, dataset.GOLD_SOURCES)
    dev_df, test_df = _prepare_datasets(
        dataset.from_gold(gold_tables, circuit_id=circuit_id), folder, test_seasons
    )

    def cross_validate(
        stage: str, candidates: Sequence[Candidate], numeric_features: Sequence[str]
    ) -> DataFrame:
        stopwatch = Stopwatch()
        scored_df = out_of_fold(dev_df, candidates, numeric_features, setup, stopwatch)
        reports.write_out_of_fold(scored_df, f"{report_folder}/{stage}")
        return reports.summarise_stage(
            stage, scored_df, candidates, stopwatch, report_folder
        )

    def run_tuned_stage() -> tuple[DataFrame, Candidate]:
        best_by_model = {candidate.model: candidate for candidate in TUNED}
        if param_grid:
            best_by_model |= tuning.best_candidates(
                tuning.grid_search(dev_df, f"{folder}/search", param_grid, setup=setup)
            )
        return (
            cross_validate(
                "tuned", list(best_by_model.values()), NUMERIC_AND_RAIN_FEATURES
            ),
            best_by_model[FOREST],
        )

    initial_metrics_df, (tuned_metrics_df, tuned_forest) = run_concurrently(
        spark,
        [lambda: cross_validate("initial", UNTUNED, NUMERIC_FEATURES), run_tuned_stage],
    )
    return union_all(
        [
            initial_metrics_df,
            tuned_metrics_df,
            _run_final_stage(dev_df, test_df, final or tuned_forest, setup, folder),
        ]
    )


def _prepare_datasets(
    df: DataFrame, folder: str, test_seasons: Collection[int]
) -> list[DataFrame]:
    """Write the wide dataset, its reports, the base dataset and the splits; read back the development and test sets."""
    data_folder = f"{folder}/data"
    report_folder = f"{folder}/reports"
    wide_df = dataset.publish_dataset(df, data_folder)
    run_concurrently(
        df.sparkSession,
        [
            lambda: write_report(
                exploration.coverage_by_season(wide_df),
                report_folder,
                "coverage_by_season",
            ),
            lambda: reports.explore_dataset(wide_df, report_folder),
            lambda: splitting.publish_split(
                dataset.publish_base(wide_df, data_folder), data_folder, test_seasons
            ),
        ],
    )
    return [
        df.sparkSession.read.parquet(table_path(data_folder, name))
        for name in ("development", "test")
    ]


def _run_final_stage(
    dev_df: DataFrame,
    test_df: DataFrame,
    candidate: Candidate,
    setup: Setup,
    folder: str,
) -> DataFrame:
    stopwatch = Stopwatch()
    report_folder = f"{folder}/reports"
    with stopwatch.timing(candidate.model, "fit"):
        model = WinModel.train(dev_df, candidate, setup=setup)
    with stopwatch.timing(candidate.model, "predict"):
        predictions_df = reports.predict_holdout(model, test_df)
    model.save(dev_df.sparkSession, f"{folder}/model")
    reports.explain(dev_df, report_folder, model)
    scored_df = reports.write_holdout(predictions_df, report_folder).selectExpr(
        "*", f"{literal(candidate.model)} AS model"
    )
    return reports.summarise_stage(
        "final", scored_df, [candidate], stopwatch, report_folder
    )


def build_scoring_dataset(
    gold_tables: Mapping[str, DataFrame], seasons: Collection[int] = MODEL_SEASONS
) -> DataFrame:
    """Build the model dataset from the star schema and add each row's ``driver_id``."""
    drivers_df = gold_tables["dim_driver"].select("driver_key", "driver_id")
    return dataset.from_gold(gold_tables, seasons).join(
        drivers_df, "driver_key", "left"
    )


def score(df: DataFrame, model_folder: str, folder: str) -> DataFrame:
    """Score entries with a saved model, rank each race's drivers, and write the predictions as CSV to ``folder``.

    ``df`` must have season, round, driver_id and all feature columns. Rows with null features or unknown compounds
    are kept. The target column, if present, is passed through but never used for scoring.
    """
    features = [*NUMERIC_AND_RAIN_FEATURES, *CATEGORICAL_FEATURES]
    require_columns(df, [*ENTRY_KEY, *features])
    null_count_expr = " + ".join(f"int({feature} IS NULL)" for feature in features)
    passthrough_columns = [
        *ENTRY_KEY,
        "grid",
        "pace_pct",
        *([TARGET] if TARGET in df.columns else []),
        "missing_features",
    ]
    model = WinModel.load(df.sparkSession, model_folder)
    scored_df = model.predict(
        df.selectExpr("*", f"{null_count_expr} AS missing_features"),
        passthrough_columns,
    )
    classified_df = scored_df.selectExpr("*", f"{evaluation.IS_PREDICTED} AS predicted")
    predictions_df = materialise(
        evaluation.with_race_rank(classified_df, RACE_KEY, "driver_id")
    )
    write_report(predictions_df, folder, "predictions")
    return predictions_df
