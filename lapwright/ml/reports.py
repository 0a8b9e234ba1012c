"""ML jobs that write CSV reports to a folder. Each job returns its main DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame

from lapwright.functions.sql import named_columns, over
from lapwright.ml import evaluation, exploration, interpretation
from lapwright.ml.dataset import row_checks
from lapwright.ml.features import (
    DATASET_COLUMNS,
    LEAKAGE_COLUMNS,
    NUMERIC_FEATURES,
    NUMERIC_AND_RAIN_FEATURES,
    ROW_KEY,
    TARGET,
)
from lapwright.ml.models import FINAL_FOREST, SETTINGS, TUNED, UNTUNED, Candidate
from lapwright.ml.serving import WinModel
from lapwright.ml.splitting import no_shared_race
from lapwright.ml.training import Stopwatch, out_of_fold
from lapwright.operators.checks import enforce_checks, require_columns
from lapwright.operators.frames import create_literal_df
from lapwright.runtime import run_concurrently, materialise
from lapwright.sources.files import write_report

FEATURE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "feature_redundancy": exploration.redundancy,
    "feature_win_association": exploration.win_association,
    "feature_stats_by_outcome": exploration.stats_by_outcome,
    "feature_missingness": exploration.missingness,
    "compound_win_rates": exploration.compound_win_rates,
}

_STEPS = "fit", "predict"


def _write(folder: str, reports: Mapping[str, DataFrame]) -> None:
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark, (partial(write_report, df, folder, name) for name, df in reports.items())
    )


def explore_dataset(df: DataFrame, folder: str) -> DataFrame:
    """Validate the dataset, then write its structure report and the ``FEATURE_REPORTS``."""
    require_columns(df, DATASET_COLUMNS, absent=LEAKAGE_COLUMNS)
    enforce_checks(row_checks(df))

    def build_and_write(
        name: str, build_report: Callable[[DataFrame], DataFrame]
    ) -> None:
        write_report(build_report(df), folder, name)

    report_builders = FEATURE_REPORTS | {"dataset_structure": exploration.structure}
    run_concurrently(
        df.sparkSession,
        (partial(build_and_write, *report) for report in report_builders.items()),
    )
    return exploration.structure(df)


def cross_validate(
    dev_df: DataFrame, folder: str, candidates: Sequence[Candidate] = UNTUNED
) -> DataFrame:
    """Write each candidate's out-of-fold predictions, metrics and predicted winner for every race."""
    return write_out_of_fold(out_of_fold(dev_df, candidates, NUMERIC_FEATURES), folder)


def write_out_of_fold(scored_df: DataFrame, folder: str) -> DataFrame:
    """Write the ``cross_validate`` reports from precomputed predictions."""
    predictions_df = scored_df.select(
        "model",
        ROW_KEY,
        "race_key",
        "fold",
        TARGET,
        "probability",
        "predicted",
        "correct",
    )
    reports = {
        "out_of_fold_predictions": predictions_df,
        "out_of_fold_metrics": evaluation.metrics(scored_df, ["model"]),
        "out_of_fold_race_picks": evaluation.race_picks(scored_df, ["model"]),
    }
    _write(folder, reports)
    return predictions_df


def compare_models(
    dev_df: DataFrame, folder: str, candidates: Sequence[Candidate] = UNTUNED
) -> DataFrame:
    """Write each candidate's metrics, pooled over its out-of-fold predictions."""
    comparison_df = materialise(
        evaluation.metrics(out_of_fold(dev_df, candidates, NUMERIC_FEATURES), ["model"])
    )
    write_report(comparison_df, folder, "model_comparison")
    return comparison_df


def compare_tuned_models(
    dev_df: DataFrame, folder: str, candidates: Sequence[Candidate] = TUNED
) -> DataFrame:
    """Write each candidate's pooled out-of-fold metrics using the numeric and rain features, ranked by F1."""
    metrics_df = evaluation.metrics(
        out_of_fold(dev_df, candidates, NUMERIC_AND_RAIN_FEATURES), ["model"]
    )
    comparison_df = materialise(
        metrics_df.selectExpr("*", f"rank() {over(order=['f1 DESC'])} AS f1_rank")
    )
    write_report(comparison_df, folder, "tuned_model_comparison")
    return comparison_df


def evaluate_holdout(
    dev_df: DataFrame, test_df: DataFrame, folder: str, model: WinModel | None = None
) -> DataFrame:
    """Write holdout predictions, metrics, ROC curve and predicted winners; train the final random forest by default."""
    enforce_checks([no_shared_race(dev_df, test_df)])
    model = model or WinModel.train(dev_df, FINAL_FOREST)
    return write_holdout(predict_holdout(model, test_df), folder)


def predict_holdout(model: WinModel, test_df: DataFrame) -> DataFrame:
    """Score the test set and materialize its probabilities, predicted labels and ranks within each race."""
    return materialise(
        evaluation.with_race_rank(evaluation.with_decision(model.predict(test_df)))
    )


def write_holdout(predictions_df: DataFrame, folder: str) -> DataFrame:
    """Write the ``evaluate_holdout`` reports from precomputed predictions."""
    reports = {
        "holdout_predictions": predictions_df,
        "holdout_metrics": evaluation.metrics(predictions_df),
        "holdout_roc_curve": evaluation.roc_curve(predictions_df),
        "holdout_race_picks": evaluation.race_picks(predictions_df),
    }
    _write(folder, reports)
    return predictions_df


def summarise_stage(
    stage: str,
    scored_df: DataFrame,
    candidates: Sequence[Candidate],
    stopwatch: Stopwatch,
    folder: str,
) -> DataFrame:
    """Write one row per ``model`` in ``scored_df``: hyperparameters, metrics, correctly predicted races and timings."""
    rows = [
        (
            stage,
            *astuple(candidate),
            *(stopwatch.seconds[candidate.model, step] for step in _STEPS),
        )
        for candidate in candidates
    ]
    timing_schema = ", ".join(f"{step}_seconds DOUBLE" for step in _STEPS)
    settings_df = create_literal_df(
        scored_df.sparkSession, rows, f"stage STRING, {SETTINGS}, {timing_schema}"
    )
    picks_by_model = evaluation.race_picks(scored_df, ["model"]).groupBy("model")
    summary_df = materialise(
        settings_df.join(evaluation.metrics(scored_df, ["model"]), "model")
        .join(
            picks_by_model.agg(*named_columns(races="count(*)", hits="count_if(hit)")),
            "model",
            "left",
        )
        .fillna({"races": 0, "hits": 0})
        .selectExpr("stage", "* EXCEPT (stage)")
    )
    write_report(summary_df, folder, f"{stage}_metrics")
    return summary_df


def explain(dev_df: DataFrame, folder: str, model: WinModel | None = None) -> DataFrame:
    """Write a tree model's importances by feature and feature group; train the final random forest by default."""
    model = model or WinModel.train(dev_df, FINAL_FOREST)
    importance_df = interpretation.feature_importance(
        dev_df.sparkSession, model
    ).coalesce(1)
    group_importance_df = importance_df.select(*interpretation.GROUP_COLUMNS).distinct()
    _write(
        folder,
        {
            "importance_by_feature": importance_df,
            "importance_by_group": group_importance_df,
        },
    )
    return importance_df
