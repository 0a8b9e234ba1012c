"""End-to-end tests of the model queries: output schemas and invariants that hold for any fitted model."""

import math
import threading

import pytest
from pyspark.sql.types import StructType

from lapwright.catalog import QUERIES
from tests.comparison import ExpectedResults

COUNTS_SCHEMA = (
    "row_count BIGINT, wins BIGINT, tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT"
)
RATES_SCHEMA = "accuracy DOUBLE, win_precision DOUBLE, win_recall DOUBLE, f1 DOUBLE, roc_auc DOUBLE"
DECISION_SCHEMA = "won BOOLEAN, probability DOUBLE, predicted BOOLEAN, correct BOOLEAN"


@pytest.fixture
def run(spark, tiny_dir):
    """Return a function that runs a query, checks its schema, and returns the result as a pandas DataFrame."""

    def run_and_check_schema(query_name, expected_schema):
        result_df = QUERIES[query_name](spark, tiny_dir)
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(expected_schema).simpleString()
        )
        return result_df.toPandas()

    return run_and_check_schema


@pytest.fixture(scope="module")
def sets(tiny_dir):
    base_pdf = ExpectedResults(tiny_dir)["model_base"].to_pandas()
    return {
        "development": base_pdf[base_pdf.season < 2024],
        "test": base_pdf[base_pdf.season >= 2024],
    }


def assert_consistent_metrics(metrics, dataset):
    assert (metrics.row_count == len(dataset)).all() and (
        metrics.wins == dataset.won.sum()
    ).all()
    assert (metrics.tp + metrics.fn == metrics.wins).all() and (
        metrics.fp + metrics.tn + metrics.wins == len(dataset)
    ).all()
    assert metrics.accuracy.tolist() == pytest.approx(
        (metrics.tp + metrics.tn) / len(dataset)
    )
    assert metrics.f1.tolist() == pytest.approx(
        2 * metrics.tp / (metrics.tp + metrics.fp + metrics.wins)
    )
    assert metrics.roc_auc.between(0, 1).all()


def assert_ranked_within_races(predictions, race_key):
    assert (
        predictions.probability.between(0, 1).all()
        and (predictions.predicted == (predictions.probability > 0.5)).all()
    )
    for _, race_pdf in predictions.sort_values("race_rank").groupby(race_key):
        assert race_pdf.race_rank.tolist() == list(range(1, len(race_pdf) + 1))
        assert race_pdf.probability.is_monotonic_decreasing


def test_feature_importance(run):
    schema = """feature STRING, feature_group STRING, group_features INT, importance DOUBLE, importance_pct DOUBLE,
        feature_rank INT, group_importance DOUBLE, group_rank INT"""
    actual = run("model_feature_importance", schema)
    assert len(actual) == 18 and actual.importance_pct.sum() == pytest.approx(100)
    assert actual.group_importance.tolist() == pytest.approx(
        actual.groupby("feature_group").importance.transform("sum")
    )
