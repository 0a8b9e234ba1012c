"""Feature importances and coefficients. These tables have one row per feature, so they are built on the driver."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lapwright.ml.features import TOPIC_GROUPS
from lapwright.ml.serving import WinModel
from lapwright.operators.frames import create_literal_df

GROUP_COLUMNS = ["feature_group", "group_features", "group_importance", "group_rank"]

_IMPORTANCE_SCHEMA = """feature STRING, feature_group STRING, group_features INT, importance DOUBLE, importance_pct DOUBLE,
    feature_rank INT, group_importance DOUBLE, group_rank INT"""


def feature_importance(spark: SparkSession, model: WinModel) -> DataFrame:
    """Return a tree model's impurity-based feature importances, aggregated by original feature and by topic."""
    scores = {
        feature: 0.0 for features in TOPIC_GROUPS.values() for feature in features
    }
    for column, importance in zip(
        model.encoding.sources.values(), model.classifier.featureImportances.toArray()
    ):
        scores[column] += float(importance)
    topic_scores = {
        topic: sum(scores[feature] for feature in features)
        for topic, features in TOPIC_GROUPS.items()
    }
    rank = _rank_by_share(scores)
    topic_rank = _rank_by_share(topic_scores)
    rows = [
        (
            name,
            topic,
            len(features),
            scores[name],
            100 * scores[name],
            rank[name],
            topic_scores[topic],
            topic_rank[topic],
        )
        for topic, features in TOPIC_GROUPS.items()
        for name in features
    ]
    return create_literal_df(spark, rows, _IMPORTANCE_SCHEMA)


def _rank_by_share(scores: Mapping[str, float]) -> dict[str, int]:
    return {
        name: rank
        for rank, name in enumerate(
            sorted(scores, key=lambda name: (-scores[name], name)), 1
        )
    }


def coefficients(spark: SparkSession, model: WinModel) -> DataFrame:
    """Return a logistic regression's coefficients and odds ratios.

    Odds ratios are per standard deviation for numeric features, and for category membership for categorical ones.
    """
    coefficient_by_feature = dict(
        zip(model.encoding.names, model.classifier.coefficients.toArray().tolist())
    )
    coefficient_by_feature["intercept"] = model.classifier.intercept
    rows = [
        (feature, value, math.exp(value))
        for feature, value in coefficient_by_feature.items()
    ]
    return create_literal_df(
        spark, rows, "feature STRING, coefficient DOUBLE, odds_ratio DOUBLE"
    )
