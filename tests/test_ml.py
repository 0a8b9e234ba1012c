"""Tests for model inputs, training and evaluation, using NumPy as the reference where no SQL definition exists."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from lapwright.ml import dataset
from lapwright.ml.features import ROW_KEY
from lapwright.operators.checks import CheckFailed
from lapwright.runtime import materialise
from tests.builders import collect_sorted

PREDICTIONS_SCHEMA = "race_key BIGINT, driver_key BIGINT, season INT, grid INT, won BOOLEAN, probability DOUBLE"


@pytest.fixture(scope="module")
def base(spark, expected):
    return materialise(spark.createDataFrame(expected["model_base"]))


def replace_columns(df, **replacements):
    return df.selectExpr(
        *(f"{replacements.get(name, name)} AS {name}" for name in df.columns)
    )


def reference_roc_auc(scores, labels):
    score_diffs = (
        np.asarray(scores)[np.asarray(labels), None]
        - np.asarray(scores)[~np.asarray(labels)]
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def pace_roc_auc(df):
    df = df.selectExpr("coalesce(-pace_pct, -1e9) AS score", "won").toPandas()
    return reference_roc_auc(df.score, df.won)


def test_rained_accepts_boolean_strings_and_rejects_invalid_values(base):
    string_rain_df = replace_columns(
        base, rained="CASE rained WHEN true THEN ' Sim' WHEN false THEN 'NÃO' END"
    )
    assert collect_sorted(
        dataset.model_base(string_rain_df), ROW_KEY, "rained"
    ) == collect_sorted(base, ROW_KEY, "rained")
    with pytest.raises(Exception, match="rained is no boolean: drizzle"):
        dataset.model_base(replace_columns(base, rained="'drizzle'")).collect()


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("grid"), "missing columns: grid"),
        (lambda df: df.union(df.limit(1)), "row_key_unique"),
        (lambda df: replace_columns(df, won="nullif(won, true)"), "target_present"),
        (lambda df: df.where("season != 2019"), "expected the seasons"),
    ],
)
def test_invalid_model_base_is_not_published(base, tmp_path, damage, complaint):
    with pytest.raises(CheckFailed, match=complaint):
        dataset.publish_base(
            damage(base), str(tmp_path), expected_seasons=range(2018, 2026)
        )
    assert not any(tmp_path.iterdir())
