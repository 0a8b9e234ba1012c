"""Tests that the analysis report avoids redundant shuffles of lap data. All test data is synthetic."""

import numpy as np
import pytest

from lapwright.analysis import pace
from lapwright.analysis.study import AnalysisTables
from lapwright.operators.quantiles import describe_values
from lapwright.runtime import materialise_in_place
from lapwright.sources.tables import Silver
from tests.builders import make_large_lap_table, table
from tests.effort import count_shuffled_rows


def test_materialised_laps_are_summarised_without_shuffle(spark):
    silver = Silver.of(
        spark,
        {
            "lap_times": make_large_lap_table(spark),
            "pit_stops": table(spark, "pit_stops", []),
        },
    )
    lap_context_df = AnalysisTables(silver, keep_laps=materialise_in_place).lap_context
    summary_rows = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: summary_rows.extend(pace.summarize_pace(lap_context_df).collect()),
        )
        == 0
    )
    assert len(summary_rows) == 400


def test_high_cardinality_percentiles_are_exact_without_full_shuffle(spark):
    value_expr = (
        "CASE WHEN id < 10 THEN NULL WHEN id % 9 = 0 THEN 0 ELSE sin(id) END AS value"
    )
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "nullif(id < 5, false) AS early", value_expr
    )
    stats_by_group = {}

    def collect_stats():
        stats_by_group.update(
            (row.early, row)
            for row in describe_values(df, ["early"], (1, 50, 75)).collect()
        )

    assert count_shuffled_rows(spark, collect_stats) < 20_000
    values = df.toPandas().value.dropna()
    stats = stats_by_group[None]
    assert [stats.p01, stats.p50, stats.p75] == pytest.approx(
        np.percentile(values, [1, 50, 75]), abs=1e-12
    )
    assert (stats.n, stats.null_rows, stats.std_dev) == (
        99_990,
        5,
        pytest.approx(values.std()),
    )
    assert (
        stats_by_group[True].n,
        stats_by_group[True].null_rows,
        stats_by_group[True].p50,
    ) == (0, 5, None)
