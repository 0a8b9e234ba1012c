"""Compare distributed operators with brute-force results on skewed data: a third of rows share one group and value."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lapwright.operators import checks
from lapwright.operators.asof import asof_join
from lapwright.operators.frames import create_literal_df, with_total
from lapwright.operators.numbering import number_rows
from lapwright.operators.quantiles import describe_histogram, histogram
from lapwright.operators.ranks import with_running_totals
from tests.builders import collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

ROWS = 3000


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "id": np.arange(ROWS),
            "team": rng.choice(["hot", "a", "b"], ROWS),
            "x": rng.normal(0, 10, ROWS).round(2),
            "y": 1e6 + rng.integers(0, 4, ROWS) / 8,
            "z": rng.lognormal(0, 3, ROWS).round(6),
        }
    )
    pdf.loc[: ROWS // 3, ["team", "x"]] = "hot", 1.5
    pdf[["x", "y", "z"]] = pdf[["x", "y", "z"]].mask(rng.random((ROWS, 3)) < 0.1)
    pdf.loc[ROWS - 2 :, ["team", "x", "y", "z"]] = [
        ["single", -4, 2, 1],
        ["empty", np.nan, np.nan, np.nan],
    ]
    return pdf


@pytest.fixture
def df(spark, frame):
    return spark.createDataFrame(pa.Table.from_pandas(frame)).repartition(5, "id")


def assert_close(actual, expected):
    """Assert that values are approximately equal, with Spark nulls matching pandas NaNs."""
    assert [value is None for value in actual] == list(pd.isna(expected))
    np.testing.assert_allclose(
        np.array(actual, dtype=float),
        np.array(expected, dtype=float),
        rtol=1e-8,
        atol=1e-12,
    )


@pytest.mark.parametrize(
    ("column", "fixed_groups"), [("x", False), ("y", True), ("z", True)]
)
def test_describe_histogram_is_exact(df, frame, column, fixed_groups):
    percentiles = (0, 1, 33, 50, 99, 100)
    actual = collect_sorted(
        describe_histogram(
            histogram(df, ["team"], column),
            ["team"],
            percentiles,
            fixed_groups=fixed_groups,
        )
    )
    assert len(actual) == frame.team.nunique()
    for team, *statistics in actual:
        values = frame[column][frame.team == team]
        counts = [values.count(), values.isna().sum(), values.nunique()]
        summary_stats = [values.mean(), values.std(), values.min(), values.max()]
        assert_close(
            statistics,
            [*counts, *summary_stats, *values.quantile([p / 100 for p in percentiles])],
        )


def test_row_numbers_are_consecutive_and_ordered(df, frame):
    actual = collect_sorted(
        number_rows(df, ["team", "x"], "place"), "place", "team", "x"
    )
    sorted_pdf = frame.sort_values(["team", "x"], na_position="last")
    assert [row_number for row_number, _, _ in actual] == list(range(1, ROWS + 1))
    assert_close([x for _, _, x in actual], sorted_pdf.x)


def test_number_rows_spreads_ties_across_partitions(df):
    numbered_df = number_rows(df.selectExpr("id % 1 AS same"), ["same"], "place")
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert collect_sorted(numbered_df, "count(DISTINCT place)", "max(place)") == [
        (ROWS, ROWS)
    ]


def test_number_rows_handles_empty_input(df):
    assert number_rows(df.where("id < 0"), ["x"], "place").isEmpty()


def test_ranks_from_running_totals_match_pandas(df, frame):
    input_df = df.where("x IS NOT NULL").selectExpr("*", "1 AS n")
    actual = collect_sorted(
        with_running_totals(input_df, ["team"], "x", ["n"], ["id"]),
        "id",
        "n_through - (n_tied - 1) / 2",
    )
    assert [rank for _, rank in actual] == frame.groupby(
        "team"
    ).x.rank().dropna().tolist()


@pytest.mark.parametrize("tolerance", [0, 7])
def test_asof_join_matches_latest_row_within_tolerance(spark, tolerance):
    right_times = {"a": [-20, -1, 0, 8, 9, 31], "b": [16], "c": []}
    left_rows = [(key, time) for key in right_times for time in range(-25, 45)]
    right_rows = [
        (key, time) for key, times in right_times.items() for time in [*times, None]
    ]
    left_df = create_literal_df(spark, left_rows, "k STRING, asked BIGINT")
    right_df = create_literal_df(spark, right_rows, "k STRING, seen BIGINT")
    assert collect_sorted(
        asof_join(left_df, right_df, ["k"], "asked", "seen", tolerance)
    ) == [
        (
            key,
            time,
            max(
                (t for t in right_times[key] if 0 <= time - t <= tolerance),
                default=None,
            ),
        )
        for key, time in left_rows
    ]


def test_total_counts_null_group_rows_once(spark):
    input_df = create_literal_df(
        spark, [("a", 1), ("a", 2), (None, 4)], "team STRING, n INT"
    )
    assert collect_sorted(with_total(input_df, "team").groupBy("team").sum("n")) == [
        (None, 7),
        ("a", 3),
    ]


def test_checks_count_violations_and_report_all_failures(spark):
    child_df = create_literal_df(
        spark,
        [(1, 5), (1, None), (1, -5), (2, 0), (None, 0), (None, 0)],
        "k INT, v INT",
    )
    parent_df = create_literal_df(spark, [[1], [1], [3]], "k INT")
    rules = [
        checks.check_unique("no_repeats", child_df, ["k"]),
        checks.check_foreign_key("known", child_df, parent_df, ["k"]),
        checks.check_no_rows_where("not_negative", child_df, "v < 0"),
        checks.check_no_rows_where("not_huge", child_df, "v > 9"),
    ]
    expected_rows = [
        ("known", 3, False),
        ("no_repeats", 3, False),
        ("not_huge", 0, True),
        ("not_negative", 1, False),
    ]
    assert collect_sorted(checks.run_checks(rules)) == expected_rows
    with pytest.raises(
        checks.CheckFailed,
        match=r"no_repeats \(3 violations\), not_negative \(1 violations\)$",
    ):
        checks.enforce_checks(rules, warnings=["known"])


def test_unique_assertion_fails_job_on_duplicate_key(df):
    assert checks.with_unique_assertion(df, ["id"], "rows").count() == ROWS
    with pytest.raises(Exception, match="rows has more than one row per team"):
        checks.with_unique_assertion(df, ["team"], "rows").count()
