"""Tests that salted joins return the same rows as unsalted joins, with roughly balanced partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from lapwright.operators.salting import HotKeys
from lapwright.runtime import shuffle_partitions
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def entries(spark):
    """Return skewed entries: a third share one team and another third have a null team."""
    team_expr = (
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 500 + 1) END AS team"
    )
    return spark.range(9000, numPartitions=4).selectExpr("id", team_expr)


@pytest.fixture
def teams(spark):
    return spark.range(-1, 400).selectExpr(
        "nullif(string(id), '-1') AS team", "id AS team_key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(entries, teams, how):
    hot_keys = HotKeys.of(entries, "team", max_rows=100)
    assert hot_keys.parts == {None: 30, "0": 30}
    assert_same_rows(
        hot_keys.join(entries, teams, ["id"], how).toArrow(),
        entries.join(teams, "team", how).toArrow(),
    )


def test_hot_keys_are_split_across_partitions(entries, teams):
    joined_df = HotKeys.of(entries, "team", max_rows=100).join(entries, teams, ["id"])
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_hot_key_count_is_bounded(spark, entries):
    assert len(HotKeys.of(entries, "team", max_rows=1).parts) == shuffle_partitions(
        spark
    )
    assert HotKeys.of(entries.limit(0), "team", max_rows=1).parts == {}
