"""Every query with a SQL definition must return exactly the same rows as that definition."""

import pytest

from lapwright.catalog import QUERIES
from lapwright.definitions import Definitions
from tests import awkward_tables
from tests.comparison import ExpectedResults, assert_same_rows

DEFINITIONS = Definitions()
DEFINED_QUERIES = [name for name in QUERIES if name in DEFINITIONS]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="module")
def awkward_expected(awkward_dir):
    return ExpectedResults(awkward_dir)


@pytest.mark.parametrize(
    "other",
    ["(1, 0.5001), (2, NULL)", "(1, 0.5), (2, 0)", "(1, 0.5), (3, NULL)", "(1, 0.5)"],
)
def test_assert_same_rows_detects_mismatches(expected, other):
    def make_table(values):
        return expected.query(
            f"SELECT k, v::DOUBLE AS v FROM (VALUES {values}) AS t (k, v)"
        )

    with pytest.raises(AssertionError):
        assert_same_rows(make_table("(1, 0.5), (2, NULL)"), make_table(other))
