"""Fixtures for the sample corpus and edge-case documents."""

import duckdb
import pyarrow as pa
import pytest

from lapwright.definitions import Definitions
from lapwright.llm.settings import KEY_SETTING, read_corpus_table
from lapwright.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(autouse=True)
def private_key(configure):
    configure({KEY_SETTING: "a key made up for the tests"})


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "labels")


@pytest.fixture(scope="session")
def defined(sample_dir):
    """Return a function that runs a named SQL definition over the sample documents in DuckDB."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{table_path(sample_dir, 'documents')}'"
    )
    return lambda name: pa.table(connection.sql(Definitions().statement(name)))
