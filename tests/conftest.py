"""Shared fixtures for the local Spark session and the sample tables."""

import os

import pytest

from lapwright.runtime import session_builder
from lapwright.sources.tables import Silver
from tests.comparison import ExpectedResults


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": False,
    }
    session = (
        session_builder("lapwright tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Silver.open(spark, sample_dir)


@pytest.fixture(scope="session")
def expected(sample_dir):
    return ExpectedResults(sample_dir)
