"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyforge.session import build_session
from tests.rough_data import write_empty_tables, write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record the row count of every DataFrame checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_count(df):
        row_counts.append((checkpointed := original_checkpoint(df)).count())
        return checkpointed

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count)
    return row_counts


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough(spark, small, tmp_path_factory):
    return write_dirty_tables(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["medium", "rough"])
def data(request):
    """Parametrize a test over the standard dataset and a dirty one with edge-case rows and skewed keys."""
    return request.getfixturevalue(request.param)
