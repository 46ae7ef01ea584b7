"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from bellgap.session import local_session
from bellgap.sources.locations import Location
from tests.markets import write_market
from tests.unruly_market import generate_fuzz_tables


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # The tables are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a dataset of 100 tickers over six months."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a dataset of 1,000 tickers, large enough for model evaluation."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    """Path to a fuzzed dataset of a few tickers with frequent edge cases."""
    return write_market(
        tmp_path_factory.mktemp("unruly"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins, so small tables are joined like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def market(tmp_path_factory):
    """Factory that writes the given rows as raw tables in a new directory and returns its path."""
    return lambda **tables: write_market(tmp_path_factory.mktemp("market"), **tables)


@pytest.fixture
def out(spark, tmp_path) -> Location:
    """An empty output directory."""
    return Location(spark, str(tmp_path))
