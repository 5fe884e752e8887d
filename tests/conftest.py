"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from medlattice.session import changed_settings
from tests.comparison import connect
from tests.samples import create_sample_graph
from tests.tangled import write_messy_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the data set under TEST_DATA_DIR to use"
    )
    parser.addoption(
        "--tangled", type=int, metavar="SEED", help="generate hostile data instead"
    )
    parser.addoption(
        "--no-broadcast", action="store_true", help="plan as if every table were huge"
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if request.config.getoption("--no-broadcast"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a context manager that temporarily overrides Spark session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins, as if every table were too large to broadcast."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test, including snapshots."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if (seed := request.config.getoption("--tangled")) is not None:
        return write_messy_tables(tmp_path_factory.mktemp("tangled"), seed)
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def larger_data_dir():
    """Return the path to a sample dataset large enough for accuracy assertions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def database(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def graph(spark):
    return create_sample_graph(spark)
