"""Shared fixtures for the Spark session, test data directories and forcing each physical plan."""

import os
from pathlib import Path

import pytest

from lacuna.session import build_session
from lacuna.settings import BROADCAST_BYTES, NARROW_COLUMNS
from lacuna.sources.storage import get_shared_folder
from tests.helpers import configured
from tests.tables import Tables, copy_with_edge_cases

PLANS = {
    "narrow": {},
    "broadcast": {NARROW_COLUMNS.key: 0},
    "tiled": {NARROW_COLUMNS.key: 0, BROADCAST_BYTES.key: 0},
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that the job tests read",
    )


@pytest.fixture(scope="session")
def shared(spark):
    return Path(get_shared_folder(spark).removeprefix("file:"))


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=PLANS)
def plan(request, spark):
    """Run a test once per physical plan, regardless of matrix size."""
    with configured(spark, PLANS[request.param]):
        yield request.param


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory):
    """Return a full copy of the selected dataset with edge-case rows added."""
    return Tables(
        copy_with_edge_cases(
            f"{data_root}/{request.config.getoption('tables')}",
            tmp_path_factory.mktemp("tables"),
        )
    )
