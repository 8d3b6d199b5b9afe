"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from tests import odd_rows
from tests.support import LARGE_DATA_CONF, settings, write_table
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.session import build_session

# The tests run thousands of tiny jobs, so compilation and per-job overhead take more time than data processing.
_SMALL_JOB_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[4]", conf | _SMALL_JOB_CONF)


@pytest.fixture
def crowded(spark):
    """Configure Spark so that small inputs use the same execution paths as large ones."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.tables().items():
        write_table(data_dir, name, rows, files=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)
