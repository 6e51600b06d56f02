"""Shared test fixtures. Set ``TEST_DATA_DIR`` to the directory containing the snapshots."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.rows import NON_UTC_CONF, NO_BROADCAST_CONF
from txlake.session import build_session, settings
from txlake.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("txlake tests", local_conf)


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return _snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_snapshot() -> str:
    return _snapshot_path("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_fits_in_memory(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def far_from_utc(spark):
    with settings(spark, NON_UTC_CONF):
        yield


def _snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
