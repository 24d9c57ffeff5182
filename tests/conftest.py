"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_source
from tillhouse.session import local_session
from tillhouse.warehouse.load import load_warehouse


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, to mimic large data.

    Its time zone observes daylight saving time, which must not affect local timestamps.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_warehouse(spark, small_data, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(spark, small_data, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
