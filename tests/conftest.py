"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from clubledger.session import local_session
from tests.awkward import generate_edge_case_tables
from tests.scale import inspecting_plans, large_data_paths
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        4,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with daylight saving exposes code that treats a local timestamp as an instant.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def scalable_plans(spark):
    with inspecting_plans(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield
