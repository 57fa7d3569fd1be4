"""Shared fixtures: a local Spark session and the test datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from matinee.session import build_session
from matinee.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    """A session with four cores and two attempts per task, so failed tasks are retried as on a cluster."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one that is far from UTC.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to the smallest realistic dataset."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    """Path to small edge-case tables, skewed so that one movie and one user account for a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, odd_folder, tmp_path) -> Warehouse:
    """An empty warehouse with the edge-case tables as its input."""
    return Warehouse(spark, str(tmp_path / "warehouse"), [odd_folder])
