"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from platewear.operators.skew import HOT_KEY_ROWS_SETTING
from platewear.session import create_session, session_settings
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    # A zone with daylight saving time exposes results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks once to mimic a cluster.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path of the smallest generated dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a dataset in which nearly every row is an edge case and return its path."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables()
    )


@pytest.fixture
def many_slices(spark):
    """Simulate large tables: lower the hot-key threshold and disable coalescing and broadcasts."""
    settings = {
        HOT_KEY_ROWS_SETTING: "6",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
