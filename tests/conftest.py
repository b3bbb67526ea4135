"""Shared fixtures for the Spark session and test tables."""

import pytest

from pricewright.session import build_session, session_settings
from tests.rough_tables import write_dirty_tables
from tests.support import sample_tables_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(sample_tables_dir("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins so that small tables are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
