import os

import pytest

from tallygrove.operators import skew
from tallygrove.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import Tables, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("tallygrove-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> Tables:
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> Tables:
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths: disable auto-broadcast and partition coalescing, and lower the hot-key threshold to 12 rows."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 12)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield
