from __future__ import annotations

import os

import pytest

from porchlight.operators.joins import BROADCAST_SETTING
from porchlight.session import build_session
from tests.support.odd_feed import write_edge_case_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate lookup tables that exceed the broadcast threshold."""
    config_keys = [BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"]
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
    return request.param


@pytest.fixture(scope="session")
def sample_feed():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_feed(spark, tmp_path_factory):
    return write_edge_case_feed(str(tmp_path_factory.mktemp("odd")))


@pytest.fixture(params=["odd_feed", "sample_feed"])
def feed(request):
    """Parametrize a test over both data folders: the generated edge cases and the sample tables."""
    return request.getfixturevalue(request.param)
