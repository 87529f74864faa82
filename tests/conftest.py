"""Fixtures for the shared Spark session, the sample datasets, and forcing the large-data code paths."""

import os
from pathlib import Path

import pytest

from lateflow.operators.skew import HOT_KEY_ROWS_SETTING
from lateflow.session import build_session
from tests.awkward_dataset import make_edge_case_inputs
from tests.builders import session_settings, write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler costs more than it saves on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Results must not depend on the session time zone, so the tests use one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("lateflow tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_inputs())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by disabling automatic broadcast joins and lowering the hot key threshold."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "4"}
    ):
        yield


@pytest.fixture(params=["as_small", "as_large"])
def either_size(request):
    if request.param == "as_large":
        request.getfixturevalue("as_if_large")
