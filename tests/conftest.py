"""Shared pytest fixtures."""

import pytest

from forgelake.operators.joins import BROADCAST_LIMIT_SETTING
from forgelake.session import build_session, default_settings
from forgelake.sources.scratch import Scratch
from tests.odd_dataset import write_edge_case_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession, deliberately in a non-UTC time zone with a DST gap within the sample data."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # The tests are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("forgelake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def path(tmp_path) -> str:
    """Return an unused table path."""
    return str(tmp_path / "table")


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcasting to force shuffle joins."""
    with default_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test with broadcast joins enabled, and again with them disabled."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Return the directory of a small edge-case dataset with many nulls, ties, duplicates and skewed keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
