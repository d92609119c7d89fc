"""Shared Spark session and configuration fixtures."""

import os

import pytest

from candlemill.plans.lookup import BROADCAST_CELLS_SETTING, HOT_KEY_ROWS_SETTING
from candlemill.plans.segments import SEGMENT_ROWS_SETTING
from candlemill.session import build_session
from candlemill.sources.warehouse import Warehouse

# Lower the thresholds so that a few hundred rows exercise the code paths for cluster-scale data.
LARGE_SCALE_CONF = {
    SEGMENT_ROWS_SETTING: "30",
    BROADCAST_CELLS_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once and uses a time zone far from UTC."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        # Tests run many small plans once each, so the optimizing JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_SCALE_CONF)


@pytest.fixture(params=["small", "as_if_huge"])
def at_both_scales(request, configure):
    configure(LARGE_SCALE_CONF if request.param == "as_if_huge" else {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
