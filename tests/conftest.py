import os
from pathlib import Path

import pytest

from shopweave.session import build_session, settings
from tests import awkward
from tests.support import write_inputs

# Test inputs are tiny, so JVM startup time matters more than peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shopweave-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes test rows to an input directory. Omitted tables are empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def spread_out(spark):
    """Simulate large-scale execution by disabling partition coalescing and auto broadcast joins."""
    large_scale_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_scale_conf):
        yield
