import os
from pathlib import Path

import pytest

from tests.helpers import settings
from trisketch.session import (
    BLOCK_ROWS_KEY,
    BROADCAST_ROWS_KEY,
    MAX_SEGMENTS_KEY,
    SHARD_ROWS_KEY,
    build_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Use small pages so tasks with only a few rows don't spend much of their time zeroing memory.
            "spark.buffer.pageSize": "1m",
            # A time zone with daylight saving time exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_data_paths(spark):
    """Lower thresholds so a few hundred rows hit the large-data code paths: shuffle joins, salting and many blocks."""
    conf_overrides = {
        BROADCAST_ROWS_KEY: "3",
        SHARD_ROWS_KEY: "12",
        BLOCK_ROWS_KEY: "400",
        MAX_SEGMENTS_KEY: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "large"])
def both_paths(request):
    """Run a test twice: once with the default config and once with ``large_data_paths``."""
    if request.param == "large":
        request.getfixturevalue("large_data_paths")
