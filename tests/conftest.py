import os
import threading
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyforge.runtime import build_session
from tallyforge.settings import BROADCAST_BYTES, PAIRS_PER_TILE, RATINGS_PER_BLOCK
from tests import samples
from tests.support import session_settings, write_data_dir

ADAPTIVE_PLAN_EVENT = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tallyforge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            # Use a zone with daylight saving to expose unintended conversions through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "100",
            # Over TCP, every Python task with a small input waits 40 ms for a delayed ACK.
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": f"SparkListenerTaskStart,{ADAPTIVE_PLAN_EVENT}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "odd_data", "no_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_data", "odd_data"])
def some_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the code paths for large and skewed data."""
    with session_settings(
        spark,
        {BROADCAST_BYTES.key: 0, PAIRS_PER_TILE.key: 9, RATINGS_PER_BLOCK.key: 200},
    ):
        yield


@pytest.fixture
def losing_executors(spark) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping shuffle output and cached blocks, with backoff so jobs can finish."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def simulate_executor_loss() -> None:
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(sc._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)
            delay_seconds *= 1.3

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    still_running = thread.is_alive()
    stop_event.set()
    thread.join()
    assert still_running
