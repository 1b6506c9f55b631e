"""Shared pytest fixtures."""

import os
from threading import Event, Thread

import pytest

from hourcast.operators import skew
from hourcast.session import CHECKPOINT_SETTING, build_session
from hourcast.sources.inputs import INPUT_SCHEMAS
from hourcast.sources.versioned import BUCKETS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import write_input
from tests.stand_in import FakeForecastService


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run the same plans on several inputs, so enlarge the JIT and codegen caches.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            # Simulated shuffle output loss causes repeated stage retries.
            "spark.stage.maxConsecutiveAttempts": "100",
            # A large UTC offset and a 30-minute DST shift expose time zone-dependent results.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset large enough to train and evaluate the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small input tables with many edge cases and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in generate_edge_case_tables().items():
        write_input(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty input tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        write_input(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Lower the skew thresholds so that groups of a few rows count as hot keys."""
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_TASK_SHARE", 0)


@pytest.fixture
def many_buckets(spark):
    """Configure new tables with a bucket count typical of a small cluster."""
    spark.conf.set(BUCKETS_SETTING, 8)
    yield
    spark.conf.unset(BUCKETS_SETTING)


@pytest.fixture
def shuffle_output_keeps_getting_lost(spark):
    """Repeatedly drop shuffle output, with exponential backoff so jobs finish on any machine."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output():
        delay = 0.3
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.3

    fault_thread = Thread(target=drop_shuffle_output)
    fault_thread.start()
    yield
    stop_event.set()
    fault_thread.join()


@pytest.fixture
def service(tmp_path):
    """Return a fake forecast service that needs no network access."""
    return FakeForecastService(tmp_path)
