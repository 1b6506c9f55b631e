"""Spark session configuration and shared storage for intermediate results."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# In a partitioned write, a task sorts its rows unless it needs fewer files than this limit.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Sorting this many forecast rows takes about 100 MB of memory per task.
ROWS_PER_TASK = 500_000

# Spark sizes partitions by compressed bytes, but a forecast row that takes 10 bytes on disk and
# 40 in a shuffle takes 200 in a sort.
MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

# These settings improve performance and cleanup for large jobs; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName("hourcast").config(map=merged).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to sort `row_count` rows without spilling."""
    return math.ceil(row_count / ROWS_PER_TASK)


@contextmanager
def tasks_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily tune partition settings for `row_count` rows, restoring them on exit.

    Settings that already produce smaller partitions are left unchanged.
    """
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    overrides = {
        name: limit
        for name, limit in MAX_TASK_BYTES.items()
        if parse_bytes(spark.conf.get(name)) > limit
    }
    if estimate_task_count(row_count) > get_shuffle_partitions(spark):
        overrides["spark.sql.shuffle.partitions"] = estimate_task_count(row_count)
    with ExitStack() as stack:
        for name, value in overrides.items():
            previous_value = spark.conf.get(name, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_SETTING, None)
        if root is None and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="hourcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so executor loss cannot change the result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as uncompressed Parquet, so later joins get accurate size estimates.

    Spark broadcasts the result only if its files are under the broadcast threshold, and without
    compression the file size approximates the in-memory size. Above the threshold Spark uses a
    shuffle join, and adaptive query execution splits skewed partitions.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stash")
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="none"
    )
    return spark.read.schema(rows.schema).parquet(path)


def stash_compressed(rows: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as compressed Parquet.

    File size greatly underestimates in-memory size, so callers must prevent broadcast joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stash")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialise_partitioned(rows: DataFrame, flag_col: str) -> DataFrame:
    """Like `stash_compressed`, but partition by the boolean `flag_col` for partition pruning.

    Each task writes the true and false partitions concurrently, which avoids a sort.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stash")
    previous_value = spark.conf.get(_OPEN_FILES_SETTING, None)
    spark.conf.set(_OPEN_FILES_SETTING, 3)
    try:
        rows.write.partitionBy(flag_col).parquet(path, compression="zstd")
    finally:
        if previous_value is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise several DataFrames concurrently using `stash`."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stash, df) for df in dfs))


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
