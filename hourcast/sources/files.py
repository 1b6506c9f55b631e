"""File utilities for any Hadoop-compatible file system. None of these operations delete data."""

import uuid
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def unique_folder_name() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class HadoopFileSystem:
    """Hadoop FileSystem API wrapper for metadata operations that DataFrame readers lack."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._jvm.org.apache.hadoop.fs

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names(self, path: str) -> list[str]:
        """List a directory's entry names, sorted, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small text file atomically. Fails if `path` already exists."""
        staging_path = new_staging_path(path)
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Commit staged output by renaming it to `path`. Fails if `path` already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._hadoop.Path(staging_path), hadoop_path
        ):
            raise FileExistsError(path)


def new_staging_path(path: str) -> str:
    """Return a unique, hidden staging path in the same directory as `path`."""
    return f"{path.rpartition('/')[0]}/_draft-{unique_folder_name()}"


def write_once(df: DataFrame, path: str) -> None:
    """Write a Parquet directory atomically. Idempotent: does nothing if `path` already exists."""
    fs = HadoopFileSystem(df.sparkSession)
    if not fs.exists(path):
        staging_path = new_staging_path(path)
        df.write.parquet(staging_path)
        fs.publish(staging_path, path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_report(df: DataFrame, path: str) -> DataFrame:
    """Append `df` to a report or quarantine directory as a new `attempt=<name>` partition."""
    return write_and_read(df, f"{path}/attempt={unique_folder_name()}")
