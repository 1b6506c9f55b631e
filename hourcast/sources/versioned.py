"""Parquet tables with atomic commits.

Overwriting partitions in place is not atomic: a job that fails midway leaves a mix of old and
new partitions. Instead, Spark writes the changed partitions to a new folder, and a small manifest
maps each partition to its folder. Readers see the previous snapshot until it is published.

    <path>/data/write=<name>/part=<period>_<bucket>/*.parquet
    <path>/manifests/<version>.json

Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast.sources.files import HadoopFileSystem, unique_folder_name

PART = "part"

# Session config key for the bucket count of new tables. Existing tables keep their bucket count.
BUCKETS_SETTING = "spark.hourcast.buckets"

# If the config is unset, the bucket count scales with the cluster's cores, up to a limit.
CORES_PER_BUCKET, MAX_DEFAULT_BUCKETS = 8, 64

# Each task writes one file per table partition. Up to this many, that is cheaper than a shuffle.
MAX_FILES_PER_TASK = 8

# With more files, skipping the shuffle is still cheaper if they average at least this many rows.
MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class Snapshot:
    """A table version: the write ID of each partition, plus the table properties."""

    version: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def changed_since(self, previous: "Snapshot") -> set[str]:
        """Return the added, rewritten or removed partitions. All others use the same files."""
        return {
            part for part, _write_id in self.writes.items() ^ previous.writes.items()
        }


class Manifests:
    """Reads and writes the versioned snapshot manifests in `<path>/manifests`."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = HadoopFileSystem(spark)
        self._folder = f"{path}/manifests"
        # Streams publish many versions, so list the folder once and then probe for newer ones.
        file_names = self._files.names(self._folder)
        self._last_seen = int(file_names[-1].removesuffix(".json")) if file_names else 0

    def recent(self, count: int) -> list[Snapshot]:
        """Return the last `count` snapshots, oldest first."""
        latest_version = self._last_seen
        while self._files.exists(self._path(latest_version + 1)):
            latest_version += 1
        self._last_seen = latest_version
        paths = map(self._path, range(1, latest_version + 1)[-count:])
        return [Snapshot(**json.loads(self._files.read_text(path))) for path in paths]

    def latest(self) -> Snapshot:
        """Return the current snapshot, or an empty version 0 if none exists."""
        return next(iter(self.recent(1)), Snapshot())

    def publish(self, snapshot: Snapshot) -> None:
        """Make `snapshot` current. Raises FileExistsError if its version already exists."""
        manifest_json = json.dumps(asdict(snapshot), indent=1)
        self._files.publish_text(self._path(snapshot.version), manifest_json)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def parse_period(part: str) -> str:
    """Extract the period from a partition name."""
    return part.rpartition("_")[0]


def parse_bucket(part: str) -> int:
    """Extract the bucket number from a partition name."""
    return int(part.rpartition("_")[2])


def _initial_bucket_count(spark: SparkSession) -> int:
    default = min(
        spark.sparkContext.defaultParallelism // CORES_PER_BUCKET, MAX_DEFAULT_BUCKETS
    )
    return max(1, int(spark.conf.get(BUCKETS_SETTING, str(default))))


class VersionedTable:
    """A partitioned table whose updates read and write only the affected partitions.

    Rows are partitioned by `period`, a date expression over the columns, and by a hash bucket of
    the first column in `keys`. Both are optional. Files are sorted by the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Column | None = None,
        keys: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._keys = keys
        self._files = HadoopFileSystem(spark)
        self._manifests = Manifests(spark, path)
        stored_buckets = self.snapshot().properties.get("buckets")
        self.buckets = stored_buckets or buckets or _initial_bucket_count(spark)
        self.bucket = (
            F.pmod(F.xxhash64(keys[0]), F.lit(self.buckets)) if keys else F.lit(0)
        )
        self.part = F.concat_ws(
            "_", F.lit("all") if period is None else period, self.bucket
        )

    def snapshot(self) -> Snapshot:
        """Return the current snapshot."""
        return self._manifests.latest()

    def schema_at(self, snapshot: Snapshot) -> StructType:
        """Return the table schema as of `snapshot`."""
        return self.schema

    def read(
        self, snapshot: Snapshot | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot. Later commits do not affect the result."""
        snapshot = snapshot or self.snapshot()
        folders = [
            self._folder(write_id, part)
            for part, write_id in snapshot.writes.items()
            if parts is None or part in parts
        ]
        if not folders:
            return empty_dataframe(self.spark, self.schema_at(snapshot))
        return self.spark.read.schema(self.schema_at(snapshot)).parquet(*folders)

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that the rows of `df` hash to, across all periods."""
        buckets = {bucket for (bucket,) in df.select(self.bucket).distinct().collect()}
        latest = self.snapshot()
        return self.read(
            latest, {part for part in latest.writes if parse_bucket(part) in buckets}
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the table partitions of `df`. The result is bounded by periods times buckets."""
        return {part for (part,) in df.select(self.part).distinct().collect()}

    def fills_files(self, df: DataFrame) -> bool:
        """Return whether writing `df` without a shuffle gives large enough files on average."""
        file_keys_df = df.select(
            F.spark_partition_id().alias("task"), self.part.alias(PART)
        )
        (avg_rows,) = (
            file_keys_df.groupBy("task", PART).count().agg(F.avg("count")).first()
        )
        return (avg_rows or 0) >= MIN_ROWS_PER_FILE

    def stage(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        clustered: bool = False,
    ) -> dict[str, str]:
        """Write complete partitions that stay invisible to readers until `commit`.

        The shuffle is skipped if the rows are known to span only a few `parts`, or are already
        `clustered` well enough to avoid small files.
        """
        write_id = unique_folder_name()
        df = df.withColumn(PART, self.part)
        if not clustered and (parts is None or len(parts) > MAX_FILES_PER_TASK):
            df = df.hint("rebalance", PART)
        sorted_df = df.sortWithinPartitions(PART, *self._keys)
        folder = f"{self.path}/data/write={write_id}"
        sorted_df.write.partitionBy(PART).parquet(folder, compression="zstd")
        return dict.fromkeys(self._parts_in(write_id), write_id)

    def commit(
        self,
        base: Snapshot,
        staged: dict[str, str],
        replaced: Collection[str] = (),
        **properties: Any,
    ) -> Snapshot:
        """Publish a snapshot of `base` with `replaced` partitions removed and `staged` added."""
        retained = {
            part: write_id
            for part, write_id in base.writes.items()
            if part not in replaced
        }
        properties = base.properties | properties | {"buckets": self.buckets}
        snapshot = Snapshot(base.version + 1, retained | staged, properties)
        self._manifests.publish(snapshot)
        return snapshot

    def rewrite(
        self,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Overwrite `parts` with `transform` applied to their rows. Other partitions are not read.

        Set `clustered` to skip the shuffle if the transform keeps the rows clustered by partition.
        """
        if parts:
            base = self.snapshot()
            self.commit(
                base,
                self.stage(transform(self.read(base, parts)), parts, clustered),
                parts,
            )

    def replace_by_key(self, df: DataFrame, keys: list[str]) -> None:
        """Upsert `df`, replacing all stored rows with matching `keys`.

        Rows with equal keys must share a partition. Checkpoint `df`, as it is read three times.
        """
        self.rewrite(
            self.parts_of(df),
            lambda stored_df: stored_df.join(
                df.select(*keys), keys, "left_anti"
            ).unionByName(df),
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data folders no recent snapshot uses, for a retention job to delete between writes."""
        referenced = {
            (write_id, part)
            for snapshot in self._manifests.recent(keep_versions)
            for part, write_id in snapshot.writes.items()
        }
        write_ids = [
            name.removeprefix("write=")
            for name in self._files.names(f"{self.path}/data")
        ]
        return [
            self._folder(write_id, part)
            for write_id in write_ids
            for part in self._parts_in(write_id)
            if (write_id, part) not in referenced
        ]

    def _folder(self, write_id: str, part: str) -> str:
        return f"{self.path}/data/write={write_id}/{PART}={part}"

    def _parts_in(self, write_id: str) -> list[str]:
        folder_names = self._files.names(f"{self.path}/data/write={write_id}")
        return [name.removeprefix(f"{PART}=") for name in folder_names]
