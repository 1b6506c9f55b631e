"""Helpers to read corpus tables, deduplicate by key and materialize intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import new_scratch_path

# Session config overrides applied while materializing an intermediate table.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Intermediate tables are mostly hashes and text, which do not benefit from dictionary encoding.
# Small row groups let Spark split a file across many tasks when its rows are expensive to process.
_SCRATCH_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
}

# Scratch directories created by `materialize` within the innermost `leaves_one_table` call.
_created_dirs: ContextVar[list[str]] = ContextVar("made_folders")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per `key`, keeping the row with the greatest `order_col` value.

    Rows with a null key are dropped because results could not reference them. The duplicate check
    reads only the key column, and full rows are aggregated only if it finds duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("copies")).filter("copies > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    sort_key = F.struct(F.col(order_col), F.to_json(row_struct))
    return (
        df.groupBy(key).agg(F.max_by(row_struct, sort_key).alias("row")).select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row per id, dropping other columns to avoid name collisions."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as compressed Parquet to the shared scratch directory and read it back.

    The table survives executor loss, so upstream shuffle files are released immediately. A job's
    peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "corpus")
    with _settings(spark, _STEP_SETTINGS):
        df.write.options(**_SCRATCH_FORMAT).parquet(scratch_dir)
    _created_dirs.get([]).append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def leaves_one_table[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `compute` to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        token = _created_dirs.set(scratch_dirs := [])
        try:
            df = compute(*args, **kwargs)
        finally:
            _created_dirs.reset(token)
        result = materialize(df)
        sc = result.sparkSession.sparkContext
        for scratch_dir in scratch_dirs:
            path = sc._jvm.org.apache.hadoop.fs.Path(scratch_dir)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return wrapper


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `summary` that has one small row per join key.

    Adaptive query execution cannot split skewed partitions in a join that reuses an aggregation's
    shuffle. Materializing the summary first enables skew join handling.
    """
    return df.join(materialize(summary).hint("shuffle_hash"), on, how)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has too few partitions for the available cores.

    Only tables made up of a few small files incur a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_ids = df.select(F.spark_partition_id().alias("number"))
    needs_repartition = partition_ids.filter(
        F.col("number") >= parallelism // 2
    ).isEmpty()
    return df.repartition(parallelism, "doc_id") if needs_repartition else df
