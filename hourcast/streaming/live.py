"""Two strategies for incrementally maintaining a table from a stream.

Late forecasts are never dropped, so there are no watermarks and state is retained indefinitely.

- `start_incremental_reduce` stores state in a table partitioned by week and bucket. A micro-batch
  rewrites only the affected partitions, and history uses no memory. Use it for state with one
  row per forecast hour.
- `start_aggregate_upsert` uses Spark's state store and upserts the changed results. Use it for
  much smaller state, with at most one row per response.

Both process micro-batches idempotently. Together with Spark's checkpointed offsets, this ensures
that a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourcast.functions.times import calendar_week
from hourcast.session import checkpoint
from hourcast.sources.versioned import VersionedTable, empty_dataframe

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a `read` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the result."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch, checkpointing to `<folder>/progress`.

    If `every` is a trigger interval such as '5 minutes', the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_incremental_reduce(
    df: DataFrame,
    folder: str,
    reduce_fn: Transform,
    result_fn: Transform,
    result_week: Column,
    every: str | None,
    keys: Sequence[str] = ("location_name",),
) -> LiveTable:
    """Maintain `result_fn(reduce_fn(all rows))`, partitioned by week of `time` and `keys` bucket.

    `reduce_fn` must preserve the schema and be insensitive to row order and duplicates.
    `result_week` gives the source week of a result row, which must retain its sources' `keys`.
    """
    spark = df.sparkSession
    state = VersionedTable(
        spark, f"{folder}/state", df.schema, calendar_week("time"), keys
    )
    schema = result_fn(empty_dataframe(spark, df.schema)).schema
    result = VersionedTable(
        spark, f"{folder}/result", schema, result_week, keys, state.buckets
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        parts = state.parts_of(batch_df)
        state.rewrite(parts, lambda state_df: reduce_fn(state_df.unionByName(batch_df)))
        result.rewrite(parts, lambda _stale_df: result_fn(state.read(parts=parts)))

    return LiveTable(start_stream(df, folder, process_batch, every), result.read)


def start_aggregate_upsert(
    agg_df: DataFrame,
    folder: str,
    keys: list[str],
    period: Column | None,
    every: str | None,
) -> LiveTable:
    """Upsert a streaming aggregation on `keys`, partitioned by `period` if given, else by bucket."""
    spark = agg_df.sparkSession
    buckets = None if period is None else 1
    result = VersionedTable(
        spark, f"{folder}/result", agg_df.schema, period, keys, buckets
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        result.replace_by_key(checkpoint(batch_df), keys)

    return LiveTable(start_stream(agg_df, folder, process_batch, every), result.read)
