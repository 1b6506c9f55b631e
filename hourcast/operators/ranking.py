"""Ranks and row numbers without sending a large group to one task."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.arrays import array_literal
from hourcast.operators.ordered import RunningAggregate, Series
from hourcast.operators.skew import (
    quantile_slice,
    salted_join,
    transform_with_skew_handling,
)
from hourcast.session import checkpoint

# monotonically_increasing_id stores the row number in these low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


def with_rank(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add SQL's `RANK()` within each group, ordered by `value_col` descending with nulls first.

    Non-null values must be finite, and the `keys` must not be null.
    """
    rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(F.desc_nulls_first(value_col))
    )
    return transform_with_skew_handling(
        checkpoint(df),
        keys,
        usual=lambda regular_df: regular_df.withColumn(output_col, rank.cast("long")),
        hot=lambda hot_df, _count: _rank_in_slices(hot_df, keys, value_col, output_col),
    )


def _rank_in_slices(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank hot groups: pre-aggregate ties, take a running sum in slices, and join ranks back."""
    df = df.withColumn("_order", F.coalesce(-F.col(value_col), F.lit(float("-inf"))))
    tie_counts = checkpoint(
        df.groupBy(*keys, "_order").agg(F.count("*").alias("_ties"))
    )
    series = Series(
        keys, "_order", quantile_slice(tie_counts, F.col("_order"), tie_counts.count())
    )
    ranks = series.scan(tie_counts, _reached=RunningAggregate("_ties", F.sum)).select(
        *keys, "_order", (F.col("_reached") - F.col("_ties") + 1).alias(output_col)
    )
    return salted_join(df, ranks, [*keys, "_order"]).drop("_order")


def number_rows(
    df: DataFrame,
    order_by: list[Column | str],
    output_col: str,
    after: int = 0,
    persist: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, int]:
    """Number rows consecutively from `after + 1` by `order_by`; also return the last number.

    Rows are numbered within each partition after a distributed sort, then offset using the
    partition row counts. The sorted rows are checkpointed, or written by `persist`, so that
    recomputation after an executor failure cannot renumber them.
    """
    persist = persist or checkpoint
    sorted_df = persist(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_NUMBER_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=after))
    partition_offset = F.get(array_literal(offsets, "bigint"), partition_id)
    local_index = F.col(output_col).bitwiseAND(2**_ROW_NUMBER_BITS - 1)
    return (
        sorted_df.withColumn(output_col, partition_offset + local_index + 1),
        offsets[-1],
    )
