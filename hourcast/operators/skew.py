"""Skew handling: detect hot keys and distribute their rows across tasks."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.arrays import array_literal
from hourcast.session import get_shuffle_partitions, estimate_task_count

# Groups up to this size are never split across tasks.
MAX_GROUP_ROWS = 100_000

# Larger groups are split only if they also exceed this fraction of the average rows per task.
MAX_TASK_SHARE = 0.5

# Only the largest groups are split. Each remaining group holds under 0.01% of the rows.
MAX_HOT_GROUPS = 10_000

# Minimum sampled rows per hot group, which estimates group sizes to within ±5%.
_ROWS_PER_ESTIMATE = 500

# Sampled rows per slice when choosing boundaries, which balances slices to within ±15%.
_ROWS_PER_SLICE = 50


@dataclass(frozen=True)
class HotGroups:
    """The groups that are too large for one task.

    `member` is a predicate matching their rows, `rows` is their estimated total row count, and
    `tasks` is the number of tasks to use for the largest group.
    """

    member: Column
    rows: float
    tasks: int


def detect_hot_groups(
    rows: DataFrame, keys: list[str], max_rows: int | None = None
) -> HotGroups | None:
    """Return the groups large enough to cause straggler tasks, or None if there are none.

    The result is only used to choose between equivalent plans, so an estimate is enough.
    """
    max_rows = max_rows or MAX_GROUP_ROWS
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _ROWS_PER_ESTIMATE / max_rows)
    key_hash = F.xxhash64(*keys)
    group_sizes = dict(
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(key_hash.alias("group"))
        # The rollup adds the total of all groups, under a null key.
        .rollup("group")
        .agg((F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > max_rows)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_GROUPS + 1)
    )
    threshold = max(
        max_rows, MAX_TASK_SHARE * group_sizes.pop(None, 0) / num_partitions
    )
    hot_sizes = {key: size for key, size in group_sizes.items() if size > threshold}
    if not hot_sizes:
        return None
    num_tasks = math.ceil(max(hot_sizes.values()) / max_rows)
    return HotGroups(
        key_hash.isin(*hot_sizes),
        sum(hot_sizes.values()),
        min(num_tasks, num_partitions),
    )


def transform_with_skew_handling(
    rows: DataFrame,
    keys: list[str],
    usual: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame, float], DataFrame],
) -> DataFrame:
    """Apply the more expensive `hot` transform to oversized groups and `usual` to the rest.

    `hot` also receives the estimated row count of its input.
    """
    skew = detect_hot_groups(rows, keys)
    if skew is None:
        return usual(rows)
    return usual(rows.filter(~skew.member)).unionByName(
        hot(rows.filter(skew.member), skew.rows)
    )


def repartition_for_window(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition `rows` for a window over `keys`, scaling the partition count with the row count.

    By default, Spark gives each task more rows instead. The window needs no second shuffle.
    """
    num_tasks = estimate_task_count(rows.count())
    if num_tasks <= 1:
        return rows
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def quantile_slice(rows: DataFrame, sort_key: Column, row_count: float) -> Column:
    """Return a slice index that increases with `sort_key` and splits the rows about evenly.

    `row_count` may be an estimate.
    """
    num_slices = 4 * get_shuffle_partitions(rows.sparkSession)
    sort_key = sort_key.cast("double")
    probabilities = [i / num_slices for i in range(1, num_slices)]
    fraction = min(1.0, _ROWS_PER_SLICE * num_slices / row_count)
    sample = rows.select(sort_key.alias("position")).sample(fraction, seed=0)
    boundaries = sample.approxQuantile("position", probabilities, 0.25 / num_slices)
    boundary_array = array_literal(sorted(set(boundaries)), "double")

    def advance_index(index: Column, stride: Column) -> Column:
        exceeds_boundary = F.get(boundary_array, index + stride - 1) < sort_key
        return F.when(exceeds_boundary, index + stride).otherwise(index)

    # Binary search over the slice boundaries.
    strides = [2**power for power in reversed(range(num_slices.bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance_index)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Inner join on `keys`, salting the hot keys of `skewed_df` to spread them across tasks.

    Only the rows of `other_df` that match a hot key are replicated, once per salt. Neither side
    is broadcast, since Spark's size estimates do not account for exploded rows.
    """
    return salted_lookup_join(
        skewed_df, other_df.hint("merge"), keys, max_rows=max_rows
    )


def salted_lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: Literal["inner", "left"] = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Like `salted_join`, for a `lookup_df` of known size, which Spark may broadcast if small."""
    skew = detect_hot_groups(skewed_df, keys, max_rows)
    if skew is None:
        return skewed_df.join(lookup_df, keys, how)
    num_salts = F.when(skew.member, skew.tasks).otherwise(1).cast("long")
    salted_df = skewed_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*skewed_df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
