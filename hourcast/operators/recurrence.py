"""First-order linear recurrences, `level = weight * previous level + term`, over sorted rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.ordered import SLICE, Series
from hourcast.session import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)


def solve_linear_recurrence(steps: DataFrame, series: Series) -> DataFrame:
    """Compute each row's `level` from its `weight` and `term`, with an initial level of 0.

    Each slice is solved as a function of its initial level. Applying the same recurrence to one
    row per slice then gives those initial levels, so no history is truncated.
    """
    keys, order_col = series.keys, series.order
    if series.slice_by is None:
        return (
            compose_steps(steps, keys, order_col)
            .drop("weight")
            .withColumnRenamed("term", "level")
        )

    slice_key = [*keys, SLICE]
    df = checkpoint(
        compose_steps(steps.withColumn(SLICE, series.slice_by), slice_key, order_col)
    )
    slices = df.groupBy(*slice_key).agg(
        F.max_by("weight", order_col).alias("weight"),
        F.max_by("term", order_col).alias("term"),
    )
    prev_level = F.lag("term", default=0.0).over(
        Window.partitionBy(*keys).orderBy(SLICE)
    )
    initial_levels = compose_steps(slices, keys, SLICE).select(
        *slice_key, prev_level.alias("_entering")
    )
    return (
        df.join(initial_levels, slice_key)
        .withColumn("level", F.col("weight") * F.col("_entering") + F.col("term"))
        .drop(SLICE, "_entering", "weight", "term")
    )


def compose_steps(steps: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Replace `weight` and `term` with the cumulative composition of the steps in each group.

    A row's level is then `weight * initial level of the group + term`. Rows are streamed in
    Arrow batches; no group is held in memory.
    """
    is_group_start = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(order_col)) == 1
    )
    flagged_df = steps.withColumn("_opens", is_group_start).sortWithinPartitions(
        *keys, order_col
    )
    return flagged_df.mapInArrow(_compose_batches, flagged_df.schema).drop("_opens")


def _compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weight, term = np.ones(1), np.zeros(1)
    for batch in batches:
        # Index 0 holds the previous batch's last row, since a group can span batches.
        weight = np.append(weight[-1], batch["weight"])
        term = np.append(term[-1], batch["term"])
        indices = np.arange(len(term))
        is_group_start = np.append(True, batch["_opens"])
        index_in_group = indices - np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )
        for power in range(int(index_in_group.max()).bit_length()):
            target_indices = indices[index_in_group >= 2**power]
            source_indices = target_indices - 2**power
            term[target_indices] += weight[target_indices] * term[source_indices]
            weight[target_indices] *= weight[source_indices]
        composed = {"weight": pa.array(weight[1:]), "term": pa.array(term[1:])}
        columns = [composed.get(name, batch[name]) for name in batch.schema.names]
        yield pa.record_batch(columns, schema=batch.schema)
