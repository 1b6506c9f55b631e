"""Rolling sums, minima and maxima per location, over time-based window frames.

For example:

    past_day = TimeFrame(-DAY, timedelta(0))
    with_rolling_totals(rows, rain=past_day.of(F.sum, "precipitation"))
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.numeric import as_column
from hourcast.functions.times import to_micros
from hourcast.operators.ordered import RunningAggregate, transform_series
from hourcast.operators.skew import repartition_for_window, transform_with_skew_handling
from hourcast.schema import KEY


@dataclass(frozen=True)
class TimeFrame:
    """A per-location window frame from `start` to `end`, inclusive, relative to a row's time."""

    start: timedelta
    end: timedelta

    def of(self, aggregate: Callable[..., Column], value: Column | str) -> "FrameTotal":
        """Define an `F.sum`, `F.min` or `F.max` of `value` over this frame.

        The aggregate is null if the frame has no non-null values.
        """
        return FrameTotal(self, aggregate, as_column(value))


@dataclass(frozen=True, eq=False)
class FrameTotal:
    """A rolling aggregate specification, created by `TimeFrame.of`."""

    frame: TimeFrame
    aggregate: Callable[..., Column]
    value: Column


def with_rolling_totals(rows: DataFrame, **specs: FrameTotal) -> DataFrame:
    """Add a column for each rolling aggregate in `specs`."""
    return transform_with_skew_handling(
        rows,
        ["location_name"],
        usual=lambda regular_rows: _aggregate_in_single_window(
            repartition_for_window(regular_rows, ["location_name"]), specs
        ),
        hot=lambda hot_rows, _count: _aggregate_in_blocks(hot_rows, specs),
    )


def _aggregate_in_single_window(
    rows: DataFrame, specs: dict[str, FrameTotal]
) -> DataFrame:
    location_window = Window.partitionBy("location_name").orderBy("_micros")

    def build_rolling_aggregate(spec: FrameTotal) -> Column:
        frame = location_window.rangeBetween(
            to_micros(spec.frame.start), to_micros(spec.frame.end)
        )
        return spec.aggregate(spec.value).over(frame)

    rows = rows.withColumn("_micros", F.unix_micros("time"))
    return rows.withColumns(
        {name: build_rolling_aggregate(spec) for name, spec in specs.items()}
    ).drop("_micros")


def _aggregate_in_blocks(rows: DataFrame, specs: dict[str, FrameTotal]) -> DataFrame:
    """Compute rolling aggregates across many tasks, at a cost independent of the rows per frame.

    Time is split into blocks of the frame's length, so every frame is a suffix of one block plus
    a prefix of the next. Both are running aggregates: the suffix runs backward from a block's end
    and the prefix runs forward from a block's start.
    """

    def build_frame_entries(frame_id: int, frame: TimeFrame) -> DataFrame:
        values = {
            name: spec.value for name, spec in specs.items() if spec.frame == frame
        }
        return _build_block_entries(rows, frame, values).withColumn(
            "_frame", F.lit(frame_id)
        )

    frames = enumerate(dict.fromkeys(spec.frame for spec in specs.values()))
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    running_aggs = {
        name: RunningAggregate(name, spec.aggregate) for name, spec in specs.items()
    }
    partial_results = transform_series(
        reduce(
            union, (build_frame_entries(frame_id, frame) for frame_id, frame in frames)
        ),
        ["location_name", "_frame", "_block", "_direction"],
        "_order",
        lambda block_entries, series: series.scan(block_entries, **running_aggs),
    )
    final_aggs = (spec.aggregate(name).alias(name) for name, spec in specs.items())
    return rows.join(
        partial_results.filter("_asks").groupBy(*KEY).agg(*final_aggs), KEY
    )


def _build_block_entries(
    rows: DataFrame, frame: TimeFrame, values: dict[str, Column]
) -> DataFrame:
    """Explode each row into a value entry and a query entry per scan direction.

    The value entry holds `values` at the row's time. The query entry reads the running aggregate
    at the frame's end when scanning forward, or at its start when scanning backward.
    """
    direction = F.col("_direction")
    is_query = F.col("_asks")
    position = F.col("_position")
    boundary_offset = F.when(direction > 0, to_micros(frame.end)).otherwise(
        to_micros(frame.start)
    )
    offset_in_block = F.pmod(position, F.lit(to_micros(frame.end - frame.start) + 1))
    return (
        rows.withColumn("_direction", F.explode(F.lit([1, -1])))
        .withColumn("_asks", F.explode(F.lit([False, True])))
        .withColumn(
            "_position",
            F.unix_micros("time") + F.when(is_query, boundary_offset).otherwise(0),
        )
        # A block-aligned frame is fully covered by the prefix, so it needs no suffix.
        .filter((direction > 0) | (offset_in_block > 0))
        .select(
            *KEY,
            direction,
            is_query,
            (position - offset_in_block).alias("_block"),
            # Sort a query entry directly after the value entry at the same position.
            (2 * direction * position + is_query.cast("long")).alias("_order"),
            *(F.when(~is_query, value).alias(name) for name, value in values.items()),
        )
    )
