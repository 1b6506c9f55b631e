"""Window functions over ordered series of any length.

A standard window sends an entire series to one task. This module splits long series into slices,
each in its own window partition. Cross-slice state is computed from one summary row per slice and
prepended to each slice as a carry row. The results match those of a standard window.

    with_location_windows(rows, before=Lag("temperature_2m"))
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourcast.functions.numeric import as_column
from hourcast.operators.skew import quantile_slice, transform_with_skew_handling
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.session import checkpoint

SLICE = "_slice"


def _unbounded_preceding_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True, eq=False)
class WindowFunction(ABC):
    """A window function applied to `value`. Each method reads that value from the column `name`."""

    value: Column | str

    @abstractmethod
    def plain(self, name: str, window: WindowSpec) -> Column:
        """Evaluate the function over an unsliced series."""

    @abstractmethod
    def summarise(self, name: str, order_col: str) -> Column:
        """Return the aggregate expression that summarises one slice."""

    def carry(self, name: str, summary_window: WindowSpec) -> Column:
        """Compute each slice's carry value from the slice summaries of its series."""
        return self.plain(name, summary_window)

    def resume(self, name: str, slice_window: WindowSpec) -> Column:
        """Evaluate the function over a slice whose first row holds the carry value."""
        return self.plain(name, slice_window)


class Lag(WindowFunction):
    """The value in the previous row, regardless of gaps in the series."""

    def plain(self, name: str, window: WindowSpec) -> Column:
        return F.lag(name).over(window)

    def summarise(self, name: str, order_col: str) -> Column:
        return F.max_by(name, order_col)


class Lead(WindowFunction):
    """The value in the next row, regardless of gaps in the series."""

    def plain(self, name: str, window: WindowSpec) -> Column:
        return F.lead(name).over(window)

    def summarise(self, name: str, order_col: str) -> Column:
        return F.min_by(name, order_col)

    def resume(self, name: str, slice_window: WindowSpec) -> Column:
        carry_value = F.first(name).over(
            _unbounded_preceding_frame(slice_window, Window.currentRow)
        )
        has_next = F.lead(F.lit(True)).over(slice_window)
        return F.when(has_next, self.plain(name, slice_window)).otherwise(carry_value)


@dataclass(frozen=True, eq=False)
class RunningAggregate(WindowFunction):
    """The cumulative `F.sum`, `F.min` or `F.max` of the value, including the current row."""

    aggregate: Callable[[str], Column]

    def plain(self, name: str, window: WindowSpec) -> Column:
        return self.aggregate(name).over(
            _unbounded_preceding_frame(window, Window.currentRow)
        )

    def summarise(self, name: str, order_col: str) -> Column:
        return self.aggregate(name)

    def carry(self, name: str, summary_window: WindowSpec) -> Column:
        return self.aggregate(name).over(_unbounded_preceding_frame(summary_window, -1))


@dataclass(frozen=True, eq=False)
class SeriesAggregate(WindowFunction):
    """The `F.sum`, `F.min` or `F.max` of the value over the whole series."""

    aggregate: Callable[[str], Column]

    def plain(self, name: str, window: WindowSpec) -> Column:
        return self.aggregate(name).over(
            _unbounded_preceding_frame(window, Window.unboundedFollowing)
        )

    def summarise(self, name: str, order_col: str) -> Column:
        return self.aggregate(name)

    def resume(self, name: str, slice_window: WindowSpec) -> Column:
        return F.first(name).over(
            _unbounded_preceding_frame(slice_window, Window.currentRow)
        )


@dataclass(frozen=True, eq=False)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, which must not be null.

    `slice_by` must be non-decreasing in `order`. If it is omitted, the series are not sliced.
    """

    keys: list[str]
    order: str
    slice_by: Column | None = None

    def settle(self, rows: DataFrame) -> DataFrame:
        """Checkpoint expensive input if the series are sliced, since `scan` then reads it twice."""
        return rows if self.slice_by is None else checkpoint(rows)

    def drop_repeats(self, rows: DataFrame, tie_breaker: str) -> DataFrame:
        """Deduplicate each series on `order`, keeping the row with the lowest `tie_breaker`."""
        if self.slice_by is not None:
            return checkpoint(
                deduplicate_by_key(rows, [*self.keys, self.order], tie_breaker)
            )
        # This window shares its shuffle and sort with subsequent scans.
        window = Window.partitionBy(*self.keys).orderBy(self.order, tie_breaker)
        is_duplicate = F.lag(self.order).over(window).eqNullSafe(F.col(self.order))
        return (
            rows.withColumn("_repeats", is_duplicate)
            .filter(~F.col("_repeats"))
            .drop("_repeats")
        )

    def scan(self, rows: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add a column for each window function. `order` must be unique within each series."""
        rows = rows.withColumns(
            {name: as_column(func.value) for name, func in window_funcs.items()}
        )
        if self.slice_by is None:
            window = Window.partitionBy(*self.keys).orderBy(self.order)
            return rows.withColumns(
                {name: window_funcs[name].plain(name, window) for name in window_funcs}
            )

        rows = rows.withColumn(SLICE, self.slice_by)
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(self.order)
        carry_rows = (
            rows.groupBy(*self.keys, SLICE)
            .agg(
                *(
                    window_funcs[name].summarise(name, self.order).alias(name)
                    for name in window_funcs
                )
            )
            .withColumns(
                {
                    name: window_funcs[name].carry(name, summary_window)
                    for name in window_funcs
                }
            )
        )
        # A carry row has a null `order`, so it sorts first in its slice and is easy to filter out.
        return (
            rows.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(
                {
                    name: window_funcs[name].resume(name, slice_window)
                    for name in window_funcs
                }
            )
            .filter(F.col(self.order).isNotNull())
            .drop(SLICE)
        )


def transform_series(
    rows: DataFrame,
    keys: list[str],
    order_col: str,
    transform: Callable[[DataFrame, Series], DataFrame],
) -> DataFrame:
    """Apply `transform(rows, series)`, with series partitioned by `keys` and sorted by `order_col`.

    Most series are not sliced, so all steps of `transform` share one shuffle. Series too large
    for one task are sliced at quantiles of `order_col` and processed separately.
    """

    def transform_in_slices(hot_rows: DataFrame, count: float) -> DataFrame:
        return transform(
            hot_rows,
            Series(keys, order_col, quantile_slice(hot_rows, F.col(order_col), count)),
        )

    unsliced = Series(keys, order_col)
    return transform_with_skew_handling(
        rows,
        keys,
        usual=lambda regular_rows: transform(regular_rows, unsliced),
        hot=transform_in_slices,
    )


def with_location_windows(rows: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
    """Add a column for each window function, partitioned by location and ordered by time."""
    return transform_series(
        rows,
        ["location_name"],
        "time",
        lambda df, series: series.scan(df, **window_funcs),
    )
