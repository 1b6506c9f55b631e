"""Array literals and arithmetic on small arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal, avoiding the per-element JVM calls that `F.lit` makes."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").try_cast(
        f"array<{element_type}>"
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column | str) -> Column:
    """Return the sum of the array elements."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two equal-length arrays."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def index_of(values: Column | str, value: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of `value`, or -1 if not found."""
    return (F.array_position(values, value) - 1).cast("int")
