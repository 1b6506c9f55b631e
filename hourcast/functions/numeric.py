"""Missing values, decimal rounding and strict number parsing."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"

# Floating-point sums vary slightly with row order. Rounding to ten decimals masks the difference.
STABLE_DECIMALS = 10


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return false for NaN and infinities, using a range check for Parquet predicate pushdown."""
    return as_column(column).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    if isinstance(column, str):
        # A SQL expression takes one JVM call instead of dozens, which matters for wide tables.
        return F.expr(f"if(abs(`{column}`) < double('inf'), `{column}`, null)")
    return F.when(F.abs(column) < float("inf"), column)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def round_float_noise(column: Column | str) -> Column:
    """Round to `STABLE_DECIMALS` to remove floating-point noise caused by summation order."""
    return F.round(column, STABLE_DECIMALS)


def round_half_up(column: Column | str, decimals: int) -> Column:
    """Round half away from zero, ignoring float noise: 0.35 - 0.1 rounds to 0.3, not 0.2."""
    return F.round(round_float_noise(column), decimals)


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a double, returning null if invalid and infinity on overflow."""
    return F.when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def is_int32(number: Column) -> Column:
    """Check whether a double is an integer in the signed 32-bit range."""
    return (number == F.rint(number)) & number.between(-(2**31), 2**31 - 1)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. Null values become `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
