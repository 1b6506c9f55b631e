"""Top-N and deduplication by key, with the limit applied before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `place`. Null keys compare equal.

    Spark applies the limit in every map task before the shuffle (a partial WindowGroupLimit),
    so a hot key shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def deduplicate_by_key(
    df: DataFrame, keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(df, keys, list(order_by), 1).drop("place")
