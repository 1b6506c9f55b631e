"""Column expressions shared by the text operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def has_word(text: Column) -> Column:
    """Return whether `text` contains a non-whitespace character."""
    return F.ltrim(text, F.lit(string.whitespace)) != ""


def uniform(key_col: str, seed: int) -> Column:
    """Hash `key_col` to a uniform value in (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 12) + 0.5) / 2.0**52
