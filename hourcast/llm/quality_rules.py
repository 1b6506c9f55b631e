"""Text quality rules with per-language, per-source thresholds, using only the DataFrame API.

Typical word length and uppercase ratio vary by language and site, so no signal has a fixed
threshold. Each group's quartiles are estimated with mergeable quantile sketches, and a document
fails a rule if it is an outlier by interquartile range (IQR). Unlike a percentile cutoff, this
removes nothing from a group that contains only clean documents.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.arrays import let
from hourcast.llm.expressions import WORD_PATTERN, has_word
from hourcast.llm.tables import (
    materialize,
    deduplicate_by_key,
    read_table,
    ensure_min_partitions,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


class Rule(NamedTuple):
    """A quality signal `count / per`, with a minimum IQR for groups with little variation."""

    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def signal(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.03),
    "non_letters": Rule("n_non_letters", "word_chars", 0.06),
    "capitals": Rule("n_capitals", "word_chars", 0.06),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.06),
}


def apply_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_group_docs: int = 50
) -> DataFrame:
    """Return each document's text counts along with `base_failed`, `failed_rules` and `kept`.

    A document fails the base check if it has fewer than 20 words or more than 30% of its words
    are in repeated windows. The remaining documents determine the thresholds for their `lang` and
    `source`: `iqr_multiplier` IQRs beyond the quartiles. Groups smaller than `min_group_docs` fall
    back to language-level thresholds, then to corpus-level ones. Thresholds are inclusive.

    Null or blank text has all-zero counts and fails the base check. A null `lang` or `source` is
    treated as a regular group. Text is never truncated. Null and duplicate ids are handled by
    `deduplicate_by_key`, other columns are ignored, and empty input produces empty output.
    """
    docs = ensure_min_partitions(
        deduplicate_by_key(docs.select("doc_id", "text", "lang", "source"))
    )
    counts = materialize(
        docs.select("doc_id", "lang", "source", *_text_count_columns(F.col("text")))
    )
    counts = counts.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    # Materializing lets Spark broadcast the thresholds if they are small, or else use a skew join.
    thresholds = materialize(
        _compute_group_thresholds(counts, iqr_multiplier, min_group_docs)
    )
    violations = [
        F.when(~rule.signal.between(F.col(name)["low"], F.col(name)["high"]), name)
        for name, rule in RULES.items()
    ]
    return (
        counts.withColumn("group", _scope_keys()[0])
        .join(thresholds, "group", "left")
        .select(
            *counts.columns, F.array_compact(F.array(*violations)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _text_count_columns(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), has_word)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text."""

    def hash_windows(hashes: Column) -> Column:
        starts = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
        )
        return F.transform(
            starts, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = F.get(sorted_windows, i - 1)
            after = F.get(sorted_windows, i + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    def count_repeats(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda w, i: F.struct(w.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        n_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(all_distinct, 0).otherwise(n_repeated)

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows),
        count_repeats,
    )


def _scope_keys() -> Column:
    """Return a document's grouping keys at the (lang, source), language and corpus levels."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.array(
        F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("[]")
    )


def _compute_group_thresholds(
    counts: DataFrame, iqr_multiplier: float, min_group_docs: int
) -> DataFrame:
    """Compute `low` and `high` per `group` and rule from the narrowest scope with enough data."""

    def compute_bounds(rule: Rule) -> Column:
        quartiles = F.percentile_approx(rule.signal, [0.25, 0.75], _SKETCH_ACCURACY)
        margin = iqr_multiplier * F.greatest(
            quartiles[1] - quartiles[0], F.lit(rule.least_spread)
        )
        low = quartiles[0] - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))

    scope_thresholds = (
        counts.filter("NOT base_failed")
        .withColumn("scope", F.explode(_scope_keys()))
        .groupBy("scope")
        .agg(
            F.count("*").alias("docs"),
            F.struct(
                *(compute_bounds(rule).alias(name) for name, rule in RULES.items())
            ).alias("limits"),
        )
        .filter((F.col("docs") >= min_group_docs) | (F.col("scope") == "[]"))
    )
    return (
        counts.select("lang", "source")
        .distinct()
        .select(
            _scope_keys()[0].alias("group"),
            F.posexplode(_scope_keys()).alias("width", "scope"),
        )
        .join(scope_thresholds, "scope")
        .groupBy("group")
        .agg(F.min_by("limits", "width").alias("limits"))
        .select("group", "limits.*")
    )


def query_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")
