"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigram and bigram counts, one on the target documents
and one on the whole corpus. A document's weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k samples by weight without replacement.

Raw ratios would favour long texts and overfit to noise in the target, so each n-gram's ratio uses
its upper confidence bound, clipped at one. A document is only penalised for n-grams that are
significantly underrepresented in the target, beyond a small allowance proportional to its length.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.expressions import uniform
from hourcast.llm.tables import (
    select_document_texts,
    materialize,
    read_table,
    ensure_min_partitions,
)
from hourcast.llm.totals import sum_over_partitions
from hourcast.llm.words import (
    Words,
    iter_bounded_batches,
    combine_hashes,
    find_run_starts,
)
from hourcast.operators.ranking import number_rows

# Each n-gram is counted in one slot per table, so a hash collision in one table cannot penalise it.
_NUM_HASH_TABLES = 3
_SLOT_BITS = 19

# Three standard deviations: the square root of a count has a standard deviation of 0.5.
_ROOT_MARGIN = 1.5

# Added back per n-gram to offset the penalty that hash collisions impose on a clean text.
_COLLISION_ALLOWANCE = 0.0005

# Bigrams in a run of at least this many identical words share one hash, regardless of the word.
_REPETITION_WORDS = 6


def compute_importance_weights(
    docs: DataFrame,
    target_ids: DataFrame,
    max_target_docs: int = 100_000,
    tolerance: float = 2.0,
) -> DataFrame:
    """Compute each document's `log_weight`, which is 0 for a text consistent with the target.

    The target model is fitted on the documents whose `doc_id` is in `target_ids`, sampled down to
    at most `max_target_docs`. The raw model is fitted on all documents. An n-gram may be
    `tolerance` times rarer in the target before it is penalised. If there are no target
    documents, all log weights are 0.

    Null or blank texts get a null weight, and texts are never truncated. Missing and duplicate
    ids are handled by `deduplicate_by_key`. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = ensure_min_partitions(select_document_texts(docs))
    target_sample = (
        target_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_target_docs)
        .withColumn("in_target", F.lit(True))
    )
    flagged_texts = texts.join(F.broadcast(target_sample), "doc_id", "left").fillna(
        {"in_target": False}
    )
    raw_counts, target_counts = sum_over_partitions(
        flagged_texts, _count_ngrams, (2, _NUM_HASH_TABLES, 1 << _SLOT_BITS)
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    upper_bounds = tolerance * (np.sqrt(target_counts) + _ROOT_MARGIN) ** 2
    log_ratios = np.log(
        upper_bounds / np.maximum(expected_counts, upper_bounds)
    ).astype(np.float32)
    return texts.mapInArrow(
        partial(_compute_log_weights, log_ratios), "doc_id long, log_weight double"
    )


def resample(
    weights: DataFrame,
    count: int | None = None,
    min_weight: float = 0.05,
    temperature: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `log_weight` and a `kept` flag marking a Gumbel top-k sample of `count` rows.

    `count` defaults to the number of documents with a weight of at least `min_weight`. A
    `temperature` below 1 reduces randomness. Rows with a null weight are never selected. The noise
    is derived from `seed` and `doc_id`, and ties are broken by `doc_id`.
    """
    weights = materialize(weights.select("doc_id", "log_weight"))
    if count is None:
        count = weights.filter(F.col("log_weight") >= math.log(min_weight)).count()
    gumbel_score = F.col("log_weight") / temperature - F.log(
        -F.log(uniform("doc_id", seed))
    )
    ranked, _ = number_rows(
        weights, [gumbel_score.desc_nulls_last(), "doc_id"], "place"
    )
    is_selected = F.col("log_weight").isNotNull() & (F.col("place") <= count)
    return ranked.select("doc_id", "log_weight", is_selected.alias("kept"))


def resample_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample `docs`, targeting documents labelled as high quality (`quality` 1) and not `toxic`."""
    target_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return resample(compute_importance_weights(docs, target_labels), temperature=0.25)


def _hash_ngrams(words: Words) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the slot in each hash table and the text index of every unigram and bigram."""
    hashes = words.hashes()
    text_indices = words.owners
    is_same_text = text_indices[:-1] == text_indices[1:]
    bigrams = combine_hashes(hashes[:-1], hashes[1:])
    run_lengths = np.diff(find_run_starts(hashes, text_indices), append=len(hashes))
    bigrams[np.repeat(run_lengths >= _REPETITION_WORDS, run_lengths)[1:]] = 0
    ngrams = np.concatenate([hashes, bigrams[is_same_text]]).view(np.int64)
    slots = [
        ngrams >> table * _SLOT_BITS & (1 << _SLOT_BITS) - 1
        for table in range(_NUM_HASH_TABLES)
    ]
    return slots, np.concatenate([text_indices, text_indices[1:][is_same_text]])


def _count_ngrams(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
    for batch in iter_bounded_batches(batches):
        slots, text_indices = _hash_ngrams(Words.split(batch["text"]))
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)[text_indices]
        for raw_counts, target_counts, table_slots in zip(*counts, slots):
            np.add.at(raw_counts, table_slots, 1.0)
            np.add.at(target_counts, table_slots[in_target], 1.0)


def _compute_log_weights(
    log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        words = Words.split(batch["text"])
        slots, text_indices = _hash_ngrams(words)
        max_log_ratios = np.max(
            [ratios[table_slots] for ratios, table_slots in zip(log_ratios, slots)],
            axis=0,
        )
        sums = np.bincount(
            text_indices, max_log_ratios + _COLLISION_ALLOWANCE, len(batch)
        )
        log_weights = pa.array(np.minimum(sums, 0.0), mask=words.counts == 0)
        yield pa.record_batch({"doc_id": batch["doc_id"], "log_weight": log_weights})


def query_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log weight and `kept` flag for a high-quality, non-toxic target."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_labels(docs, labels)
