"""Detect documents that contain a benchmark item, verbatim or paraphrased.

The benchmark's passages define a latent space, with term weights fitted on the whole corpus. Each
document passage is projected into that space and compared with the benchmark's by cosine
similarity. A similar pair is only a candidate: the surrounding words are then verified against
the item by longest common subsequence, and a weaker match must also contain the item's answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourcast.llm.latent_index import (
    PASSAGE_WORDS,
    Passages,
    TermWeights,
    tokenize_normalised,
    compute_singular_vectors,
)
from hourcast.llm.tables import (
    select_document_texts,
    materialize,
    read_table,
    ensure_min_partitions,
)
from hourcast.llm.words import iter_bounded_batches

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answered": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    The `overlap` is the fraction of the item's words that occur in order within a window about
    1.5 times its length. A match requires `min_overlap`; or `min_answered_overlap` and the item's
    answer; or `quoted_words` consecutive words of the item. If an item has no answer, its last
    `closing_words` words are used instead. Items shorter than `min_item_words` are skipped because
    they would match by chance.
    """

    min_cosine: float = 0.35
    min_overlap: float = 0.7
    min_answered_overlap: float = 0.5
    quoted_words: int = 13
    closing_words: int = 4
    min_item_words: int = 8


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    rank: int = 128,
    block_bytes: int = 1 << 18,
) -> DataFrame:
    """Return each document's `contaminated` flag, matching `item_ids` and highest `overlap`.

    `benchmark` has `item_id`, `text` and optionally `answer`. It is sent to the tasks in blocks
    of about `block_bytes`, so it can be any size. Each block has its own latent space of `rank`
    dimensions and requires two scans of the corpus. The documents are never shuffled.

    Matching ignores case and punctuation. Null or blank text is never flagged, and an empty
    benchmark flags nothing. Text is never truncated. Duplicate items count once, and an item with
    a null id is detected but not listed. Null and duplicate document ids are handled by
    `deduplicate_by_key`, extra columns are ignored, and empty input produces empty output.
    """
    texts = select_document_texts(docs)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    items = materialize(items.where(F.col("text").isNotNull()).distinct())
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "text", "answer")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    block_matches = (
        _search_benchmark_block(
            ensure_min_partitions(texts), items.where(block_id == n), rules, rank
        )
        for n in range(num_blocks)
    )
    matches = reduce(DataFrame.union, block_matches).groupBy("doc_id")
    matches = matches.agg(
        F.collect_set("item_id").alias("ids"), F.max("overlap").alias("best")
    )
    return texts.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("ids", F.array())).alias("item_ids"),
        F.zeroifnull("best").alias("overlap"),
    )


def _search_benchmark_block(
    texts: DataFrame, items: DataFrame, rules: ContaminationRules, rank: int
) -> DataFrame:
    block = items.toArrow()
    words, answers = (
        tokenize_normalised(block[name].combine_chunks()) for name in ("text", "answer")
    )
    hashes = words.hashes()
    answer_hashes = answers.hashes()
    weights = TermWeights.fit(hashes, texts.select("text").union(items.select("text")))
    basis = compute_singular_vectors(items, weights, rank)
    passages = weights.passages(words, hashes)
    # SVD truncation shrinks a vector. Dividing by its squared norm restores the cosine's scale.
    latent = passages.project(basis)
    latent /= np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-9)
    benchmark_items = [
        BenchmarkItem(
            item_id,
            hashes[slice(*text_span)].tolist(),
            answer_hashes[slice(*answer_span)].tolist(),
            rules,
        )
        for item_id, text_span, answer_span in zip(
            block["item_id"].to_pylist(),
            pairwise(words.bounds),
            pairwise(answers.bounds),
        )
    ]
    index = _BenchmarkIndex(
        weights, basis, passages, latent, benchmark_items, rules.min_cosine
    )
    return materialize(texts.mapInArrow(index.search, from_arrow_schema(_MATCH_SCHEMA)))


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item stored as word hashes, with exact checks to verify candidate matches."""

    item_id: int | None
    words: list[int]
    answer: list[int]
    rules: ContaminationRules

    @cached_property
    def _positions(self) -> dict[int, int]:
        masks = {}
        for position, word in enumerate(self.words):
            masks[word] = masks.get(word, 0) | 1 << position
        return masks

    def overlap(self, tokens: list[int]) -> float:
        """Return the longest common subsequence length over the item length (bit-parallel LCS)."""
        row = full_mask = (1 << len(self.words)) - 1
        for mask in filter(None, map(self._positions.get, tokens)):
            matches = row & mask
            row = ((row + matches) | (row - matches)) & full_mask
        return (len(self.words) - row.bit_count()) / len(self.words)

    def judge(self, tokens: list[int]) -> tuple[float, bool] | None:
        """Return `(overlap, has_answer)` if `tokens` matches the item, otherwise None."""
        rules, size = self.rules, len(self.words)
        lower_bound = min(
            rules.min_overlap, rules.min_answered_overlap, rules.quoted_words / size
        )
        if size < rules.min_item_words or self.overlap(tokens) < lower_bound:
            return None
        stride = max(1, size // 8)
        window_size = size * 3 // 2 + stride
        starts = range(0, max(len(tokens) - window_size, 0) + stride, stride)
        overlap = max(
            self.overlap(tokens[start : start + window_size]) for start in starts
        )
        answer = self.answer or self.words[-rules.closing_words :]
        has_answer = tuple(answer) in _ngram_set(tokens, len(answer))
        threshold = rules.min_answered_overlap if has_answer else rules.min_overlap
        shared_ngrams = _ngram_set(self.words, rules.quoted_words) & _ngram_set(
            tokens, rules.quoted_words
        )
        return (overlap, has_answer) if overlap >= threshold or shared_ngrams else None


def _ngram_set(words: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(n))))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A search index for one benchmark block: its `passages`, `latent` vectors and `items`."""

    weights: TermWeights
    basis: np.ndarray
    passages: Passages
    latent: np.ndarray
    items: list[BenchmarkItem]
    min_cosine: float

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (document, benchmark) passage index pairs with similarity at least `min_cosine`."""
        projected = passages.project(self.basis)
        chunk_size = 1 + (1 << 18) // (1 + len(self.latent))
        for start in range(0, len(projected), chunk_size):
            cosines = projected[start : start + chunk_size] @ self.latent.T
            for flat_index in np.flatnonzero(cosines >= self.min_cosine).tolist():
                yield start + flat_index // len(self.latent), flat_index % len(
                    self.latent
                )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            words = tokenize_normalised(batch["text"])
            hashes = words.hashes()
            doc_ids = batch["doc_id"].to_pylist()
            passages = self.weights.passages(words, hashes)
            matches = set()
            for row, benchmark_row in self.candidates(passages):
                doc = passages.owners[row]
                item = self.items[self.passages.owners[benchmark_row]]
                tokens = hashes[words.bounds[doc] : words.bounds[doc + 1]]
                # The item would start here if the two passages were exactly aligned.
                start = passages.offsets[row] - self.passages.offsets[benchmark_row]
                margin = PASSAGE_WORDS + len(item.words) // 4
                stop = start + len(item.words) + len(item.answer) + margin
                if result := item.judge(tokens[max(start - margin, 0) : stop].tolist()):
                    matches.add((doc_ids[doc], item.item_id, *result))
            rows = [dict(zip(_MATCH_SCHEMA.names, match)) for match in matches]
            yield pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA)


def query_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that have leaked into each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)
