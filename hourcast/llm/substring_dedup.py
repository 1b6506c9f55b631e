"""Substring deduplication: use recompression to remove passages seen earlier in the corpus.

Recompression alternates between replacing runs of a symbol and pairs of symbols with new symbols.
A new symbol's id is a hash of what it replaces, so ids are consistent across tasks without a
shared dictionary, and identical passages get identical symbols except near their boundaries. Each
symbol tracks its *context*: the words that determine it, which yield the same symbol anywhere.

Each window of words selects as its *anchor* a highest-level symbol whose context lies within the
window. Identical windows therefore have identical anchors, and adjacent windows usually share an
anchor, so a whole *span* of windows is shuffled as a single row.

1. A span with a unique anchor contains no duplicates. This rules out most of the corpus.
2. A span identical to an earlier one is a duplicate in its entirety.
3. Spans that share an anchor but differ in content are compared window by window.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.tables import (
    select_document_texts,
    join_summary,
    materialize,
    read_table,
    ensure_min_partitions,
)
from hourcast.llm.words import (
    SpanHasher,
    Words,
    iter_bounded_batches,
    combine_hashes,
    concat_ranges,
    find_run_starts,
)

_SPAN_SCHEMA = "anchor long, content long, doc_id long, start int, length int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: int, stop: int>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start position. Windows are matched against the
    original input, with words split on ASCII whitespace and compared without normalisation. The
    result has `doc_id`, `text` (the remaining words, joined by single spaces), `n_words`,
    `n_removed` and `removed` (ranges of word positions). Two 64-bit hashes identify a passage.

    Null or blank text becomes an empty string, and text shorter than the window keeps all its
    words. Text is never truncated. Null and duplicate ids are handled by `deduplicate_by_key`,
    other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = ensure_min_partitions(select_document_texts(docs))
    spans = materialize(
        texts.mapInArrow(partial(_emit_anchor_spans, window), _SPAN_SCHEMA)
    )
    candidates = _flag_duplicate_spans(materialize(_filter_shared_anchors(spans)))

    unresolved_spans = _filter_shared_anchors(candidates.filter("NOT repeat"))
    windows = texts.join(_group_spans_by_document(unresolved_spans, "anchor"), "doc_id")
    windows = materialize(
        windows.mapInArrow(partial(_expand_spans_to_windows, window), _SPAN_SCHEMA)
    )

    duplicates = candidates.unionByName(_flag_duplicate_spans(windows)).filter("repeat")
    texts_with_spans = texts.join(
        _group_spans_by_document(duplicates), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _filter_shared_anchors(spans: DataFrame) -> DataFrame:
    shared_anchors = (
        spans.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return join_summary(spans, shared_anchors, "anchor", "left_semi")


def _flag_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Flag each span that duplicates an earlier one in a `repeat` column."""
    position = F.struct("doc_id", "start")
    first_occurrences = (
        spans.groupBy("anchor", "content")
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_summary(spans, first_occurrences, ["anchor", "content"], "left")
    is_duplicate = (position > F.col("first")).eqNullSafe(True).alias("repeat")
    return materialize(
        joined.select("anchor", "doc_id", "start", "length", is_duplicate)
    )


def _group_spans_by_document(spans: DataFrame, *extra_cols: str) -> DataFrame:
    span_list = F.collect_list(F.struct("start", "length", *extra_cols))
    return spans.groupBy("doc_id").agg(span_list.alias("spans"))


class _Symbols(NamedTuple):
    """One recompression level: the symbol ids (`names`) and the bounds of their contexts."""

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def compress_runs(self) -> "_Symbols":
        """Collapse each run of a symbol. Its context includes both neighbours, which delimit it."""
        run_starts = find_run_starts(self.names)
        run_lengths = np.diff(run_starts, append=len(self.names))
        symbol_ids = combine_hashes(
            self.names[run_starts], run_lengths.astype(np.uint64)
        )
        return self._decided_by(symbol_ids, run_starts - 1, run_starts + run_lengths)

    def compress_pairs(self) -> "_Symbols":
        """Classify symbols as left or right by id parity and merge each left-right pair."""
        is_left = (self.names & 1).astype(bool)
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        group_starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        right_ids = (
            self.names.take(group_starts + 1, mode="clip") * is_pair_start[group_starts]
        )
        # A left symbol depends on the next symbol, and a right symbol on the previous one.
        last = group_starts + is_left[group_starts]
        return self._decided_by(
            combine_hashes(self.names[group_starts], right_ids), last - 1, last
        )

    def _decided_by(
        self, symbol_ids: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> "_Symbols":
        # Symbols that depend on an out-of-bounds neighbour get a context no window can contain.
        starts = np.append(self.starts, -1)
        stops = np.append(self.stops, self.stops[-1] + 1)
        return _Symbols(symbol_ids, starts[first], stops[last])

    def pick(self, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of windows containing a full context, and their min-hash symbol indices."""
        first = np.searchsorted(self.starts, starts)
        stop = np.searchsorted(self.stops, starts + window, side="right")
        found = first < stop
        sort_keys = self.names >> 32 << 32 | np.arange(len(self.names), dtype=np.uint64)
        bounds = np.column_stack([first[found], stop[found]]).ravel()
        min_keys = np.minimum.reduceat(np.append(sort_keys, sort_keys[-1]), bounds)[::2]
        return found, (min_keys & 0xFFFFFFFF).view(np.int64)


def find_window_anchors(
    hashes: np.ndarray, hash_span: SpanHasher, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor id and anchor position for the window at each of `starts`."""
    positions = np.arange(len(hashes))
    levels = [_Symbols(hashes, positions, positions + 1)]
    # In typical text, level-n contexts span about 9 (4/3)^n - 8 words. Growing them up to half a
    # window makes chance matches rare while still letting many windows share an anchor.
    while 9 * (4 / 3) ** len(levels) - 8 <= window / 2:
        levels.append(levels[-1].compress_runs().compress_pairs())

    anchors = np.empty(len(starts), np.uint64)
    anchor_positions = np.empty(len(starts), np.int64)
    pending = np.arange(len(starts))
    for level in reversed(levels):
        found, symbol_indices = level.pick(starts[pending], window)
        context_hashes = hash_span(
            level.starts[symbol_indices], level.stops[symbol_indices]
        )
        anchors[pending[found]] = combine_hashes(
            level.names[symbol_indices], context_hashes
        )
        anchor_positions[pending[found]] = level.starts[symbol_indices]
        if not (pending := pending[~found]).size:
            break
    return anchors, anchor_positions


def _emit_anchor_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        words = Words.split(batch["text"])
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not starts.size:
            continue
        # Recompress the concatenated texts; a context that crosses documents fits in no window.
        hashes = words.hashes()
        hash_span = SpanHasher(hashes)
        anchors, anchor_positions = find_window_anchors(
            hashes, hash_span, starts, window
        )
        run_starts = find_run_starts(anchors, anchor_positions)
        lengths = np.diff(run_starts, append=len(starts)) + window - 1
        yield _build_span_batch(
            batch, words, hash_span, anchors[run_starts], starts[run_starts], lengths
        )


def _expand_spans_to_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        words = Words.split(batch["text"])
        starts, lengths = _span_positions(batch, words)
        window_counts = lengths - window + 1
        anchors = np.repeat(
            batch["spans"].flatten().field("anchor").to_numpy(), window_counts
        )
        starts = concat_ranges(starts, window_counts)
        lengths = np.full(len(anchors), window)
        yield _build_span_batch(
            batch, words, SpanHasher(words.hashes()), anchors, starts, lengths
        )


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    hash_span: SpanHasher,
    anchors: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = words.owners[starts]
    return pa.record_batch(
        {
            "anchor": anchors.view(np.int64),
            "content": hash_span(starts, starts + lengths).view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": (starts - words.bounds[doc_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
        }
    )


def _span_positions(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-level word offset and the length of each span in the `spans` column."""
    spans = batch["spans"].flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0)
    )
    return (
        spans.field("start").to_numpy() + doc_offsets,
        spans.field("length").to_numpy(),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    range_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    for batch in iter_bounded_batches(batches):
        words = Words.split(batch["text"])
        starts, lengths = _span_positions(batch, words)
        bincount = partial(np.bincount, minlength=len(words.starts) + 1)
        is_removed = np.cumsum(bincount(starts) - bincount(starts + lengths))[:-1] > 0
        doc_masks = np.split(is_removed, words.bounds[1:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": words.join(np.flatnonzero(~is_removed)),
                "n_words": words.counts,
                "n_removed": [np.count_nonzero(mask) for mask in doc_masks],
                "removed": pa.array(map(_true_ranges, doc_masks), pa.list_(range_type)),
            }
        )


def _true_ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    if not flags.any():
        return []
    boundaries = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def query_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return per-document counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
