"""SentencePiece encoding using joins and array aggregation, and decoding back to text.

Each distinct word in the corpus is segmented once. Its substrings, up to the maximum piece length,
are joined to the piece table, the matches are grouped into a lattice, and `aggregate` reduces the
lattice to a path. Documents then resolve frequent words through a size-bounded lookup table and
all other words through a join, so hot keys are never shuffled once per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.arrays import let, array_literal
from hourcast.functions.numeric import as_column
from hourcast.llm.tables import (
    select_document_texts,
    join_summary,
    materialize,
    read_table,
    ensure_min_partitions,
)
from hourcast.llm.vocabulary import Vocabulary
from hourcast.llm.words import Words, iter_bounded_batches
from hourcast.session import get_shuffle_partitions

SegmentationAlgorithm = Literal["viterbi", "merges"]

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Number of batches whose word counts are pre-aggregated in Python before being sent to the JVM.
_COUNTS_MERGED = 8


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    algorithm: SegmentationAlgorithm = "viterbi",
    verify: bool = False,
    lookup_pieces: int = 1 << 22,
) -> DataFrame:
    """Tokenize each document, returning its `piece_ids` and `n_pieces`.

    `viterbi` selects the most likely path, as a unigram model does. `merges` repeatedly merges the
    top-ranked pair and reproduces the exact ids a BPE model was trained on. Text is not normalised
    and out-of-vocabulary characters use byte fallback, so both algorithms are lossless. With
    `verify`, a `round_trip` column indicates whether the ids decode to the original text. The
    lookup table sent to each task holds at most `lookup_pieces` ids.

    Null or empty text produces no pieces, and text is never truncated. Ties between paths are
    broken by the longer last piece. Null and duplicate ids are handled by `deduplicate_by_key`,
    other columns are ignored, and empty input produces empty output.
    """
    texts = ensure_min_partitions(select_document_texts(docs)).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, vocabulary), "word string, uses long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    lexicon = materialize(segment_words(word_counts, vocabulary, algorithm))
    encoder = _Encoder.of(vocabulary, _collect_frequent_words(lexicon, lookup_pieces))

    rare_words = texts.mapInArrow(
        encoder.list_rare_words, "doc_id long, position int, word string"
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "piece_ids")))[
        "piece_ids"
    ]
    rare_ids_by_doc = (
        rare_words.join(lexicon, "word")
        .groupBy("doc_id")
        .agg(ordered_ids.alias("rare"))
    )
    compressed = texts.mapInArrow(
        _compress_texts, "doc_id long, size int, packed binary"
    )
    # The shuffle also puts the two Python steps in separate stages, to avoid doubling the workers.
    joined = join_summary(
        compressed.repartition("doc_id"), rare_ids_by_doc, "doc_id", "left"
    )
    schema = (
        "doc_id long, piece_ids array<int>, n_pieces long"
        + ", round_trip boolean" * verify
    )
    return joined.mapInArrow(
        lambda batches: encoder.assemble(verify, _decompress_texts(batches)), schema
    )


def decode_pieces(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Control pieces are skipped. Out-of-vocabulary ids, null ids and byte pieces that are not valid
    UTF-8 decode to U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return F.arrow_udf(decode, "string")(as_column(piece_ids).try_cast("array<int>"))


def segment_words(
    words: DataFrame,
    vocabulary: Vocabulary,
    algorithm: SegmentationAlgorithm = "viterbi",
) -> DataFrame:
    """Add `piece_ids` to a DataFrame of (`word`, `uses`). Words must be distinct and non-empty."""
    find_path, scores = {
        "viterbi": (_viterbi_path, vocabulary.log_probabilities),
        "merges": (_bpe_path, vocabulary.scores),
    }[algorithm]
    surfaces = [
        vocabulary.surfaces[piece_id].decode() for piece_id in vocabulary.text_ids
    ]
    ids = pa.array(vocabulary.text_ids, pa.int32())
    # Safe to broadcast: the size of the piece table depends on the model, not the corpus.
    pieces = words.sparkSession.createDataFrame(
        pa.table({"piece": surfaces, "id": ids, "score": scores[vocabulary.text_ids]})
    )
    start, stop = F.col("start"), F.col("stop")
    starts = F.sequence(F.greatest(stop - max(map(len, surfaces)), F.lit(0)), stop - 1)
    edge = F.struct(
        "stop",
        "start",
        F.coalesce("id", -start - 1).alias("id"),
        F.coalesce("score", F.lit(float(scores.min()) - _UNKNOWN_PENALTY)).alias(
            "score"
        ),
    )
    lattices = (
        # Each word explodes into a much larger lattice, so use more partitions than usual.
        words.repartition(2 * get_shuffle_partitions(words.sparkSession), "word")
        # The aggregation below sorts edges by word, which takes linear time on presorted input.
        .sortWithinPartitions("word")
        .withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(starts))
        .withColumn("piece", F.substring("word", start + 1, stop - start))
        .join(F.broadcast(pieces), "piece", "left")
        .filter("id IS NOT NULL OR stop = start + 1")
        .groupBy("word", "uses")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )
    piece_ids = let(
        find_path(F.col("edges")),
        partial(_apply_byte_fallback, vocabulary, F.col("word")),
    )
    return lattices.select("word", "uses", piece_ids.alias("piece_ids"))


def _viterbi_path(edges: Column) -> Column:
    """Return the ids on the highest-scoring path. `edges` must be sorted by end position."""

    def relax_edge(best: Column, edge: Column) -> Column:
        score = best[edge["start"]]["score"] + edge["score"]
        # Lambdas run in interpreted mode, where `concat` costs twice as much as `array_append`.
        ids = F.array_append(best[edge["start"]]["ids"], edge["id"])
        path = F.struct(score.alias("score"), ids.alias("ids"))
        updated = F.array_append(F.slice(best, 1, edge["stop"]), path)
        return (
            F.when(F.size(best) == edge["stop"], F.array_append(best, path))
            .when(score > best[edge["stop"]]["score"], updated)
            .otherwise(best)
        )

    empty_path = F.struct(
        F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")
    )
    return F.aggregate(
        edges,
        F.array(empty_path),
        relax_edge,
        lambda best: F.element_at(best, -1)["ids"],
    )


def _bpe_path(edges: Column) -> Column:
    """Apply BPE: start from single characters and repeatedly merge the top-ranked adjacent pair."""

    def spans_boundaries(boundaries: Column, edge: Column, n_inner: int) -> Column:
        start_pos = F.array_position(boundaries, edge["start"])
        return (start_pos > 0) & (
            F.array_position(boundaries, edge["stop"]) == start_pos + n_inner + 1
        )

    def merge_best_pair(boundaries: Column, _: Column) -> Column:
        candidates = F.filter(edges, lambda edge: spans_boundaries(boundaries, edge, 1))
        ranked = F.transform(
            candidates, lambda e: F.struct(-e["score"], e["start"].alias("start"))
        )
        inner_boundary = F.get(
            boundaries,
            F.array_position(boundaries, F.array_min(ranked)["start"]).cast("int"),
        )
        return F.coalesce(F.array_remove(boundaries, inner_boundary), boundaries)

    word_length = F.element_at(edges, -1)["stop"]
    return F.aggregate(
        F.array_repeat(F.lit(0), word_length - 1),
        F.sequence(F.lit(0), word_length),
        merge_best_pair,
        lambda boundaries: F.filter(
            edges, lambda edge: spans_boundaries(boundaries, edge, 0)
        )["id"],
    )


def _apply_byte_fallback(vocabulary: Vocabulary, word: Column, path: Column) -> Column:
    """Replace each placeholder id -n (the word's nth character is unknown) with byte pieces."""
    byte_ids = array_literal(vocabulary.byte_ids, "int")

    def expand_piece(piece_id: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring(word, -piece_id, 1)), F.lit(".."), 0
        )
        fallback = F.transform(
            hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
        )
        return F.when(piece_id < 0, fallback).otherwise(F.array(piece_id))

    return F.when(
        F.array_min(path) < 0, F.flatten(F.transform(path, expand_piece))
    ).otherwise(path)


def _count_words(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = (
        pc.value_counts(vocabulary.split(batch["text"]).strings())
        for batch in iter_bounded_batches(batches)
    )
    for chunks in batched(counts, _COUNTS_MERGED):
        by_word = pa.Table.from_struct_array(pa.chunked_array(chunks)).group_by(
            "values", False
        )
        merged = by_word.aggregate([("counts", "sum")])
        yield from merged.rename_columns(["word", "uses"]).to_batches()


def _collect_frequent_words(lexicon: DataFrame, max_pieces: int) -> pa.Table:
    """Collect the most frequent words to the driver, up to a total of `max_pieces` piece ids."""
    freq_bucket = F.floor(4 * F.log2("uses"))
    bucket_sizes = (
        lexicon.groupBy(freq_bucket).agg(F.sum(F.size("piece_ids"))).collect()
    )
    cutoff_bucket = -1
    for bucket, n_pieces in sorted(bucket_sizes, reverse=True):
        if (max_pieces := max_pieces - n_pieces) < 0:
            cutoff_bucket = bucket
            break
    return (
        lexicon.filter(freq_bucket > cutoff_bucket)
        .select("word", "piece_ids")
        .toArrow()
    )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress text with zstd: it dominates the last shuffle and Spark's codec barely shrinks it."""
    codec = pa.Codec("zstd")
    for batch in iter_bounded_batches(batches):
        compressed = [
            codec.compress(text.as_buffer(), asbytes=True) for text in batch["text"]
        ]
        sizes = pc.binary_length(batch["text"]).cast(pa.int32())
        columns = [batch["doc_id"], sizes, pa.array(compressed, pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "size", "packed"])


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in iter_bounded_batches(batches, "packed"):
        texts = [
            codec.decompress(compressed.as_buffer(), size, asbytes=True)
            for compressed, size in zip(batch["packed"], batch["size"].to_pylist())
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


@dataclass(frozen=True)
class _Encoder:
    """Executor-side encoder with a lookup table of frequent words: sorted hashes and piece ids."""

    vocabulary: Vocabulary
    hashes: np.ndarray
    piece_ids: pa.ListArray

    @classmethod
    def of(cls, vocabulary: Vocabulary, frequent_words: pa.Table) -> "_Encoder":
        words, piece_ids = (
            column.combine_chunks() for column in frequent_words.columns
        )
        hashes = Words.of(words).hashes()
        order = np.argsort(hashes)
        compact_type = pa.list_(
            pa.from_numpy_dtype(np.min_scalar_type(len(vocabulary.surfaces)))
        )
        return cls(vocabulary, hashes[order], piece_ids.take(order).cast(compact_type))

    def _places(self, words: Words) -> np.ndarray:
        """Return each word's index in the frequent-word lookup table, or -1 for a rare word."""
        dict_encoded = pa.array(words.hashes()).dictionary_encode()
        unique_hashes = dict_encoded.dictionary.to_numpy()
        lookup_indices = np.searchsorted(self.hashes, unique_hashes)
        found = lookup_indices < len(self.hashes)
        found[found] = self.hashes[lookup_indices[found]] == unique_hashes[found]
        return np.where(found, lookup_indices, -1)[dict_encoded.indices.to_numpy()]

    def list_rare_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            words = self.vocabulary.split(batch["text"])
            rare_indices = np.flatnonzero(self._places(words) < 0)
            doc_indices = words.owners[rare_indices]
            positions = (rare_indices - words.bounds[doc_indices]).astype(np.int32)
            columns = [
                batch["doc_id"].take(doc_indices),
                positions,
                words.strings(rare_indices),
            ]
            yield pa.record_batch(columns, names=["doc_id", "position", "word"])

    def assemble(
        self, verify: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            texts = batch["text"]
            words = self.vocabulary.split(texts)
            lookup_indices = self._places(words)
            is_frequent = lookup_indices >= 0
            frequent_ids = self.piece_ids.take(lookup_indices[is_frequent])
            rare_ids = batch["rare"].flatten()
            lengths = _interleave(
                is_frequent, frequent_ids.value_lengths(), rare_ids.value_lengths()
            )
            ids = _interleave(
                np.repeat(is_frequent, lengths),
                frequent_ids.flatten(),
                rare_ids.flatten(),
            )
            offsets = np.append(0, np.cumsum(lengths))[words.bounds]
            encoded = pa.ListArray.from_arrays(offsets, ids)
            columns = {
                "doc_id": batch["doc_id"],
                "piece_ids": encoded,
                "n_pieces": np.diff(offsets),
            }
            if verify:
                columns["round_trip"] = pc.equal(self.vocabulary.decode(encoded), texts)
            yield pa.record_batch(columns)


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> np.ndarray:
    merged = np.empty(len(mask), np.int32)
    merged[mask], merged[~mask] = true_values, false_values
    return merged


def query_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and check that they decode to the original text."""
    return encode(
        read_table(spark, data_dir, "documents"), Vocabulary.load(), verify=True
    )
