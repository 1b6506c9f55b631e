"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix and size filters: shingles are sorted by word rarity. Similar sets must share a prefix
   shingle and a size band, so these two values form the bucket key.
2. Bitmap filter: buckets are split into tiles of bounded size, holding a hashed bitmap of each
   set. The Hamming distance between two bitmaps gives an upper bound on the overlap of their sets.
3. Verification: the sorted shingle arrays of the few remaining candidate pairs are intersected.

The filters produce no false negatives. Documents with identical sets are collapsed into one node.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.buckets import link_within_buckets, filter_shared_buckets
from hourcast.llm.tables import (
    select_document_texts,
    join_summary,
    leaves_one_table,
    materialize,
    read_table,
    ensure_min_partitions,
)
from hourcast.llm.totals import sum_over_partitions
from hourcast.llm.union_find import find_roots
from hourcast.llm.words import (
    SpanHasher,
    Words,
    iter_bounded_batches,
    concat_ranges,
    find_run_starts,
)

_WORD_SLOTS = 1 << 20
_PAIRS_PER_BATCH = 10_000
_SKETCH_SCHEMA = (
    "doc_id long, size long, digest binary, bitmap binary, prefix array<long>"
)
_LINK_SCHEMA = "src long, dst long"


@leaves_one_table
def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the lowest `doc_id` in its component.

    Texts are split on ASCII whitespace, and A-Z are lower-cased. A document's shingle set holds
    its distinct n-grams of `shingle_words` words, or its whole word sequence if that is shorter.
    Two documents are linked if their Jaccard similarity is at least `min_percent` percent.

    A null or blank text has an empty set and forms a singleton component. Texts are never
    truncated. Missing and duplicate ids are handled by `deduplicate_by_key`. Other columns are
    ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    texts = ensure_min_partitions(select_document_texts(docs))
    word_counts = sum_over_partitions(
        texts.select("text"), _count_words, (_WORD_SLOTS,)
    )
    matcher = _JaccardMatcher(
        shingle_words, min_percent, np.log2(1 + word_counts).astype(np.uint8)
    )
    sketches = materialize(texts.mapInArrow(matcher.sketch, _SKETCH_SCHEMA))

    representatives = (
        sketches.filter("size > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    doc_nodes = materialize(
        join_summary(sketches, representatives, "digest", "left").select(
            "doc_id", "size", F.coalesce("node", "doc_id").alias("node")
        )
    )
    duplicate_ids = doc_nodes.filter("doc_id != node").select("doc_id")
    prefixes = join_summary(
        sketches.drop("digest", "bitmap"), duplicate_ids, "doc_id", "left_anti"
    )
    postings = _build_prefix_postings(materialize(prefixes), min_percent)
    bitmaps = sketches.select(F.col("doc_id").alias("node"), "size", "bitmap")

    def verify_candidates(tile_members: DataFrame) -> DataFrame:
        member = F.struct("node", "component", "probe", "size", "bitmap")
        tiles = (
            tile_members.join(bitmaps, "node")
            .groupBy("tile")
            .agg(F.collect_list(member).alias("seats"))
        )
        pairs = tiles.mapInArrow(matcher.bound_tiles, _LINK_SCHEMA).distinct()
        # Rename both sides the same way so Spark reuses one shuffle of the texts for both joins.
        for side in ("src", "dst"):
            pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
        return pairs.mapInArrow(matcher.intersect_pairs, _LINK_SCHEMA)

    forest = link_within_buckets(filter_shared_buckets(postings), verify_candidates)
    return find_roots(doc_nodes, forest, "node", "component_id").select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def _build_prefix_postings(sketches: DataFrame, min_percent: int) -> DataFrame:
    """Emit a posting per prefix shingle and size band, from a set's size to its largest match size.

    The rank is the shingle's position in the prefix. It is lowest in the set with the fewest rarer
    shingles, which makes that set a good bucket leader.
    """
    max_match_size = F.expr(f"size * 100 div {min_percent}")
    bands = F.sequence(F.length(F.bin("size")), F.length(F.bin(max_match_size)))
    return (
        sketches.select("doc_id", "prefix", F.explode(bands).alias("band"))
        .select("doc_id", "band", F.posexplode("prefix").alias("rank", "shingle"))
        .selectExpr("xxhash64(band, shingle) AS bucket", "doc_id AS node", "rank")
    )


def _count_words(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
    for batch in iter_bounded_batches(batches):
        np.add.at(
            counts,
            Words.split(pc.ascii_lower(batch["text"])).hashes() % _WORD_SLOTS,
            1.0,
        )


@dataclass(frozen=True)
class _JaccardMatcher:
    """Executor-side steps of the join. `commonness` holds the log count of each word hash slot."""

    shingle_words: int
    min_percent: int
    commonness: np.ndarray

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. High bits sort rare shingles first."""
        words = Words.split(pc.ascii_lower(texts))
        hashes = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        stops = starts + np.repeat(np.minimum(words.counts, self.shingle_words), counts)
        word_log_freqs = self.commonness[hashes % _WORD_SLOTS]
        shingle_log_freqs = word_log_freqs[
            np.minimum(starts + np.arange(self.shingle_words)[:, None], stops - 1)
        ]
        min_log_freq = shingle_log_freqs.min(axis=0).astype(np.int64)
        mean_log_freq = (
            shingle_log_freqs.sum(axis=0, dtype=np.int64) // self.shingle_words
        )
        content_hashes = (SpanHasher(hashes)(starts, stops) >> 13).view(np.int64)
        for shingles in np.split(
            min_log_freq << 57 | mean_log_freq << 51 | content_hashes,
            np.cumsum(counts)[:-1],
        ):
            shingles.sort()
            yield shingles[find_run_starts(shingles)]

    def is_link(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            sets = list(self.shingle_sets(batch["text"]))
            prefixes = [
                shingles[: len(shingles) * (100 - self.min_percent) // 100 + 1]
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ],
                    "bitmap": [_parity_bitmap(shingles) for shingles in sets],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    def bound_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [
                column.to_numpy(False) for column in batch["seats"].values.flatten()
            ]
            pairs = (
                pair
                for start, stop in pairwise(batch["seats"].offsets.to_pylist())
                for pair in self._possible_links(
                    *(field[start:stop] for field in fields)
                )
            )
            for pair_batch in batched(pairs, _PAIRS_PER_BATCH):
                src, dst = np.sort(pair_batch, axis=1).T
                yield pa.record_batch({"src": src, "dst": dst})

    def _possible_links(
        self,
        nodes: np.ndarray,
        components: np.ndarray,
        is_probe: np.ndarray,
        sizes: np.ndarray,
        bitmaps: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the candidate pairs in one tile that pass the bitmap filter."""
        width = min(map(len, bitmaps)) // 8
        bits = np.array([_fold_bitmap(bitmap, width) for bitmap in bitmaps])
        for probe_idx in np.flatnonzero(is_probe):
            other_indices = np.flatnonzero(
                ~is_probe & (components > components[probe_idx])
            )
            distances = np.bitwise_count(bits[other_indices] ^ bits[probe_idx]).sum(
                axis=1, dtype=np.int64
            )
            total_sizes = sizes[other_indices] + sizes[probe_idx]
            max_overlap = np.minimum(
                (total_sizes - distances) // 2,
                np.minimum(sizes[other_indices], sizes[probe_idx]),
            )
            candidate_indices = other_indices[self.is_link(max_overlap, total_sizes)]
            yield from (
                (nodes[probe_idx], candidate) for candidate in nodes[candidate_indices]
            )

    def intersect_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "src_text"):
            pairs = zip(
                self.shingle_sets(batch["src_text"]),
                self.shingle_sets(batch["dst_text"]),
            )
            is_match = [
                self.is_link(_intersection_size(src, dst), len(src) + len(dst))
                for src, dst in pairs
            ]
            yield batch.select(["src", "dst"]).filter(is_match)


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap by flipping one bit per shingle, so a differing bit implies an unshared shingle."""
    num_bits = max(64, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def _fold_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    """XOR-fold a set's bitmap into its equivalent at a smaller `width`, given in 64-bit words."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def query_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, min_percent=90)
