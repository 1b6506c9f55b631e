"""Latent semantic indexing of TF-IDF passage vectors using a distributed randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hourcast.llm.totals import sum_over_partitions
from hourcast.llm.words import (
    ALPHANUMERIC,
    Words,
    iter_bounded_batches,
    combine_hashes,
    mix64,
    concat_ranges,
    find_run_starts,
)

# Passage length in words. Consecutive passages overlap by half.
PASSAGE_WORDS = 32

# Latin-1, general and CJK punctuation, treated as word separators like ASCII punctuation.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Extra dimensions sampled by the randomised range finder beyond the target rank.
_OVERSAMPLING = 8

# Passages per projection batch, sized so that their term vectors fit in the CPU cache.
_PROJECTION_BATCH_SIZE = 32


def tokenize_normalised(texts: pa.Array) -> Words:
    """Split each text into lower-cased words, treating punctuation as a separator."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return Words.split(normalised, ALPHANUMERIC)


class Passages(NamedTuple):
    """Sparse unit vectors as padded `terms` and `weights` rows, with text indices and word offsets."""

    terms: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    def project(self, basis: np.ndarray) -> np.ndarray:
        """Multiply the passage matrix by `basis`."""
        projected = np.empty((len(self.terms), 1, basis.shape[1]), np.float32)
        for start in range(0, len(self.terms), _PROJECTION_BATCH_SIZE):
            rows = slice(start, start + _PROJECTION_BATCH_SIZE)
            vectors = basis.take(self.terms[rows], axis=0)
            np.matmul(self.weights[rows, None], vectors, out=projected[rows])
        return projected[:, 0]

    def add_transposed(self, acc: np.ndarray, vectors: np.ndarray) -> None:
        """Add the product of the transposed passage matrix and `vectors` to `acc` in place."""
        for terms, weights in zip(self.terms.T, self.weights.T):
            np.add.at(acc, terms, weights[:, None] * vectors)


@dataclass(frozen=True)
class TermWeights:
    """Indexed word hashes and their `idf` weights. Term 0 represents out-of-vocabulary words."""

    words: pd.Index
    idf: np.ndarray

    @classmethod
    def fit(cls, word_hashes: np.ndarray, texts: DataFrame) -> "TermWeights":
        """Fit IDF weights for the given words, treating each passage of `texts` as a document."""
        words = pd.Index(np.unique(word_hashes))
        uniform_weights = cls(
            words, np.append(0, np.ones(len(words))).astype(np.float32)
        )

        def count_doc_freqs(acc: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
            for passages in uniform_weights.read(batches):
                acc += np.bincount(
                    passages.terms[passages.weights > 0], minlength=len(acc)
                )
                acc[0] += len(passages.terms)

        doc_freqs = sum_over_partitions(
            texts, count_doc_freqs, uniform_weights.idf.shape
        )
        idf = uniform_weights.idf * (1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs)))
        return replace(uniform_weights, idf=idf.astype(np.float32))

    def passages(self, words: Words, hashes: np.ndarray) -> Passages:
        """Build overlapping passages that cover every word, weighted by sublinear TF-IDF."""
        stride = PASSAGE_WORDS // 2
        passage_counts = np.maximum((words.counts - 1) // stride, words.counts > 0)
        text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        offsets = stride * concat_ranges(np.zeros_like(passage_counts), passage_counts)
        term_ids = np.append(
            self.words.get_indexer(hashes) + 1, np.zeros(PASSAGE_WORDS, int)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            term_ids.astype(np.int32), PASSAGE_WORDS
        )
        terms = windows[words.bounds[text_indices] + offsets]
        terms *= (
            np.arange(PASSAGE_WORDS) < (words.counts[text_indices] - offsets)[:, None]
        )
        terms.sort(axis=1)

        row_indices = np.arange(len(terms), dtype=np.int32).repeat(PASSAGE_WORDS)
        run_starts = find_run_starts(terms.ravel(), row_indices)
        term_freqs = np.diff(run_starts, append=terms.size).astype(np.float32)
        weights = np.zeros(terms.shape, np.float32)
        weights.ravel()[run_starts] = (1 + np.log(term_freqs)) * self.idf[
            terms.ravel()[run_starts]
        ]
        weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
        return Passages(terms, weights, text_indices, offsets)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Passages]:
        """Yield passages built from the `text` column of `batches`."""
        for batch in iter_bounded_batches(batches):
            words = tokenize_normalised(batch["text"])
            yield self.passages(words, words.hashes())


def compute_singular_vectors(
    texts: DataFrame, weights: TermWeights, rank: int
) -> np.ndarray:
    """Compute right singular vectors of the passage matrix A of `texts` (Halko et al., 2011).

    One job computes the sketch A^T Omega for a random sign matrix Omega; Q is the sketch's
    orthonormal basis. A second job computes the Gram matrix (AQ)^T (AQ), whose eigenvectors rotate
    Q into the singular vectors. The size of both aggregates depends only on the term count and the
    rank. Power iteration is omitted because it would spend the whole rank on the dominant topics,
    making passages on other topics unretrievable.
    """
    width = min(rank + _OVERSAMPLING, len(weights.idf))

    def accumulate_sketch(acc: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for passages in weights.read(batches):
            # Derive each row's signs from its terms so they do not depend on the partitioning.
            seeds = mix64(passages.terms.astype(np.uint64)).sum(axis=1, keepdims=True)
            sign_bits = combine_hashes(seeds, np.arange(width, dtype=np.uint64)) & 1
            passages.add_transposed(acc, 2.0 * sign_bits - 1)

    sketch = sum_over_partitions(texts, accumulate_sketch, (len(weights.idf), width))
    basis = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)

    def accumulate_gram(acc: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for passages in weights.read(batches):
            projected = passages.project(basis)
            acc += projected.T @ projected

    rotation = np.linalg.eigh(
        sum_over_partitions(texts, accumulate_gram, (width, width))
    ).eigenvectors
    return np.ascontiguousarray(basis @ rotation[:, ::-1][:, :rank], np.float32)
