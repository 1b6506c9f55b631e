"""Language identification using unigram models that share a public subword vocabulary.

Each language is modelled as a distribution over subword pieces. The forward algorithm sums a
text's likelihood over all segmentations, so no single tokenisation is imposed on every language.
The probabilities are learned by expectation maximisation, with one Spark job per iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.arrays import index_of, array_literal
from hourcast.llm.expressions import uniform
from hourcast.llm.tables import (
    select_document_texts,
    materialize,
    read_table,
    ensure_min_partitions,
)
from hourcast.llm.totals import sum_over_partitions
from hourcast.llm.vocabulary import Vocabulary
from hourcast.llm.words import Words, iter_bounded_batches

UNDETERMINED = "und"

# Bounds the size of the model, which is sent to every task and has one value per piece and language.
MAX_LANGUAGES = 500

# Added to each piece's expected count so that no text has zero probability in any language.
_SMOOTHING = 0.01

_LETTER = r"\p{L}"


class _LatticeEdges(NamedTuple):
    """A batch of lattice edges, at most one per word so that updates can be vectorised."""

    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class _Trie:
    """A byte-level trie of vocabulary pieces. `steps[n - 1]` is the transition key into node `n`."""

    steps: pd.Index
    pieces: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Trie":
        piece_ids = {
            bytes([value]): piece_id
            for value, piece_id in enumerate(vocabulary.byte_ids)
        }
        piece_ids |= {
            vocabulary.surfaces[piece_id]: piece_id for piece_id in vocabulary.text_ids
        }
        prefixes = sorted(
            {piece[:length] for piece in piece_ids for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            transitions, np.array([piece_ids.get(prefix, -1) for prefix in prefixes])
        )

    def lattice(self, words: Words) -> Iterator[_LatticeEdges]:
        """Yield edges for all piece matches, left to right. Byte `b` of word `w` is node `b + w`."""
        data = np.frombuffer(words.data, np.uint8)
        active_words = np.arange(len(words.starts))
        offset = 0
        while active_words.size:
            word_indices = active_words
            cursors = words.starts[active_words] + offset
            nodes = np.zeros(len(word_indices), np.int64)
            while word_indices.size:
                nodes = self.steps.get_indexer(nodes << 8 | data[cursors]) + 1
                cursors = cursors + 1
                matches = np.flatnonzero(self.pieces[nodes] >= 0)
                matched_words = word_indices[matches]
                sources = words.starts[matched_words] + offset + matched_words
                yield _LatticeEdges(
                    matched_words,
                    sources,
                    cursors[matches] + matched_words,
                    self.pieces[nodes[matches]],
                )
                extendable = np.flatnonzero(
                    (nodes > 0) & (cursors < words.stops[word_indices])
                )
                word_indices = word_indices[extendable]
                cursors = cursors[extendable]
                nodes = nodes[extendable]
            offset += 1
            active_words = active_words[
                words.starts[active_words] + offset < words.stops[active_words]
            ]


@dataclass(frozen=True)
class LanguageModels:
    """Unigram `log_probabilities[piece, language]` and `log_priors` for the sorted `languages`."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    vocabulary: Vocabulary
    trie: _Trie

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each lower-cased text's log-likelihood per language, over all segmentations."""
        occurrences = self.vocabulary.split(pc.utf8_lower(texts))
        encoded = occurrences.strings().dictionary_encode()
        words = Words.of(encoded.dictionary)
        forward = _init_path_sums(words, words.starts, len(self.languages))
        for edges in self.trie.lattice(words):
            _update_path_sums(
                forward,
                edges.sources,
                edges.targets,
                self.log_probabilities[edges.pieces],
            )
        text_indices = occurrences.owners
        word_ids = encoded.indices.to_numpy()
        scores_by_language = forward[words.stops + np.arange(len(words.stops))].T
        return np.column_stack(
            [
                np.bincount(text_indices, scores[word_ids], len(texts))
                for scores in scores_by_language
            ]
        )

    def _predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Memory use grows with the language count, but larger batches rescore common words less often.
        for batch in iter_bounded_batches(
            batches, max_bytes=(1 << 25) // (len(self.languages) + 4)
        ):
            log_joint = self.log_likelihoods(batch["text"]) + self.log_priors
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(
                        batch["text"].is_valid(), predictions, UNDETERMINED
                    ),
                    "score": pc.if_else(batch["text"].is_valid(), posterior, 0.0),
                }
            )

    def _count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, max_bytes=1 << 22):
            words = self.vocabulary.split(pc.utf8_lower(batch["text"]))
            labelled_words = pa.table(
                {"label": batch["label"].take(words.owners), "word": words.strings()}
            )
            grouped = labelled_words.group_by(["label", "word"], use_threads=False)
            word_counts = grouped.aggregate([([], "count_all")])
            yield from word_counts.rename_columns({"count_all": "uses"}).to_batches()

    def _add_expected_counts(
        self, counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        """Accumulate expected piece counts into `counts` using the forward-backward algorithm."""
        for batch in iter_bounded_batches(batches, "word"):
            words, labels = Words.of(batch["word"]), batch["label"].to_numpy()
            lattice = [
                (edges, self.log_probabilities[edges.pieces, labels[edges.words]])
                for edges in self.trie.lattice(words)
            ]
            forward = _init_path_sums(words, words.starts)
            backward = _init_path_sums(words, words.stops)
            for edges, weights in lattice:
                _update_path_sums(forward, edges.sources, edges.targets, weights)
            for edges, weights in reversed(lattice):
                _update_path_sums(backward, edges.targets, edges.sources, weights)
            log_scale = (
                np.log(batch["uses"].to_numpy())
                - forward[words.stops + np.arange(len(batch))]
            )
            for edges, weights in lattice:
                edge_scores = forward[edges.sources] + weights + backward[edges.targets]
                expected_counts = np.exp(edge_scores + log_scale[edges.words])
                np.add.at(counts, (edges.pieces, labels[edges.words]), expected_counts)


def _init_path_sums(words: Words, origins: np.ndarray, *extra_dims: int) -> np.ndarray:
    """Initialise log-space path sums to 0 at each word's origin node and -inf elsewhere."""
    sums = np.full((len(words.data) + len(origins), *extra_dims), -np.inf)
    sums[origins + np.arange(len(origins))] = 0
    return sums


def _update_path_sums(
    sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    sums[targets] = np.logaddexp(
        sums.take(targets, axis=0), sums.take(sources, axis=0) + weights
    )


def train_language_models(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = 2000,
    rounds: int = 4,
) -> LanguageModels:
    """Train one model per `lang` on a sample of up to roughly `docs_per_language` full texts.

    Rows with a null `lang` or no letters in `text` are ignored. Rows are not deduplicated.
    """
    labelled_docs = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    counts_by_lang = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    doc_counts = np.array(list(counts_by_lang.values()), float)
    shape = len(vocabulary.surfaces), len(counts_by_lang)
    uniform_log_probs = np.full(shape, -np.log(shape[0]))
    log_priors = np.log(doc_counts / doc_counts.sum())
    models = LanguageModels(
        list(counts_by_lang),
        log_priors,
        uniform_log_probs,
        vocabulary,
        _Trie.of(vocabulary),
    )
    if not counts_by_lang:
        return models

    sample_fractions = array_literal(
        (docs_per_language / doc_counts).tolist(), "double"
    )
    sample = labelled_docs.withColumn(
        "label", index_of(F.lit(models.languages), F.col("lang"))
    ).where(uniform("doc_id", seed=0) < sample_fractions[F.col("label")])
    partial_counts = sample.mapInArrow(
        models._count_words, "label int, word string, uses long"
    )
    word_counts = materialize(
        partial_counts.groupBy("label", "word").agg(F.sum("uses").alias("uses"))
    )
    for _ in range(rounds):
        piece_counts = (
            sum_over_partitions(word_counts, models._add_expected_counts, shape)
            + _SMOOTHING
        )
        models = replace(
            models, log_probabilities=np.log(piece_counts / piece_counts.sum(axis=0))
        )
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each document's most likely language (`lang_pred`) and its posterior (`score`).

    Predictions use only the text, which is never truncated. Ties go to the first language by name.
    Texts that are null or contain no letters get `und` with score 0, as do all texts if `models`
    has no languages. Missing and duplicate ids are handled by `deduplicate_by_key`. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = select_document_texts(docs)
    if not models.languages:
        default_cols = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        return texts.select("doc_id", *default_cols)
    cleaned_texts = ensure_min_partitions(texts).withColumn(
        "text", F.when(F.col("text").rlike(_LETTER), F.col("text"))
    )
    return cleaned_texts.mapInArrow(
        models._predict, "doc_id long, lang_pred string, score double"
    )


def query_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third flagged `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = train_language_models(docs.where(~is_held_out), Vocabulary.load())
    predictions = identify_languages(docs, models)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
