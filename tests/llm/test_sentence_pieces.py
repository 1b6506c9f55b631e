"""Tests for lossless encoding, Viterbi optimality and BPE parity with SentencePiece."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from hourcast.llm.sentence_pieces import decode_pieces, encode, query_sentence_pieces
from hourcast.llm.vocabulary import DEFAULT_MODEL_FILE
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    read_sample_table,
    canonical_text_by_id,
)

EDGE_CASE_TEXTS = [
    " a",
    "a  b   c ",
    "Hello,\r\nworld\t<s> <0x41>",
    "ﬁ é \N{GOTHIC LETTER HWAIR}x 123",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def texts(small_dir):
    return (
        EDGE_CASE_TEXTS
        + read_sample_table(small_dir, "documents")["text"].to_pylist()[:25]
    )


def best_segmentation_score(text, scores, unknown):
    best_scores = [0.0]
    for stop in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(stop - 16, 0), stop)
            if text[start:stop] in scores
        ]
        path_scores = [
            best_scores[start] + scores[text[start:stop]] for start in starts
        ]
        best_scores.append(max(path_scores, default=best_scores[-1] + unknown))
    return best_scores[-1]


@pytest.mark.parametrize("lookup_pieces", [0, 1 << 22])
def test_viterbi_finds_globally_optimal_segmentation(
    spark, vocabulary, library, texts, lookup_pieces
):
    log_probabilities = vocabulary.log_probabilities
    score_by_id = {
        piece_id: log_probabilities[piece_id] for piece_id in vocabulary.text_ids
    }
    score_by_surface = {
        vocabulary.surfaces[piece_id].decode(): score
        for piece_id, score in score_by_id.items()
    }
    encoded_df = encode(
        documents(spark, enumerate(texts)), vocabulary, lookup_pieces=lookup_pieces
    )
    actual = collect_by_id(encoded_df, "piece_ids", "n_pieces")
    for doc_id, text in enumerate(texts):
        piece_ids, n_pieces = actual[doc_id]
        assert library.decode(piece_ids) == text and n_pieces == len(piece_ids)
        score = sum(score_by_id.get(piece_id, 0) for piece_id in piece_ids)
        assert score == pytest.approx(
            best_segmentation_score(f" {text}", score_by_surface, unknown=0)
        )


def test_bpe_encoding_matches_sentencepiece_ids(spark, vocabulary, library, texts):
    encoded_df = encode(
        documents(spark, enumerate(texts)), vocabulary, "merges", lookup_pieces=500
    )
    expected = {doc_id: (library.encode(text),) for doc_id, text in enumerate(texts)}
    assert collect_by_id(encoded_df, "piece_ids") == expected


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (1, "a▁b"), (2, "a" + "на" * 500)]
    encoded_df = encode(documents(spark, rows), vocabulary, lookup_pieces=50)
    actual = collect_by_id(
        encoded_df.withColumn("text", decode_pieces("piece_ids", vocabulary)), "text"
    )
    assert actual == {
        doc_id: (text or "",) for doc_id, text in canonical_text_by_id(rows).items()
    }


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, lead_byte_id],
        [-1, 10**6, None, 0],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<long>")
    actual = [text for (text,) in values(df, decode_pieces("ids", vocabulary))]
    assert actual == [None, "", "the", "the�", "�" * 4]


def test_query_round_trips_every_document(spark, small_dir):
    actual = collect_by_id(query_sentence_pieces(spark, small_dir), "round_trip")
    assert list(actual.values()) == [(True,)] * len(
        read_sample_table(small_dir, "documents")
    )
