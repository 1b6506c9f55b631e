"""Tests for language ID: the forward algorithm against brute force, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from hourcast.llm.language_id import (
    identify_languages,
    query_language_id,
    train_language_models,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    read_sample_table,
    canonical_text_by_id,
)

ENGLISH = "the weather will be wet and windy through the whole of the week"
GERMAN = "das Wetter bleibt während der ganzen Woche nass und stürmisch"


@pytest.fixture(scope="module")
def models(spark, vocabulary):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de")]
    rows += [(3, GERMAN, None), (4, None, "fr"), (5, "1", "es")]
    return train_language_models(documents(spark, rows), vocabulary)


def test_likelihood_is_sum_over_all_segmentations(models, vocabulary):
    piece_ids = {
        bytes([value]): piece_id for value, piece_id in enumerate(vocabulary.byte_ids)
    }
    piece_ids |= {
        vocabulary.surfaces[piece_id]: piece_id for piece_id in vocabulary.text_ids
    }

    def list_segmentations(data):
        prefix_lengths = [
            size for size in range(1, len(data) + 1) if data[:size] in piece_ids
        ]
        segmentations = [
            [piece_ids[data[:n]], *rest]
            for n in prefix_lengths
            for rest in list_segmentations(data[n:])
        ]
        return segmentations if data else [[]]

    texts = ["Wetter, naß", "the  week", "\N{GOTHIC LETTER HWAIR}\nin", ""]
    paths_per_text = [
        list_segmentations(f" {text}".lower().encode() if text else b"")
        for text in texts
    ]
    expected = [
        sum(np.exp(models.log_probabilities[p].sum(axis=0)) for p in paths)
        for paths in paths_per_text
    ]
    assert len(paths_per_text[0]) > 20
    assert models.log_likelihoods(pa.array(texts)) == pytest.approx(np.log(expected))
    assert np.exp(models.log_probabilities).sum(axis=0) == pytest.approx([1, 1])


def test_handles_edge_cases_and_predicts_from_full_text(spark, models):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3"),
        (2, GERMAN.upper(), "en"),
        (3, ENGLISH * 99 + GERMAN * 999),
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, rows), models), "lang_pred", "score"
    )
    assert (
        models.languages == ["de", "en"]
        and predictions.keys() == canonical_text_by_id(rows).keys()
    )
    assert {predictions[doc_id] for doc_id in (1, 901, 902, 903)} == {("und", 0.0)}
    assert [predictions[doc_id][0] for doc_id in (2, 3, 907)] == ["de", "de", "en"]
    assert all(
        0.5 <= predictions[doc_id][1] <= 1 for doc_id in (2, 3, 904, 905, 906, 907)
    )


def test_breaks_language_ties_alphabetically(spark, vocabulary):
    docs_df = documents(spark, [(1, "a", "y"), (2, "a", "x")])
    predictions_df = identify_languages(
        docs_df, train_language_models(docs_df, vocabulary, rounds=1)
    )
    assert set(collect_by_id(predictions_df, "lang_pred", "score").values()) == {
        ("x", 0.5)
    }


def test_handles_empty_training_and_inference_input(spark, vocabulary, models):
    empty_df = documents(spark, [])
    untrained_models = train_language_models(empty_df, vocabulary)
    predictions_df = identify_languages(
        documents(spark, [(1, ENGLISH)]), untrained_models
    )
    assert collect_by_id(predictions_df, "lang_pred", "score") == {1: ("und", 0.0)}
    assert identify_languages(empty_df, models).collect() == []


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_pdf = query_language_id(spark, sample_dir).toPandas()
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].merge(
        read_sample_table(sample_dir, "documents").to_pandas()
    )
    assert 0.3 < predictions_pdf.held_out.mean() < 0.37
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
