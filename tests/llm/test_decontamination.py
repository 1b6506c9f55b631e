"""Tests for detecting exact and fuzzy benchmark contamination. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm.decontamination import (
    BenchmarkItem,
    ContaminationRules,
    detect_contamination,
    query_decontamination,
)
from hourcast.llm.latent_index import (
    TermWeights,
    tokenize_normalised,
    compute_singular_vectors,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    random_words,
    read_sample_table,
    canonical_text_by_id,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string, answer string")
    )


def pad_with_random_words(seed, words):
    return " ".join(
        [
            *random_words(f"before {seed}", seed % 50),
            *words,
            *random_words(f"after {seed}", 40),
        ]
    )


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1), st.lists(st.integers(0, 5)))
def test_overlap_matches_longest_common_subsequence_ratio(item_tokens, doc_tokens):
    row = [0] * (len(doc_tokens) + 1)
    for item_token in item_tokens:
        prev_row, row = row, [0]
        for i, doc_token in enumerate(doc_tokens):
            row.append(
                prev_row[i] + 1
                if item_token == doc_token
                else max(row[i], prev_row[i + 1])
            )
    assert BenchmarkItem(1, item_tokens, [], ContaminationRules()).overlap(
        doc_tokens
    ) == row[-1] / len(item_tokens)


def test_singular_vectors_match_numpy(spark):
    rng = random.Random(0)
    terms = random_words("terms", 80)
    texts = [" ".join(rng.choices(terms, k=25)) for _ in range(9)]
    words = tokenize_normalised(pa.array(texts))
    docs_df = documents(spark, enumerate(texts))
    weights = TermWeights.fit(words.hashes(), docs_df)
    matrix = weights.passages(words, words.hashes()).project(
        np.eye(len(weights.idf), dtype="f")
    )
    singular_values = np.linalg.norm(
        matrix @ compute_singular_vectors(docs_df, weights, rank=5), axis=0
    )
    assert singular_values == pytest.approx(np.linalg.svdvals(matrix)[:5], abs=1e-4)


def test_flags_quotes_and_paraphrases_but_not_scattered_words(spark):
    question = random_words("question", 20)
    essay = random_words("essay", 300)
    weak_match = replace_words(question, 0, 2, 5, 8, 11, 14, 16, 19)
    injected_words = {
        1: [f"“{word.upper()}”," for word in question],
        2: replace_words(question, 3, 7, 11, 15, 19),
        3: [*weak_match, "so", "forty", "two"],
        4: weak_match,
        5: question[::-1],
        6: essay[100:130],
        7: ["too", "short", "to", "tell"],
    }
    rows = [
        (doc_id, pad_with_random_words(doc_id, words))
        for doc_id, words in injected_words.items()
    ]
    rows += [*EDGE_CASE_ROWS, (8, " ".join([LONG_TEXT, *essay, *question]))]
    items = [(1, " ".join(question), "Forty-two.")] * 2 + [(2, " ".join(essay), None)]
    items += [
        (3, "too short to tell", None),
        (4, None, None),
        (5, "", ""),
        (None, "?", None),
    ]
    actual = collect_by_id(
        detect_contamination(documents(spark, rows), benchmark(spark, items)),
        "item_ids",
    )
    expected_item_ids = {1: [1], 2: [1], 3: [1], 6: [2], 8: [1, 2]}
    assert actual == {
        doc_id: (expected_item_ids.get(doc_id, []),)
        for doc_id in canonical_text_by_id(rows)
    }


def test_recall_stays_high_with_far_more_items_than_dimensions_and_several_blocks(
    spark,
):
    rng = random.Random(0)
    terms = random_words("terms", 20_000)
    zipf_cum_weights = np.cumsum(1 / np.arange(1, len(terms) + 1)).tolist()

    def sample_words(count):
        return rng.choices(terms, cum_weights=zipf_cum_weights, k=count)

    items = [sample_words(rng.randint(15, 60)) for _ in range(1600)]
    paraphrases = [replace_words(item, *range(3, len(item), 6)) for item in items[:300]]
    texts = [
        sample_words(n) + item + sample_words(50)
        for n, item in enumerate(paraphrases + [[]] * 300)
    ]
    result_df = detect_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, [(n, " ".join(item), None) for n, item in enumerate(items)]),
    )
    contaminated = collect_by_id(result_df.filter("contaminated"), "item_ids")
    assert len(contaminated) >= 0.97 * 300 and all(
        ids == [doc_id] for doc_id, (ids,) in contaminated.items()
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    )
    expected = dict.fromkeys(canonical_text_by_id(EDGE_CASE_ROWS), (False, [], 0.0))
    assert collect_by_id(result_df, "contaminated", "item_ids", "overlap") == expected


def test_query_flags_all_exact_substring_matches(spark, sample_dir):
    def load_normalised_texts(table_name):
        columns = (
            read_sample_table(sample_dir, table_name)
            .select([0, 1])
            .to_pydict()
            .values()
        )
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in zip(*columns)
        }

    items = load_normalised_texts("benchmark").values()
    exact_match_ids = {
        doc_id
        for doc_id, text in load_normalised_texts("documents").items()
        if any(item in text for item in items)
    }
    actual = collect_by_id(
        query_decontamination(spark, sample_dir).filter("contaminated")
    )
    assert (
        exact_match_ids
        and exact_match_ids <= actual.keys()
        and len(actual) <= 1.1 * len(exact_match_ids)
    )
