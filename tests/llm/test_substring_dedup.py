"""Tests that recompression-based deduplication matches a brute-force comparison of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm.substring_dedup import (
    query_substring_dedup,
    remove_repeated_passages,
    find_window_anchors,
)
from hourcast.llm.words import SpanHasher, mix64
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_by_id,
    documents,
    random_words,
    canonical_text_by_id,
    split_words,
)


def brute_force_substring_dedup(text_by_id, window):
    seen = set()
    for doc_id, text in sorted(text_by_id.items()):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, (deduped_text, len(words), len(removed_indices), removed_indices)


@settings(max_examples=300, database=None, derandomize=True, deadline=None)
@given(st.tuples(*[st.lists(st.integers(1, 4), max_size=70)] * 4), st.integers(1, 60))
def test_identical_windows_have_same_anchor_regardless_of_context(parts, window):
    prefix, passage, gap, suffix = parts
    symbols = [*prefix, *passage, *gap, *passage, *suffix, *[5] * window]
    hashes = mix64(np.array(symbols, np.uint64))
    starts = np.arange(len(symbols) - window + 1)
    anchor_by_window = {}
    anchors = find_window_anchors(hashes, SpanHasher(hashes), starts, window)
    for start, anchor_id, position in zip(starts, *anchors):
        anchor = anchor_id, position - start
        assert (
            anchor_by_window.setdefault(tuple(symbols[start : start + window]), anchor)
            == anchor
        )


@pytest.mark.parametrize("window", [3, 20, 50])
def test_dedup_matches_brute_force_on_periodic_text_and_edge_cases(spark, window):
    rng = random.Random(window)
    passage = random_words("passage", 120)
    texts = [
        passage,
        passage[: window - 1],
        passage[7 : 7 + window],
        ["a"] * 200,
        ["a", "b"] * 90,
    ]
    texts += [rng.choices("ab", [9, 1], k=400) for _ in range(8)]
    texts += [
        random_words(n, n) + passage[n : 3 * n] + random_words(f"after {n}", 9)
        for n in range(40)
    ]
    rows = [
        *enumerate(map("\t\n ".join, texts), start=-3),
        *EDGE_CASE_ROWS,
        (950, LONG_TEXT[-900:]),
    ]

    result_df = remove_repeated_passages(documents(spark, rows), window)
    actual = {
        doc_id: (
            *fields,
            {i for span in removed_spans for i in range(span["start"], span["stop"])},
        )
        for doc_id, (*fields, removed_spans) in collect_by_id(
            result_df, *result_df.columns[1:]
        ).items()
    }
    assert actual == dict(
        brute_force_substring_dedup(canonical_text_by_id(rows), window)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.usefixtures("shuffle_output_keeps_getting_lost")
def test_query_matches_sql_with_shuffle_output_loss(spark, sample_dir):
    assert_matches_sql(
        query_substring_dedup(spark, sample_dir), "substring_dedup", sample_dir
    )
