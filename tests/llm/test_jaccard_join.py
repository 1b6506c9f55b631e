"""Tests that the Jaccard join finds the same components as an all-pairs comparison."""

import random

import pytest

from hourcast.llm.jaccard_join import jaccard_components, query_jaccard_components
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_by_id,
    documents,
    replace_words,
    random_words,
    canonical_text_by_id,
    shingles,
    cluster_by_similarity,
    split_words,
)


@pytest.mark.usefixtures("tiny_tiles")
def test_components_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    base_words = random_words("family", 130)
    boundary_words = random_words("border", 74)
    texts = [
        boundary_words,
        boundary_words[:60],
        boundary_words[:48],
        ["Ab", "c"],
        ["aB", "C"],
        ["É"],
        ["é"],
        ["z"] * 9,
    ]
    texts += [["z"] * 90, *[base_words] * 20]
    for n in range(70):
        texts.append(
            replace_words(base_words, *rng.sample(range(130), n % 6), mark=f"m{n % 9}")
        )
    # These two are near-duplicates of each other, but not of the base text.
    texts += [
        replace_words(base_words, 10, 30, 50, 70),
        replace_words(base_words, 10, 30, 50, 70, 90),
    ]
    rows = [
        *enumerate(map(" ".join, texts), start=-3),
        *EDGE_CASE_ROWS,
        (950, LONG_TEXT[500:]),
    ]

    shingle_sets = {
        doc_id: shingles(split_words((text or "").encode().lower().decode()), 5)
        for doc_id, text in canonical_text_by_id(rows).items()
    }
    component_ids = cluster_by_similarity(shingle_sets, 80)
    actual = collect_by_id(
        jaccard_components(documents(spark, rows)), "n_shingles", "component_id"
    )
    assert actual == {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }
    # 56/70 shingles is exactly the 80% threshold and crosses size bands; 44/56 is just below it.
    assert [actual[doc_id][1] for doc_id in (-2, -1, 1, 3, 901, 902, 950)] == [
        -3,
        -1,
        0,
        3,
        901,
        902,
        904,
    ]


@pytest.mark.usefixtures("shuffle_output_keeps_getting_lost", "everything_is_hot")
def test_query_matches_sql_with_skewed_buckets_and_shuffle_output_loss(
    spark, sample_dir
):
    result_df = query_jaccard_components(spark, sample_dir)
    assert_matches_sql(result_df, "jaccard_components", sample_dir)


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        jaccard_components(documents(spark, []), min_percent=0)
