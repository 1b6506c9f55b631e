"""Tests that line deduplication keeps the same lines as an all-pairs comparison."""

import random

import pytest

from hourcast.llm import line_dedup, tables
from hourcast.llm.line_dedup import dedupe_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    random_words,
    canonical_text_by_id,
    shingles,
    cluster_by_similarity,
    split_words,
)


def brute_force_line_dedup(text_by_id):
    lines_by_id = {
        doc_id: text.split("\n")
        for doc_id, text in text_by_id.items()
        if text is not None
    }
    shingle_sets = {
        (doc_id, line_no): shingles(line, 8)
        for doc_id, lines in lines_by_id.items()
        for line_no, line in enumerate(lines)
        if split_words(line)
    }
    duplicate_keys = {
        key
        for key, root in cluster_by_similarity(shingle_sets, 80).items()
        if key != root
    }
    expected = dict.fromkeys(text_by_id, (None, 0, 0))
    for doc_id, lines in lines_by_id.items():
        deduped_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicate_keys
        ]
        expected[doc_id] = (
            "\n".join(deduped_lines),
            len(lines),
            len(lines) - len(deduped_lines),
        )
    return expected


@pytest.mark.usefixtures("tiny_tiles")
def test_dedup_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    base_words = random_words("family", 50)

    def make_text(n):
        variant = replace_words(
            base_words, *rng.sample(range(50), n % 6), mark=f"m{n % 7}"
        )
        return "\n".join(
            ["Home", " ".join(random_words(n, 12)), "", " ".join(variant), " ", "Home"]
        )

    chained_lines = [
        " ".join(random_words("chain", 90)[start : start + 60])
        for start in (10, 0, 5, 30)
    ]
    rows = [(n - 3, make_text(n)) for n in range(50)]
    rows += [*EDGE_CASE_ROWS, (950, LONG_TEXT[500:]), (951, "\n".join(chained_lines))]
    actual = collect_by_id(
        dedupe_lines(documents(spark, rows)), "text", "n_lines", "n_removed"
    )
    assert actual == brute_force_line_dedup(canonical_text_by_id(rows))
    assert actual[950] == ("", 1, 1) and actual[951] == (
        f"{chained_lines[0]}\n{chained_lines[3]}",
        4,
        2,
    )


def test_detects_pairs_at_threshold_without_python_udfs(spark, monkeypatch, capsys):
    def make_line_pair(seed):
        line = " ".join(random_words(seed, 4 + seed % 60))
        return f"{line}\n{line[(len(line) - 7) // 5 :]}"

    def explain_and_materialize(df):
        df.explain()
        return tables.materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", explain_and_materialize)
    rows = [(seed, make_line_pair(seed)) for seed in range(1000)]
    expected_ids = {
        doc_id
        for doc_id, text in rows
        if brute_force_line_dedup({doc_id: text})[doc_id][2]
    }
    actual = collect_by_id(
        explain_and_materialize(dedupe_lines(documents(spark, rows))).where(
            "n_removed > 0"
        )
    )
    assert (
        len(expected_ids) > 950
        and actual.keys() <= expected_ids
        and len(actual) >= 0.98 * len(expected_ids)
    )
    plans = capsys.readouterr().out
    assert not any(
        keyword in plans for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )
