"""Tests for quality metrics (against SQL and hand-computed values) and per-group thresholds."""

from hourcast.llm.quality_rules import apply_quality_rules, query_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_by_id,
    documents,
    random_words,
    read_sample_table,
)


def test_counts_and_base_rules_on_boundary_values_and_edge_cases(spark):
    def make_tokens(count, start=10):
        return [f"{number}" for number in range(start, start + count)]

    texts = [
        make_tokens(19),
        make_tokens(20),
        make_tokens(51) + make_tokens(9),
        make_tokens(50) + make_tokens(9),
    ]
    rows = [*enumerate(map(" ".join, texts)), (4, "a " * 9)]
    rows += [(5, "#a\n \n#a\n \n#a \n<|>"), *EDGE_CASE_ROWS]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = collect_by_id(apply_quality_rules(documents(spark, rows)), *columns)
    assert actual.pop(904)[0] == 30_000
    assert actual == {
        0: (19, 38, 0, 0, 0, True),
        1: (20, 40, 0, 0, 0, False),
        2: (60, 120, 0, 0, 18, False),
        3: (59, 118, 0, 0, 18, True),
        4: (9, 9, 0, 0, 9, True),
        5: (4, 9, 6, 1, 0, True),
        **dict.fromkeys([901, 902, 903], (0, 0, 0, 0, 0, True)),
        905: (1, 4402, 0, 0, 0, True),
        906: (5, 18, 0, 0, 0, True),
        907: (3, 14, 0, 0, 0, True),
    }


def test_thresholds_fall_back_from_group_to_language_to_corpus(spark):
    def make_text(seed):
        return " ".join(random_words(seed, 40))

    rows = [(n, make_text(n), "en", "news") for n in range(100, 400)]
    rows += [(n, make_text(n).upper(), None, "cables") for n in range(400, 460)]
    groups = [
        ("en", "news"),
        (None, "cables"),
        (None, None),
        ("en", "tiny"),
        ("fr", "cables"),
    ]
    rows += [
        (doc_id, make_text(0).upper(), *group) for doc_id, group in enumerate(groups)
    ]
    rejected_df = apply_quality_rules(documents(spark, rows)).where("NOT kept")
    assert collect_by_id(rejected_df, "failed_rules") == dict.fromkeys(
        [0, 3, 4], (["capitals"],)
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_sql_and_agrees_with_labels(spark, sample_dir):
    result_df = query_quality_rules(spark, sample_dir)
    assert_matches_sql(result_df, "quality_counts", sample_dir)
    labelled_pdf = result_df.toPandas().merge(
        read_sample_table(sample_dir, "labels").to_pandas()
    )
    pass_rates = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert (
        pass_rates[1] >= 0.98
        and pass_rates[0] <= 0.1
        and not labelled_pdf[labelled_pdf.base_failed].kept.any()
    )
