"""Tests for Gumbel top-k weighted sampling and importance weights as a quality signal."""

import math

import pytest
from pyspark.sql import functions as F

from hourcast.llm.importance_resampling import (
    compute_importance_weights,
    resample,
    resample_by_labels,
)
from hourcast.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    read_sample_table,
    canonical_text_by_id,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int"), "text"
    )


def test_sample_has_requested_size_and_follows_weights(spark):
    log_weight = F.when(F.col("id") % 2 == 0, math.log(3)).otherwise(0.0)
    weights_df = (
        spark.range(60_000).select("id", log_weight).toDF("doc_id", "log_weight")
    )
    sampled = collect_by_id(resample(weights_df, count=2000).where("kept"))
    assert len(sampled) == 2000
    assert sum(doc_id % 2 == 0 for doc_id in sampled) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    assert (
        collect_by_id(resample(weights_df.repartition(3), count=2000).where("kept"))
        == sampled
    )


def test_log_weight_is_sum_of_truncated_log_ratios(spark):
    rows = [(1, "good day " * 250), (2, "buy now " * 250), (3, "good buy")]
    weights_df = compute_importance_weights(
        documents(spark, rows), labels(spark, [(1, 1, 0)])
    )
    target_fraction = 999 / (999 + 999 + 3)
    log_ratios = {
        count: math.log(2 * 1.5**2 / (count * target_fraction))
        for count in (249, 250, 251)
    }
    spam_log_ratio = (
        250 * log_ratios[251] + 500 * log_ratios[250] + 249 * log_ratios[249]
    )
    expected = {
        1: 0.0,
        2: spam_log_ratio + 999 * 0.0005,
        3: log_ratios[251] + 3 * 0.0005,
    }
    assert collect_by_id(weights_df, "log_weight") == {
        d: (pytest.approx(w),) for d, w in expected.items()
    }


@pytest.mark.parametrize(
    "labelled", [[], [(904, 1, None), (904, 1, 0), (None, 1, 0), (5, None, 1)]]
)
def test_keeps_edge_case_rows_that_contain_words(spark, labelled):
    actual = collect_by_id(
        resample_by_labels(documents(spark, EDGE_CASE_ROWS), labels(spark, labelled)),
        "kept",
    )
    assert actual == {
        doc_id: (doc_id > 903,) for doc_id in canonical_text_by_id(EDGE_CASE_ROWS)
    }


def test_separates_held_out_documents_by_quality(spark, sample_dir):
    train_labels_df = read_table(spark, sample_dir, "labels").where("doc_id % 3 != 0")
    result_pdf = resample_by_labels(
        read_table(spark, sample_dir, "documents"), train_labels_df
    ).toPandas()
    held_out_pdf = result_pdf[result_pdf.doc_id % 3 == 0].merge(
        read_sample_table(sample_dir, "labels").to_pandas()
    )
    assert (
        held_out_pdf[
            (held_out_pdf.quality == 1) & (held_out_pdf.toxic == 0)
        ].kept.mean()
        >= 0.97
    )
    assert held_out_pdf[held_out_pdf.quality == 0].kept.mean() <= 0.2
