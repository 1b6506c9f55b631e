"""Tests for the corpus pipeline stages on sample, edge-case and empty inputs."""

import pytest

import corpus_pipeline
from hourcast.llm.sentence_pieces import decode_pieces
from hourcast.llm.tables import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    random_words,
    read_sample_table,
    canonical_text_by_id,
)

STAGES = dict(corpus_pipeline.STAGES)

DROPPED_IDS_BY_STAGE = {
    "quality_classifier": {901, 902, 903},
    "line_dedup": {802},
    "jaccard_join": {802, 803},
    "decontamination": {804},
    "sentence_pieces": set(),
}


@pytest.mark.parametrize("name", STAGES)
def test_stage_drops_expected_rows_and_preserves_columns(spark, small_dir, name):
    base_words = random_words("original", 200)
    benchmark_text = read_sample_table(small_dir, "benchmark")["text"][0].as_py()
    rows = [
        *EDGE_CASE_ROWS,
        (801, " ".join(base_words)),
        (802, " ".join(base_words)),
        (803, " ".join(replace_words(base_words, 9)) + "\nits own line"),
        (804, f"as they say: {benchmark_text}"),
    ]
    docs_df = documents(spark, rows)
    result_df = materialize(STAGES[name](spark, docs_df, small_dir))
    assert (
        collect_by_id(result_df).keys()
        == canonical_text_by_id(rows).keys() - DROPPED_IDS_BY_STAGE[name]
    )
    if name != "sentence_pieces":
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_by_id(result_df, "kept", "original", "row").values()) == {
            ("clash",) * 3
        }
    if name == "line_dedup":
        assert collect_by_id(result_df, "text", "n_chars")[803] == ("its own line", 12)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name):
    assert (
        STAGES[name](spark, materialize(documents(spark, [])), small_dir).collect()
        == []
    )


def test_pipeline_deduplicates_decontaminates_and_filters_by_quality(
    spark, sample_dir, vocabulary
):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    decoded_pdf = encoded_df.select(
        "doc_id", decode_pieces("piece_ids", vocabulary).alias("text")
    ).toPandas()
    lines = [
        line for text in decoded_pdf.text for line in text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines))
    corpus_text = "\n".join(lines)
    benchmark_texts = read_sample_table(sample_dir, "benchmark")["text"].to_pylist()
    assert not any(item in corpus_text for item in benchmark_texts)

    labels_pdf = read_sample_table(sample_dir, "labels").to_pandas()
    is_retained = labels_pdf.doc_id.isin(decoded_pdf.doc_id)
    assert is_retained[labels_pdf.quality == 0].mean() <= 0.1
    assert (
        is_retained[(labels_pdf.quality == 1) & (labels_pdf.toxic == 0)].mean() >= 0.8
    )
