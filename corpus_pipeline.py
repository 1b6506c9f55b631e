"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains the `labels` and `benchmark` tables. All stages except the last preserve the input columns.
Every stage drops rows with a null `doc_id`, deduplicates by `doc_id` (keeping the row with the
maximum `text` value), and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontamination import detect_contamination
from hourcast.llm.expressions import has_word
from hourcast.llm.importance_resampling import resample_by_labels
from hourcast.llm.jaccard_join import jaccard_components
from hourcast.llm.line_dedup import dedupe_lines
from hourcast.llm.sentence_pieces import encode
from hourcast.llm.tables import materialize, deduplicate_by_key, read_table
from hourcast.llm.vocabulary import Vocabulary


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no words or fail importance resampling on the quality labels."""
    resampled = resample_by_labels(docs, read_table(spark, data_dir, "labels"))
    return _exclude_rejected(docs, resampled.filter("NOT kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one line per near-duplicate cluster, dropping documents that lose all their words."""
    deduped = dedupe_lines(docs, with_original=True)
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    retained_docs = deduped.filter((F.col("n_removed") == 0) | has_word(F.col("text")))
    return retained_docs.select(updated_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest `doc_id` per connected component.

    Two documents are connected if their five-word shingles have at least 80% Jaccard similarity.
    """
    components = jaccard_components(docs, shingle_words=5, min_percent=80)
    return _exclude_rejected(docs, components.filter("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contamination = detect_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _exclude_rejected(docs, contamination.filter("contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into piece IDs. Null or empty text produces no pieces."""
    return encode(docs, Vocabulary.load())


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id"))
    docs = deduplicate_by_key(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
