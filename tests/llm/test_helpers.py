"""Tests for tokenization, array aggregation, union-find and table materialization."""

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm.tables import leaves_one_table, materialize, deduplicate_by_key
from hourcast.llm.totals import sum_over_partitions
from hourcast.llm.union_find import union_links
from hourcast.llm.words import Words, iter_bounded_batches
from hourcast.session import get_shared_dir
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    label_components,
    canonical_text_by_id,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x00\x1c\xa0é雨") | st.text("ab", min_size=30)
)


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS_STRATEGY)
def test_word_splitting_matches_regex_and_hashes_match_only_for_equal_words(texts):
    words = Words.split(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.join(np.arange(len(expected))).to_pylist() == [
        " ".join(split_words(t)) for t in texts
    ]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS_STRATEGY)
def test_bounded_batches_preserve_all_rows(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = list(iter_bounded_batches([batch], max_bytes=20))
    assert (
        all(chunks)
        and [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    )


def test_arrays_are_summed_over_all_partitions(spark):
    def accumulate(acc, batches):
        for batch in batches:
            np.add.at(acc.ravel(), batch["id"].to_numpy() * 7 % acc.size, 1.0)

    total = sum_over_partitions(spark.range(0, 30_000, 1, 5), accumulate, (3, 5000))
    assert total.shape == (3, 5000) and (total == 2).all()


def test_union_find_merges_long_chains_incrementally(spark):
    nodes = random.Random(0).sample(range(-200, 200), 400)
    edges = [*pairwise(nodes[:60]), *((nodes[60], leaf) for leaf in nodes[60:])]
    first_df, second_df = (
        spark.createDataFrame(edges[n::2], "src long, dst long") for n in (0, 1)
    )
    expected = {
        node: root
        for node, root in label_components(nodes, edges).items()
        if node != root
    }
    assert sorted(
        values(union_links(second_df, union_links(first_df)), "node", "root")
    ) == sorted(expected.items())


def test_cleanup_removes_only_intermediate_tables(spark):
    @leaves_one_table
    def double_ids(df):
        return materialize(materialize(df).selectExpr("2 * id AS id"))

    input_df = materialize(spark.range(3))
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    paths_before = set(shared_dir.glob("corpus-*"))
    result_df = double_ids(input_df)
    assert len(set(shared_dir.glob("corpus-*")) ^ paths_before) == 1
    assert sorted(values(result_df.union(input_df), "id")) == [
        (0,),
        (0,),
        (1,),
        (2,),
        (2,),
        (4,),
    ]


def test_deduplicate_by_key_preserves_other_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = materialize(deduplicate_by_key(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert collect_by_id(deduped_df, "text") == {
        doc_id: (text,) for doc_id, text in canonical_text_by_id(EDGE_CASE_ROWS).items()
    }
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in deduped_df.inputFiles()
    )
