"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hourcast.sql_text import load_sql
from tests.builders import collect_dicts
from tests.comparison import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names used by the operators that could collide with input columns.
CONFLICTING_COLUMNS = (
    "anchor base_failed bucket checksum component_id contaminated copies count group in_target kept"
    " label line listed n_removed n_words node original piece_ids row score size spans word"
).split()


def random_words(seed, count):
    """Generate deterministic random words, with a different sequence for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(3, 9))) for _ in range(count)
    ]


def replace_words(words, *positions, mark="x"):
    return [f"{mark}{i}" if i in positions else word for i, word in enumerate(words)]


LONG_TEXT = " ".join(random_words("long", 30_000))

# IDs 901 to 907 (906 and 907 are duplicated), plus a row with a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, LONG_TEXT),
    (905, "雨\N{CYCLONE}" * 700 + "\N{NO-BREAK SPACE}\x00" + "-" * 3000),
    *[(906, "a row that comes twice")] * 2,
    (907, "a lesser text"),
    (907, "the greater text"),
    (None, "a text without an id"),
]


def canonical_text_by_id(rows):
    """Map each non-null ID to its lexicographically greatest text."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda r: (r[0], r[1] or "")
    )
    return {row[0]: row[1] for row in sorted_rows}


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(4))


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def collect_by_id(df, *columns, key="doc_id"):
    """Collect `columns` into a dict of tuples indexed by `key`, asserting that keys are unique."""
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: tuple(row[name] for name in columns) for row in rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(items, size):
    return {
        tuple(items[i : i + size])
        for i in range(max(len(items) - size + 1, bool(items)))
    }


def label_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def cluster_by_similarity(sets, min_percent):
    """Map each key to the smallest key in its component, using all-pairs Jaccard similarity."""
    edges = (
        (left_key, right_key)
        for (left_key, left_set), (right_key, right_set) in combinations(
            sets.items(), 2
        )
        if (overlap := len(left_set & right_set))
        and 100 * overlap >= min_percent * (len(left_set) + len(right_set) - overlap)
    )
    return label_components(sets, edges)


def read_sample_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def assert_matches_sql(df, query_name, data_dir):
    """Assert that `df` matches the named SQL query's DuckDB result, ignoring extra columns."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.register(table_name, read_sample_table(data_dir, table_name))
        expected = conn.sql(load_sql(query_name)).to_arrow_table()
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)
