"""Remove near-duplicate lines across a corpus using only DataFrame operations.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character
shingles, and lines that match on a whole LSH band become candidates. Candidates that pass a bitmap
filter are verified by their exact Jaccard similarity. Verified pairs are merged into connected
components, and the earliest line of each component is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.arrays import let
from hourcast.llm.buckets import link_within_buckets, filter_shared_buckets
from hourcast.llm.expressions import has_word
from hourcast.llm.tables import (
    join_summary,
    leaves_one_table,
    materialize,
    deduplicate_by_key,
    read_table,
    ensure_min_partitions,
)
from hourcast.llm.union_find import find_roots
from hourcast.session import get_shuffle_partitions

# Lines are shingled in UTF-16 because its fixed-width code units allow constant-time indexing.
_ENCODING, _CHARACTER_BYTES = "UTF-16LE", 2


def dedupe_lines(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_chars: int = 8,
    bands: int = 10,
    band_hashes: int = 4,
    with_original: bool = False,
) -> DataFrame:
    """Return each document's deduplicated `text`, original line count `n_lines`, and `n_removed`.

    Lines are split on `\\n`. Two lines are linked if their sets of `shingle_chars`-character
    shingles have a Jaccard similarity of at least `min_percent` percent; a shorter line is a single
    shingle. Each component keeps the line with the lowest `doc_id`, then line number. A pair with
    similarity s becomes a candidate with probability 1 - (1 - s^band_hashes)^bands: by default
    99.5% at 0.8 and 99.998% at 0.9. An emoji counts as two characters, and exact duplicates are
    identified by a 64-bit hash.

    Blank lines are always kept, and a null text stays null with zero lines. Lines are never
    truncated. Missing and duplicate ids are handled by `deduplicate_by_key`, and empty input
    produces empty output. Other columns are ignored unless `with_original` is set, which returns
    the input row, with its text set to null, as the struct `original`. This avoids a second
    shuffle of the texts to join those columns back.
    """
    if min(shingle_chars, bands, band_hashes) < 1 or not 0 < min_percent <= 100:
        raise ValueError("Sizes must be positive and min_percent between 1 and 100")
    original = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("original")
    )
    passthrough_cols = [original] if with_original else []
    texts = ensure_min_partitions(
        deduplicate_by_key(docs.select("doc_id", "text", *passthrough_cols))
    )
    lines_to_keep = _find_lines_to_keep(
        texts, min_percent, shingle_chars, bands, band_hashes
    )
    return _rebuild_texts(texts, lines_to_keep)


@leaves_one_table
def _find_lines_to_keep(
    texts: DataFrame, min_percent: int, shingle_chars: int, bands: int, band_hashes: int
) -> DataFrame:
    """Find each component's earliest line and collect the line numbers per `doc_id` as `listed`."""
    # Node ids are read only from the materialised table, so task retries cannot change them.
    lines = _compute_lsh_buckets(
        _get_distinct_lines(texts), shingle_chars, bands, band_hashes
    )
    lines = materialize(lines.withColumn("node", F.monotonically_increasing_id()))
    postings = filter_shared_buckets(
        lines.select("node", F.explode("buckets").alias("bucket"))
    )
    candidates = lines.join(postings.select("node").distinct(), "node", "left_semi")
    candidates = materialize(_with_line_text(candidates, texts))
    bitmaps = materialize(_build_parity_bitmaps(candidates, shingle_chars))

    def verify_candidates(tile_members: DataFrame) -> DataFrame:
        pairs = _find_candidate_pairs(tile_members.join(bitmaps, "node"), min_percent)
        return _filter_similar_pairs(pairs, candidates, shingle_chars, min_percent)

    # Make the most frequent line the bucket leader, as the others most likely derive from it.
    ranks = candidates.select("node", (-F.col("copies")).alias("rank"))
    forest = link_within_buckets(
        materialize(postings.join(ranks, "node")), verify_candidates
    )
    members = find_roots(
        candidates.select("node", "first"), forest, "node", "component"
    )
    earliest = members.groupBy("component").agg(F.min("first").alias("earliest"))
    duplicate_nodes = (
        join_summary(members, earliest, "component")
        .filter("first > earliest")
        .select("node")
    )
    retained_lines = lines.join(duplicate_nodes, "node", "left_anti").select("first.*")
    return retained_lines.groupBy("doc_id").agg(
        F.collect_list("number").alias("listed")
    )


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return one `line` per `digest`, with its `first` occurrence and its number of `copies`."""
    numbered_lines = F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    return (
        texts.select("doc_id", numbered_lines)
        .filter(has_word(F.col("line")))
        .groupBy(F.xxhash64("line").alias("digest"))
        .agg(
            F.min("line").alias("line"),
            F.min(F.struct("doc_id", "number")).alias("first"),
            F.count("*").alias("copies"),
        )
    )


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each `line` at its first occurrence, splitting every text at most once."""
    lines_by_doc = lines.groupBy("first.doc_id").agg(
        F.collect_list(F.struct("node", "first", "copies")).alias("wanted")
    )

    def attach_line_text(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda row: row.withField("line", doc_lines[row["first"]["number"]]),
        )

    lines_with_text = let(F.split("text", "\n"), attach_line_text)
    return texts.join(lines_by_doc.hint("shuffle_hash"), "doc_id").select(
        F.inline(lines_with_text)
    )


def _shingle_starts(encoded_line: Column, shingle_chars: int) -> Column:
    last_start = (
        F.greatest(F.length(encoded_line) - _CHARACTER_BYTES * shingle_chars, F.lit(0))
        + 1
    )
    return F.sequence(F.lit(1), last_start, F.lit(_CHARACTER_BYTES))


def _shingle_hash(encoded_line: Column, start: Column, shingle_chars: int) -> Column:
    return F.xxhash64(
        F.substring(encoded_line, start, _CHARACTER_BYTES * shingle_chars)
    )


def _compute_lsh_buckets(
    lines: DataFrame, shingle_chars: int, bands: int, band_hashes: int
) -> DataFrame:
    """Replace each `line` with its LSH `buckets`, one hash per band of its MinHash signature.

    Shingles are assigned to bins (`share`) by hash. Half of the bins serve the even bands and half
    the odd bands, and each band takes one minimum from each of its bins. Each shingle therefore
    needs only a few comparisons instead of one per signature value.
    """
    encoded_line = F.col("characters")
    shingles = (
        lines.select(
            "digest",
            "first.*",
            "copies",
            F.encode("line", _ENCODING).alias("characters"),
        )
        .withColumn("start", F.explode(_shingle_starts(encoded_line, shingle_chars)))
        .withColumn(
            "hashed", _shingle_hash(encoded_line, F.col("start"), shingle_chars)
        )
        .withColumn(
            "share", F.expr(f"shiftright((hashed & 65535) * {2 * band_hashes}, 16)")
        )
    )

    def hash_band(band: int) -> Column:
        # Each mask permutes the hashes so that a different part of their range sorts first.
        mask = 2**64 * band // bands - 2**63
        bin_ids = range(band % 2, 2 * band_hashes, 2)
        min_hashes = [
            F.expr(f"min(hashed ^ {mask}L) FILTER (WHERE share = {bin_id})")
            for bin_id in bin_ids
        ]
        return F.when(
            F.coalesce(*min_hashes).isNotNull(), F.xxhash64(F.lit(band), *min_hashes)
        )

    def pass_through(col_name: str) -> Column:
        return F.expr(f"max({col_name}) FILTER (WHERE start = 1)").alias(col_name)

    # The lines are already partitioned by digest, so this aggregation does not shuffle shingles.
    signatures = shingles.groupBy("digest").agg(
        F.struct(pass_through("doc_id"), pass_through("number")).alias("first"),
        pass_through("copies"),
        F.array(*map(hash_band, range(bands))).alias("buckets"),
    )
    return signatures.drop("digest")


def _shingle_hashes(line: str, shingle_chars: int) -> Column:
    def hash_shingles(encoded_line: Column) -> Column:
        starts = _shingle_starts(encoded_line, shingle_chars)
        return F.transform(
            starts, lambda start: _shingle_hash(encoded_line, start, shingle_chars)
        )

    return let(F.encode(line, _ENCODING), hash_shingles)


def _build_parity_bitmaps(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Return the shingle set `size` per `node`, and a `bitmap` in which each shingle flips one bit.

    A bitmap has two to four bits per shingle and is stored as a power-of-two number of longs.
    """
    last_word_idx = F.expr("shiftleft(1, greatest(length(bin(size)) - 5, 0)) - 1L")
    # Add each word index twice so every bitmap word gets a row; the two bit flips cancel out.
    padding = F.flatten(F.array_repeat(F.sequence(F.lit(0), F.col("last_word")), 2))
    return (
        lines.repartition(get_shuffle_partitions(lines.sparkSession), "node")
        .select(
            "node",
            F.array_distinct(_shingle_hashes("line", shingle_chars)).alias("shingles"),
        )
        .withColumn("size", F.size("shingles").cast("long"))
        .withColumn("last_word", last_word_idx)
        .withColumn("shingle", F.explode(F.concat("shingles", padding)))
        .groupBy("node", "size", F.expr("shingle & last_word").alias("word"))
        .agg(
            F.expr(
                "bit_xor(shiftleft(1L, int(shiftrightunsigned(shingle, 58))))"
            ).alias("bits")
        )
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )


def _find_candidate_pairs(tile_members: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs in each tile that pass the size and bitmap filters.

    The Hamming distance between two bitmaps is a lower bound on the number of unshared shingles.
    """
    left_bitmap = F.col("one.bitmap")
    right_bitmap = F.col("two.bitmap")

    def compute_hamming_distance(width: Column) -> Column:
        def add_word_distance(acc: Column, idx: Column) -> Column:
            upper_word = F.coalesce(
                F.get(left_bitmap, idx + width),
                F.get(right_bitmap, idx + width),
                F.lit(0),
            )
            return acc + F.bit_count(
                left_bitmap[idx].bitwiseXOR(right_bitmap[idx]).bitwiseXOR(upper_word)
            )

        is_foldable = F.size(left_bitmap) + F.size(right_bitmap) <= 3 * width
        return F.when(
            is_foldable,
            F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_word_distance),
        )

    max_distance = F.expr(
        f"(one.size + two.size) * {100 - min_percent} div {100 + min_percent}"
    )
    distance = F.zeroifnull(
        let(
            F.least(F.size(left_bitmap), F.size(right_bitmap)), compute_hamming_distance
        )
    )
    return (
        tile_members.filter("probe")
        .alias("one")
        .join(tile_members.filter("NOT probe").alias("two"), "tile")
        .filter("one.component < two.component")
        .filter(
            (F.abs(F.col("one.size") - F.col("two.size")) <= max_distance)
            & (distance <= max_distance)
        )
        .selectExpr(
            "least(one.node, two.node) AS src",
            "greatest(one.node, two.node) AS dst",
            "one.size + two.size AS both_sizes",
        )
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, lines: DataFrame, shingle_chars: int, min_percent: int
) -> DataFrame:
    for side in ("src", "dst"):
        pairs = pairs.join(
            lines.select("node", "line").toDF(side, f"{side}_line"), side
        )
    src_shingles, dst_shingles = (
        _shingle_hashes(line, shingle_chars) for line in ("src_line", "dst_line")
    )
    union = F.array_union(src_shingles, dst_shingles)
    is_similar = 100 * F.col("both_sizes") >= (100 + min_percent) * F.size(union).cast(
        "long"
    )
    return pairs.filter(is_similar).select("src", "dst")


def _rebuild_texts(texts: DataFrame, lines_to_keep: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the line numbers in `lines_to_keep`."""

    def rebuild_text(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, idx: F.when(~has_word(line), idx))
        )
        retained_indices = F.sort_array(
            F.concat(F.coalesce("listed", F.array()), blank_indices)
        )
        return let(
            F.transform(retained_indices, lambda idx: lines[idx]),
            lambda retained_lines: F.struct(
                F.array_join(retained_lines, "\n").alias("text"),
                F.zeroifnull(F.array_size(lines)).cast("long").alias("n_lines"),
                F.zeroifnull(F.array_size(lines) - F.array_size(retained_lines))
                .cast("long")
                .alias("n_removed"),
            ),
        )

    rebuilt_cols = F.inline(F.transform(F.array(F.split("text", "\n")), rebuild_text))
    joined = texts.join(lines_to_keep.hint("shuffle_hash"), "doc_id", "left")
    return joined.select(*texts.drop("text").columns, rebuilt_cols)


def query_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines removed."""
    return dedupe_lines(read_table(spark, data_dir, "documents"))
