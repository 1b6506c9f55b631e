"""Write web pages to WARC archives and read them back as reassembled, validated payloads.

Crawlers store responses with their chunked transfer encoding intact, and split large responses into
segments that may span files. The reader groups segments by origin record, sorts them, validates
them against the declared total length, and decodes the chunked encoding.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourcast.llm.tables import materialize, deduplicate_by_key, read_table
from hourcast.llm.warc_records import (
    chunked,
    format_record,
    http_payload,
    parse_records,
    sha1_base32,
)
from hourcast.llm.words import iter_bounded_batches
from hourcast.session import new_scratch_path
from hourcast.sources.files import HadoopFileSystem, new_staging_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

# Maps each record metadata column to its WARC header field.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "revisited_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_COLUMNS = {
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_STORED_RECORD = pa.schema(
    dict.fromkeys([*_HEADER_COLUMNS, *_SEGMENT_COLUMNS, "problem"], pa.string())
    | {"block": pa.binary()}
)

_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 1 << 14,
    file_bytes: int = 1 << 27,
) -> None:
    """Atomically write `page_id`, `url` and `html` as `*.warc.gz` files to a new `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is
    stored and the others become revisit records. Blocks larger than `segment_bytes` are split into
    continuation records, and each file holds at most `file_bytes` of blocks. Each record is a
    separate gzip member.

    Null `html` is written as empty and null `url` as `about:blank`. Pages are never truncated.
    Missing and duplicate IDs are handled by `deduplicate_by_key`, and other columns are ignored.
    Empty input produces an archive with no records.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    warc_date = (
        f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    writer = _WarcWriter(uuid.uuid4(), warc_date, segment_bytes)
    members = pages.join(originals, "content", "left").mapInArrow(
        writer.members, "member binary"
    )

    # Use the text writer for Spark's commit protocol and file system support. It appends a
    # separator to each row, so each member's trailing zero byte is stripped and restored here.
    fs = HadoopFileSystem(pages.sparkSession)
    staging_dir = new_staging_path(output_dir)
    text_writer = members.select(F.col("member").cast("string")).write
    text_writer.option("maxRecordsPerFile", max(1, file_bytes // segment_bytes))
    text_writer.text(staging_dir, compression="none", lineSep="\0")
    for name in fs.names(staging_dir):
        fs.publish(
            f"{staging_dir}/{name}",
            f"{staging_dir}/{name.removesuffix('.txt')}.warc.gz",
        )
    fs.publish(staging_dir, output_dir)


@dataclass(frozen=True)
class _WarcWriter:
    """Serializes pages. IDs derive from `crawl` and the page ID, so any task can compute them."""

    crawl: uuid.UUID
    date: str
    segment_bytes: int

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "payload", _BATCH_BYTES):
            records = (
                record for page in batch.to_pylist() for record in self._records(page)
            )
            members = (
                gzip.compress(record, compresslevel=3, mtime=0) for record in records
            )
            # A gzip member ends with the high byte of its uncompressed size, which is nonzero from
            # 16 MiB. Append an empty member in that case so the last byte is always zero.
            padded = (
                gz + gzip.compress(b"", mtime=0) if gz[-1] else gz for gz in members
            )
            yield pa.record_batch(
                {"member": pa.array([gz[:-1] for gz in padded], pa.binary())}
            )

    def _record_id(self, page_id: int, segment: int = 1) -> str:
        return f"<{uuid.uuid5(self.crawl, f'{page_id}/{segment}').urn}>"

    def _records(self, page: dict) -> Iterator[bytes]:
        page_id = page["page_id"]
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(
                page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
            ),
        }
        origin_fields = common_fields | {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        if page["original"] not in (None, page_id):
            origin_fields["WARC-Type"] = "revisit"
            origin_fields["WARC-Profile"] = REVISIT_PROFILE
            origin_fields["WARC-Refers-To"] = self._record_id(page["original"])
            yield format_record(origin_fields, _HTTP_HEAD)
            return
        block = _HTTP_HEAD + chunked(page["payload"], chunk_bytes=4096)
        offsets = range(0, len(block), self.segment_bytes)
        for segment_number, offset in enumerate(offsets, 1):
            fields = origin_fields
            if segment_number > 1:
                fields = common_fields | {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": self._record_id(page_id, segment_number),
                    "WARC-Segment-Origin-ID": origin_fields["WARC-Record-ID"],
                }
            if len(offsets) > 1:
                fields["WARC-Segment-Number"] = segment_number
                if segment_number == len(offsets):
                    fields["WARC-Segment-Total-Length"] = len(block)
            yield format_record(fields, block[offset : offset + self.segment_bytes])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into one row per logical record.

    Returns the header columns plus `segments` (the segment count), `payload`, `payload_digest` and
    `problem`. Missing or conflicting segments, a length or digest mismatch, or malformed chunked
    encoding set `problem` and leave the payload null. A corrupt file yields the records before the
    corruption, plus one error row naming the file. Revisit records have no payload; see
    `resolve_revisits`. Each task holds one entire file, as stored, in memory.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed = files.mapInArrow(_parse_files, from_arrow_schema(_STORED_RECORD))
    unsegmented = (
        parsed.where("segment IS NULL")
        .drop(*_SEGMENT_COLUMNS)
        .withColumn("segments", F.lit(1))
    )
    records = unsegmented.unionByName(
        _reassemble_segments(parsed.where("segment IS NOT NULL"))
    ).withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "payload_digest": F.lit(None).cast("string"),
        }
    )
    return records.mapInArrow(_extract_payloads, records.schema).withColumnRenamed(
        "block", "payload"
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_bytes = [], 0
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _parse_file(path, content.as_buffer()):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + len(row["block"]) + 512
                ) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _STORED_RECORD)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _STORED_RECORD)


def _parse_file(path: str, content: pa.Buffer) -> Iterator[dict]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    columns = _HEADER_COLUMNS | _SEGMENT_COLUMNS
    try:
        for fields, block in parse_records(stream):
            yield {column: fields.get(name) for column, name in columns.items()} | {
                "block": block
            }
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": f"damaged file {path}: {error}", "block": b""}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments. Each group is only as large as its reassembled block."""
    segment_number = F.col("segment").try_cast("int")
    grouped = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        F.array_distinct(
            F.sort_array(
                F.collect_list(F.struct(segment_number.alias("number"), "block"))
            )
        ).alias("parts"),
        F.min_by(F.struct(*_HEADER_COLUMNS), segment_number).alias("header"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
    )
    num_segments = F.size("parts")
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    is_contiguous = F.col("parts.number").eqNullSafe(F.sequence(F.lit(1), num_segments))
    problem = F.when(
        ~is_contiguous | F.col("total_length").isNull(),
        "missing or conflicting segments",
    ).when(F.length(block) != F.col("total_length"), "wrong total length")
    return grouped.select(
        "header.*",
        problem.alias("problem"),
        block.alias("block"),
        num_segments.alias("segments"),
    )


def _extract_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each content block with its decoded payload."""
    for batch in iter_bounded_batches(batches, "block", _BATCH_BYTES):
        rows = [
            row | {"block": None} | _extract_record_payload(row)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _extract_record_payload(record: dict) -> dict:
    if record["problem"] or record["record_type"] == "revisit":
        return {}
    payload = record["block"]
    if (record["content_type"] or "").lower().startswith("application/http"):
        try:
            payload = http_payload(payload)
        except ValueError:
            return {"problem": "broken chunked framing"}
    digest = sha1_base32(payload)
    algorithm, _, expected_digest = (
        (record["stated_digest"] or "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return {"problem": "wrong payload digest"}
    return {"block": payload, "payload_digest": digest}


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its original record and add that page ID as `refers_to`.

    These columns are all null if the original is not in `records`.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("revisited_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = (
        records.where(is_revisit).drop(*columns).join(originals, "revisited_id", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def query_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report each payload's size and digest."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    sizes = records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
        "payload"
    )
    resolved = resolve_revisits(materialize(sizes), "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
