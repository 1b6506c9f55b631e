"""Serialize and parse WARC 1.1 records and the HTTP messages they contain."""

import base64
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

CRLF = b"\r\n"

# Longer header lines indicate corruption and must not be loaded into memory in full.
_MAX_LINE_BYTES = 1 << 24


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its header fields and content block."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * CRLF
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (lowercase keys) and block. Raise ValueError on corrupt input."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no version line")
        fields = _parse_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or int(length) >= 1 << 31:
            raise ValueError("no usable Content-Length")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError("a block is cut short")
        yield fields, block


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode `payload` with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding any chunked encoding. Raise ValueError on malformed chunks."""
    stream = io.BytesIO(message)
    stream.readline()
    if "chunked" not in _parse_fields(stream).get("transfer-encoding", "").lower():
        return stream.read()
    chunks = []
    # Ignore any chunk extensions after the size and any trailer fields after the last chunk.
    while chunk_size := int(stream.readline().partition(b";")[0], 16):
        if not 0 < chunk_size <= len(message):
            raise ValueError("impossible chunk size")
        chunks.append(stream.read(chunk_size))
        if stream.readline() not in (CRLF, b"\n"):
            raise ValueError("a chunk does not end where it should")
    return b"".join(chunks)


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).rstrip(CRLF).decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
