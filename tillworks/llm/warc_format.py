"""WARC (ISO 28500) record serialization and file I/O on any Arrow-supported filesystem."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END

# Chunk size for streaming content blocks; also the maximum length of a header line.
CHUNK_BYTES = 1 << 20

# Reserved URI characters left unescaped. Unsafe ones, notably line breaks, are percent-encoded.
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


class RecordHeader(NamedTuple):
    """A WARC record header: the raw bytes and the parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + RECORD_END + block + RECORD_END


def record_id(*key_parts: object) -> str:
    """Build a deterministic record ID so that other tasks can reference the record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def format_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use as a header value, defaulting to ``about:blank``."""
    return quote(url or "about:blank", safe=URI_SAFE_CHARS)


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, or return None at the end of the stream."""
    while (line := stream.readline(CHUNK_BYTES)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    lines, fields, name = [line], {}, ""
    while (line := stream.readline(CHUNK_BYTES)).strip():
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not line or not fields.get("content-length", "").isdigit():
        raise ValueError("a record's header is cut off or has no Content-Length")
    return RecordHeader(b"".join([*lines, line]), fields)


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block in chunks. Reads by Content-Length, so it is binary-safe."""
    remaining = int(header.fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record's block is cut off")
        remaining -= len(chunk)
        yield chunk


def extract_payload(header: RecordHeader, block: bytes) -> bytes:
    """Return the body if the block is an HTTP message, otherwise the whole block."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(RECORD_END)[2] if is_http else block


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def published(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write a file atomically, so that task failures and retries are safe."""
    filesystem, parent = resolve_filesystem(folder)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{parent}/{name}")
