"""Write web pages to WARC archives, make archives splittable, and read them.

An archive gzipped as a single stream compresses best, but must be read sequentially by one task.
``normalise_archives`` decompresses it once, writes each record as a separate gzip member, and
stores the member offsets in a sidecar index. The output is still a valid ``.warc.gz``, and any
task can then read any range or subset of its records.

Folders must be on storage shared by all executors.
"""

import base64
import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.llm import warc_format
from tillworks.llm.corpus import use_small_batches
from tillworks.llm.screening import sparse_lookup
from tillworks.llm.warc_format import (
    CHUNK_BYTES,
    RECORD_END,
    resolve_filesystem,
    published,
    format_target_uri,
)
from tillworks.operators.lineage import store
from tillworks.session import shuffle_partitions
from tillworks.sources.storage import Location

PAGE_ID_FIELD = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

GZIP_WBITS = 16 + zlib.MAX_WBITS

# Adjacent gzip members starting in the same byte range of this size are fetched in one request.
RANGE_BYTES = 2 << 20

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, uri string"

ARCHIVE_SCHEMA = pa.schema(
    [("file", pa.string()), ("n_records", pa.int64()), ("fault", pa.string())]
)

RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) and return each ``file`` written.

    Each task gzips its records as one stream. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: rows with the largest ``page_id`` become response records, and the rest,
    including null ids, become revisit records that refer to one of them. A null ``html`` is written
    as an empty payload. The folder must be empty or not exist.
    """
    folder = _create_output_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with (
            published(folder, name) as file,
            gzip.GzipFile("", "wb", level, file, 0) as stream,
        ):
            for page in _rows(chain([first_batch], batches)):
                stream.write(_format_page_record(page, date))
                n_records += 1
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "n_records": n_records}], ARCHIVE_SCHEMA
        )

    use_small_batches(pages.sparkSession)
    records = _with_originals(pages, min_revisit_bytes)
    return store(
        records.mapInArrow(write_partition, from_arrow_schema(ARCHIVE_SCHEMA)).drop(
            "fault"
        )
    )


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 1, salvage: bool = False
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` with one gzip member per record, and index it.

    Returns each ``file`` with its ``n_records``. Records are streamed byte for byte in chunks, so
    memory use is independent of file and record size. A corrupt archive raises an error unless
    ``salvage`` is set, in which case the records before the corruption are indexed and the error is
    reported in ``fault``. The folder must be empty or not exist.
    """
    folder = _create_output_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            summary = _normalise_file(row["path"], folder, level, salvage)
            yield pa.RecordBatch.from_pylist([summary], ARCHIVE_SCHEMA)

    files = spark.read.load(source, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )
    return store(
        files.mapInArrow(normalise_partition, from_arrow_schema(ARCHIVE_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a normalised folder: the location, type, id and URI of every record."""
    return spark.read.json(
        folder, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by ``read_index`` rows. Filter the index first to read a subset.

    Columns: ``file``, ``offset``, the header ``fields`` keyed by lowercase name, ``payload``,
    ``record_type``, ``record_id``, ``refers_to_id`` and ``page_id``. Only the index is shuffled.
    """
    folder = Location(index.sparkSession, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(folder)
        for members in _group_contiguous_entries(_rows(batches)):
            with fs.open_input_file(f"{base_path}/{members[0]['file']}") as file:
                n_bytes = sum(member["length"] for member in members)
                buffer = io.BytesIO(file.read_at(n_bytes, members[0]["offset"]))
            records = [
                member | _parse_member(buffer.read(member["length"]))
                for member in members
            ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    range_id = F.floor(F.col("offset") / RANGE_BYTES)
    fields = F.col("fields")
    return (
        index.select("file", "offset", "length")
        .repartition(shuffle_partitions(index.sparkSession), "file", range_id)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
        .withColumns(
            {
                "record_type": fields["warc-type"],
                "record_id": fields["warc-record-id"],
                "refers_to_id": fields["warc-refers-to"],
                "page_id": fields[PAGE_ID_FIELD.lower()].try_cast("long"),
            }
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``: a struct of the referenced record's ``columns``, or null if none exists."""
    referenced_ids = (
        records.select(F.col("refers_to_id").alias("record_id")).dropna().distinct()
    )
    originals = (
        sparse_lookup(
            records.select("record_id", *columns), referenced_ids, "record_id", "inner"
        )
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.max(F.struct(*columns)).alias("original"))
    )
    packed_rows = records.select("refers_to_id", F.struct("*").alias("row"))
    resolved = F.col("row").withField("original", F.col("original")).alias("row")
    return (
        sparse_lookup(packed_rows, originals, "refers_to_id")
        .select(resolved)
        .select("row.*")
    )


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an empty output folder and return its fully qualified path for use on executors."""
    folder = Location(spark, folder).qualified()
    fs, path = resolve_filesystem(folder)
    if fs.get_file_info(FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    fs.create_dir(path)
    return folder


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, digest and, for a revisit, the ``original`` page.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    content_hash = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "content", content_hash
    )
    originals = (
        hashed_pages.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("content").alias("n"),
        )
        .where("n > 1")
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return sparse_lookup(hashed_pages, originals.drop("n"), "content").select(
        "page_id",
        "url",
        "payload",
        F.unhex(F.sha1("payload")).alias("digest"),
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _format_page_record(page: dict, date: str) -> bytes:
    digest = "sha1:" + base64.b32encode(page["digest"]).decode()
    original = page["original"]
    http_header = HTTP_HEADER_TEMPLATE % len(page["payload"]) + RECORD_END
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": warc_format.record_id(
            page["page_id"], page["url"], digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return warc_format.format_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": warc_format.record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(fields, http_header)


def _normalise_file(source: str, folder: str, level: int, salvage: bool) -> dict:
    fs, path = resolve_filesystem(source)
    summary = {"file": path.rpartition("/")[2], "n_records": 0}
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=CHUNK_BYTES
        ) as compressed,
        published(folder, summary["file"] + INDEX_SUFFIX) as index,
        published(folder, summary["file"]) as archive,
    ):
        try:
            for entry in _copy_as_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), archive, level
            ):
                index.write(
                    json.dumps({"file": summary["file"], **entry}).encode() + b"\n"
                )
                summary["n_records"] += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if not salvage:
                raise ValueError(f"{source} is damaged: {error}") from error
            summary["fault"] = str(error)
    return summary


def _copy_as_members(stream: BinaryIO, archive: BinaryIO, level: int) -> Iterator[dict]:
    """Copy each record as a separate gzip member, yielding its index entry once fully written."""
    while header := warc_format.read_header(stream):
        offset = archive.tell()
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        for chunk in chain(
            [header.raw], warc_format.read_block(stream, header), [RECORD_END]
        ):
            archive.write(compressor.compress(chunk))
        archive.write(compressor.flush())
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "record_type": header.fields.get("warc-type"),
            "record_id": header.fields.get("warc-record-id"),
            "uri": header.fields.get("warc-target-uri"),
        }


def _group_contiguous_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted index entries that are contiguous and start in the same byte range of a file."""
    group, expected = [], None
    for entry in entries:
        range_key = (entry["file"], entry["offset"] // RANGE_BYTES)
        if group and (range_key, entry["offset"]) != expected:
            yield group
            group = []
        group.append(entry)
        expected = (range_key, entry["offset"] + entry["length"])
    if group:
        yield group


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, GZIP_WBITS))
    header = warc_format.read_header(stream)
    block = b"".join(warc_format.read_block(stream, header))
    return {
        "fields": header.fields,
        "payload": warc_format.extract_payload(header, block),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
