"""Test that WARC normalisation preserves records byte for byte and enables random access."""

import gzip
import json
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.landing import START, table
from tests.llm.corpora import generate_text, add_conflicting_columns
from tillworks.llm import warc
from tillworks.llm.corpus import SCHEMAS, read_table

# Hand-written synthetic records, formatted as a third-party crawler might write them.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n\ttwo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: file:///a\r\nContent-Length: 15\r\n\r\n"
    b"\xff\r\n\r\nWARC/1.0\r\n\r\n\r\n",
]


def read_index_entries(archive_dir):
    return [
        json.loads(line) for path in archive_dir.glob("*.idx") for line in path.open()
    ]


def run_normalise_archives(spark, tmp_path, files, **options):
    (tmp_path / "in").mkdir(exist_ok=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    output_dir = tmp_path / f"out-{len(options)}"
    return (
        warc.normalise_archives(
            spark, str(tmp_path / "in"), str(output_dir), **options
        ),
        output_dir,
    )


def test_normalise_writes_one_gzip_member_per_record_and_round_trips_pages(
    spark_at_scale, corpora, tmp_path
):
    pages = read_table(spark_at_scale, corpora["odd"], "pages")
    raw_dir = tmp_path / "whole"
    normalised_dir = tmp_path / "split"
    warc.write_archives(add_conflicting_columns(pages), str(raw_dir), captured_at=START)
    warc.normalise_archives(spark_at_scale, str(raw_dir), str(normalised_dir))

    entries = read_index_entries(normalised_dir)
    for path in raw_dir.iterdir():
        decompressor, normalised_bytes = (
            zlib.decompressobj(warc.GZIP_WBITS),
            (normalised_dir / path.name).read_bytes(),
        )
        stream = decompressor.decompress(path.read_bytes())
        members = [
            normalised_bytes[e["offset"] :][: e["length"]]
            for e in entries
            if e["file"] == path.name
        ]
        assert not decompressor.unused_data and b"".join(members) == normalised_bytes
        assert b"".join(map(gzip.decompress, members)) == stream
        assert stream.count(b"WARC-Date: 2024-03-01T00:00:00Z\r\n") == len(members)

    records = warc.read_records(
        warc.read_index(spark_at_scale, str(normalised_dir)), str(normalised_dir)
    )
    assert (
        collect_rows(records.filter("record_type = 'revisit'").select("payload"))
        == [(b"",)] * 4
    )
    html = F.coalesce("original.payload", "payload").cast("string")
    expected = [(row.page_id, row.html or "") for row in pages.collect()]
    assert_same_rows(warc.resolve_revisits(records).select("page_id", html), expected)


def test_duplicate_payloads_become_revisits_at_min_size_threshold(spark, tmp_path):
    rows = [(i, None, html) for i, html in enumerate(["é" * 500, "e" * 999] * 2)]
    raw_dir = str(tmp_path / "whole")
    normalised_dir = str(tmp_path / "split")
    warc.write_archives(table(spark, SCHEMAS["pages"], rows), raw_dir)
    warc.normalise_archives(spark, raw_dir, normalised_dir)
    revisits = warc.read_index(spark, normalised_dir).filter("record_type = 'revisit'")
    assert collect_rows(
        warc.read_records(revisits, normalised_dir).select("page_id")
    ) == [(0,)]
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, SCHEMAS["pages"], rows), raw_dir)


def test_normalises_third_party_archives_with_arbitrary_member_boundaries(
    spark, tmp_path
):
    stream = b"".join(THIRD_PARTY_RECORDS)
    files = {
        "one stream.warc.gz": gzip.compress(stream),
        "ragged.warc.gz": gzip.compress(stream[:30]) + gzip.compress(stream[30:]),
    }
    summary, output_dir = run_normalise_archives(spark, tmp_path, files)
    assert_same_rows(summary, [(name, 2, None) for name in files])
    assert all(
        gzip.decompress((output_dir / name).read_bytes()) == stream for name in files
    )
    records = warc.read_records(
        warc.read_index(spark, str(output_dir)), str(output_dir)
    )
    expected = [
        ("warcinfo", "one two", b""),
        ("resource", None, b"\xff\r\n\r\nWARC/1.0\r\n"),
    ]
    assert_same_rows(
        records.select("record_type", "fields.x-note", "payload"), expected * 2
    )


def test_truncated_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    # Synthetic archive, deliberately truncated for this test.
    block = generate_text(1, 50_000).encode()
    last_record = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(block),
        block,
    )
    files = {
        "cut.warc.gz": gzip.compress(b"".join([*THIRD_PARTY_RECORDS, last_record]))[
            :-500
        ]
    }
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        run_normalise_archives(spark, tmp_path, files)
    summary, output_dir = run_normalise_archives(spark, tmp_path, files, salvage=True)
    assert summary.filter("n_records = 2 and fault is not null").count() == 1
    assert len(read_index_entries(output_dir)) == 2
