"""Tests for API page parsing, saved JSON files, the API client and CSV I/O."""

import io
import random
from urllib.error import HTTPError

import pytest

from tests import plain
from tests.awkward import MALFORMED_BODIES, TEXTS
from tests.compare import assert_same_rows, collect_rows
from tests.landing import at, page, records, table
from tillworks.schemas import LONG, record
from tillworks.sources import service
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.locations import read_pages
from tillworks.sources.pages import read_records


def test_only_complete_arrays_of_objects_yield_records(spark):
    pages = [
        page(i, "users", body)
        for i, body in enumerate([*MALFORMED_BODIES, '[{"id":NaN}]'])
    ]
    pages.append(page(99, "users", ' [\n{}, {"id": 2}]\n', status=503))
    actual_df = read_records(records(spark, "api_pages", pages), "users")
    assert_same_rows(
        actual_df.select("page_id", "position", "id"), [(99, 1, None), (99, 2, 2)]
    )


def test_injected_closing_brackets_cannot_bypass_completeness_check(spark):
    # Synthetic responses, deliberately corrupted.
    suffixes = [
        '],"complete":true} <html>',
        '],"more":[[]',
        "]}}",
        ']},"held":{"a":[[]',
        ",[]",
        " ",
    ]
    pages = [
        page(i, "users", f'[{{"id":1}}]{suffix}') for i, suffix in enumerate(suffixes)
    ]
    valid_page_ids = [
        (response["page_id"],)
        for response in pages
        if plain.parse_page_records(response["body"])
    ]
    actual_df = read_records(records(spark, "api_pages", pages), "users")
    assert collect_rows(actual_df.select("page_id")) == valid_page_ids == [(5,)]


def test_type_mismatch_nulls_field_without_dropping_records(spark):
    body = """[{"id": {"a": 1}, "products": [1, {"productId": 9}], "userId": 1},
               {"id": 2, "products": {"productId": 9}, "userId": 2},
               {"id": 3, "id": 4,
                "products": [{"quantity": "2.5"}, {"productId": 9, "quantity": []}]}]"""
    actual_df = read_records(
        records(spark, "api_pages", [page(1, "carts", body)]), "carts"
    )
    entries = [{"productId": None, "quantity": 2.5}, {"productId": 9, "quantity": None}]
    expected_rows = [(None, 1, None), (2, 2, None), (4, None, entries)]
    assert collect_rows(actual_df.select("id", "userId", "products")) == expected_rows


def test_saved_responses_are_read_as_pages_in_filename_order(spark, tmp_path):
    (tmp_path / "products.json").mkdir()
    (tmp_path / "products.json" / "b.json").write_text(
        '[{"id": 2}, {"id": 3}, {"id": 4}]'
    )
    (tmp_path / "products.json" / "a.json").write_text(
        '[\n{"id": 1, "title": "é"}]', "utf-8"
    )
    (tmp_path / "carts.json").write_text("[]")
    (tmp_path / "users.json").write_text("[]")
    products_df = read_records(read_pages(spark, str(tmp_path)), "products")
    ordered_df = products_df.orderBy("page_id", "position").select("id", "title")
    assert collect_rows(ordered_df) == [(1, "é"), (2, None), (3, None), (4, None)]


def test_json_lines_preserve_order_across_splits(spark_at_scale, tmp_path):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    lines = [*(f'{{"id": {i}}}' for i in range(1, 200)), "", '{"id": 5', '{"id": 202}']
    (tmp_path / "carts.jsonl").write_text("\n".join(lines))
    (tmp_path / "products.json").write_text("[]")
    (tmp_path / "users.json").write_text("[]")
    carts_df = read_records(read_pages(session, str(tmp_path)), "carts")
    assert_same_rows(
        carts_df.select("page_id", "id"), [(i, i) for i in [*range(1, 200), 202]]
    )


def write_mock_responses(directory, **feeds):
    """Write mock responses as files and return the base URL. Each feed repeats its last page."""
    for endpoint, bodies in feeds.items():
        for page_number, body in enumerate([*bodies, *bodies[-1:] * 16], start=1):
            (
                directory
                / (f"{endpoint}?page={page_number}" if page_number > 1 else endpoint)
            ).write_text(body)
    return directory.as_uri()


def test_strict_fetch_requires_every_feed(spark, tmp_path):
    url = write_mock_responses(
        tmp_path, products=["[]"], carts=["<html>"], users=["[]"]
    )
    with pytest.raises(ConnectionError, match="no usable carts"):
        service.fetch_pages_strict(spark, url)


def test_fetch_paginates_every_feed_to_last_page(spark, tmp_path):
    carts = [f'[{{"id": {i}}}]' for i in range(11)]
    products = [carts[0], "<html>", carts[1], carts[1]]
    users = [carts[0]]
    url = write_mock_responses(
        tmp_path, products=[*products, "[]"], carts=[*carts, "[]"], users=users
    )
    pages_df = service.fetch_pages(spark, url, connections=2).orderBy(
        "endpoint", "page_id"
    )
    assert [page.body for page in pages_df.collect()] == carts + products + users


def test_fetched_pages_are_appended_after_existing_pages(spark, tmp_path):
    url = write_mock_responses(
        tmp_path, **{name: [f'["{name}"]'] for name in ("products", "carts", "users")}
    )
    pages_df = service.fetch_pages(spark, url, connections=1)
    landing_dir = str(tmp_path)
    service.land_pages(pages_df, landing_dir)
    service.land_pages(pages_df, landing_dir)
    endpoints = enumerate(["products", "carts", "users"] * 2, start=1)
    expected_rows = [(page_id, name, 200, f'["{name}"]') for page_id, name in endpoints]
    assert_same_rows(read_pages(spark, landing_dir).drop("fetched_at"), expected_rows)


@pytest.mark.parametrize(
    ("statuses", "outcome"),
    [
        ([404], (404, "no")),
        ([503, 429, 404], (404, "no")),
        ([500, None, None], (None, None)),
    ],
)
def test_only_transient_failures_are_retried(monkeypatch, statuses, outcome):
    remaining_statuses = iter(statuses)

    def failing_urlopen(request, timeout):
        status = next(remaining_statuses)
        if status is None:
            raise TimeoutError
        raise HTTPError(request.full_url, status, "", {}, io.BytesIO(b"no"))

    monkeypatch.setattr(service, "urlopen", failing_urlopen)
    monkeypatch.setattr(service, "RETRY_PAUSES_SECONDS", (0, 0))
    assert service.fetch_with_retries("https://shop.example/products") == outcome
    assert list(remaining_statuses) == []


def test_csv_round_trip_preserves_arbitrary_text_and_microseconds(
    spark_at_scale, tmp_path
):
    rng = random.Random(5)
    texts = TEXTS + [
        "".join(rng.choices("a ,\"\\\n\r\t#\0'", k=i % 6)) for i in range(3_000)
    ]
    rows = [
        (text, at(microseconds=i), i % 2 == 0, text) for i, text in enumerate(texts)
    ]
    input_df = table(
        spark_at_scale, "first string, at timestamp, flag boolean, last string", rows
    )
    assert write_csv(input_df, str(tmp_path)) == len(rows)
    expected_rows = [
        (text or None, timestamp, flag, text or None)
        for text, timestamp, flag, _ in rows
    ]
    assert_same_rows(
        read_csv(spark_at_scale, str(tmp_path), input_df.schema), expected_rows
    )


def test_plain_csv_reader_sees_only_latest_successful_write(spark, tmp_path):
    write_csv(spark.range(100, 115, numPartitions=5), str(tmp_path))
    write_csv(spark.range(4, numPartitions=2), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        write_csv(
            spark.range(1).selectExpr("string(raise_error('disk full'))"), str(tmp_path)
        )
    for recursive in (False, True):
        actual_df = spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=recursive
        )
        assert_same_rows(actual_df, [(str(i),) for i in range(4)])
    assert sorted(path.read_text() for path in tmp_path.rglob("*.csv")) == [
        *["id\n"] * 3,
        "id\n0\n1\n",
        "id\n2\n3\n",
    ]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "letter.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep"]


def test_read_csv_matches_columns_by_name_and_enforces_schema(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_bytes(b'note,b,a\r\n"x, y",2,1\r\n')
    actual_df = read_csv(spark, str(path), record(a=LONG, b=LONG))
    assert collect_rows(actual_df.select("a", "b", "note")) == [(1, 2, "x, y")]
    with pytest.raises(ValueError, match="no column c"):
        read_csv(spark, str(path), record(c=LONG))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(path), record(note=LONG)).collect()
