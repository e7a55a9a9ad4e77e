"""Fetch pages from the shop's REST API, running the HTTP requests on the executors."""

import time
from collections.abc import Iterator
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.operators.lineage import pin
from tillworks.operators.tables import union_all
from tillworks.schemas import ENTITIES, LANDING_SCHEMAS
from tillworks.sources.landing import landed_path, read_landed
from tillworks.sources.pages import record_count
from tillworks.sources.storage import Location

TIMEOUT_SECONDS = 10
RETRY_PAUSES_SECONDS = (1, 4)
INITIAL_BATCH_PAGES = 3
HEADERS = {"Accept": "application/json", "User-Agent": "tillworks"}


def fetch_pages(
    spark: SparkSession, service_url: str, connections: int = 8
) -> DataFrame:
    """Fetch all pages of ``/products``, ``/carts`` and ``/users``, paginating with ``?page=N``.

    A feed ends before its first empty or missing page. Pages are requested in batches that double
    the number fetched so far. If a batch has no valid page, or all its responses are identical (as
    when the API ignores the page number), the feed ends after that batch's first page. A request
    that exhausts its retries is recorded as a page with its status (null on timeout) and is
    quarantined like any other invalid page.
    """
    pending_endpoints = list(ENTITIES)
    numbers = range(1, INITIAL_BATCH_PAGES + 1)
    fetched_dfs = []
    while pending_endpoints:
        batch_df = _request_pages(
            spark, service_url, pending_endpoints, numbers, connections
        )
        for endpoint, last_page in _find_last_pages(batch_df):
            endpoint_df = batch_df.where(F.col("endpoint") == endpoint)
            fetched_dfs.append(
                endpoint_df.where(_page_number() <= (last_page or numbers.stop))
            )
            if last_page:
                pending_endpoints.remove(endpoint)
        numbers = range(numbers.stop, 2 * numbers.stop - 1)
    return union_all(fetched_dfs)


def fetch_pages_strict(spark: SparkSession, service_url: str) -> DataFrame:
    """Like ``fetch_pages``, but raise on any invalid page so an outage cannot empty a table."""
    pages = fetch_pages(spark, service_url)
    failed_page = pages.where(record_count(F.col("body")).isNull()).drop("body").first()
    if failed_page:
        raise ConnectionError(
            f"no usable {failed_page.endpoint} were sent: status {failed_page.status}"
        )
    return pages


def land_pages(pages: DataFrame, data_dir: str) -> None:
    """Append pages to the landed ``api_pages``, offsetting ``page_id`` by its current maximum."""
    spark = pages.sparkSession
    path = landed_path(data_dir, "api_pages")
    if Location(spark, path).exists():
        max_page_id = (
            read_landed(spark, data_dir, "api_pages").agg(F.max("page_id")).scalar()
        )
        pages = pages.withColumn(
            "page_id", F.col("page_id") + F.coalesce(max_page_id, F.lit(0))
        )
    pages.write.parquet(path, mode="append")


def fetch_with_retries(url: str) -> tuple[int | None, str | None]:
    """Return the status and body of a GET, retrying on timeouts, throttling and server errors."""
    for backoff_seconds in RETRY_PAUSES_SECONDS:
        status, body = _http_get(url)
        if status is not None and status != 429 and status < 500:
            return status, body
        time.sleep(backoff_seconds)
    return _http_get(url)


def _request_pages(
    spark: SparkSession,
    service_url: str,
    endpoints: list[str],
    numbers: range,
    connections: int,
) -> DataFrame:
    page_number = F.col("id")
    query = F.when(
        page_number > 1, F.concat(F.lit("?page="), page_number.cast("string"))
    )
    requests_df = (
        spark.range(numbers.start, numbers.stop)
        .select("id", F.posexplode(F.lit(list(ENTITIES))).alias("index", "endpoint"))
        .where(F.col("endpoint").isin(endpoints))
        .select(
            ((page_number - 1) * len(ENTITIES) + F.col("index") + 1).alias("page_id"),
            "endpoint",
            F.concat_ws(
                "", F.lit(service_url.rstrip("/") + "/"), "endpoint", query
            ).alias("url"),
        )
    )
    return pin(
        requests_df.repartition(connections).mapInArrow(
            _fetch_batches, LANDING_SCHEMAS["api_pages"]
        )
    )


def _page_number() -> Column:
    return F.ceil(F.col("page_id") / len(ENTITIES))


def _find_last_pages(batch_df: DataFrame) -> list[Row]:
    """Return each endpoint with its last page number, or None if it continues past this batch."""
    page_number = _page_number()
    n_records = F.col("size")
    is_past_end = (page_number > 1) & (
        (n_records == 0) | (F.col("status") == HTTPStatus.NOT_FOUND)
    )
    all_invalid_or_identical = (F.count(n_records) == 0) | (
        F.count_distinct(F.xxhash64("body")) == 1
    )
    last_page = F.coalesce(
        F.min(F.when(is_past_end, page_number)) - 1,
        F.when(all_invalid_or_identical, F.min(page_number)),
    )
    counted_df = batch_df.withColumn("size", record_count(F.col("body")))
    return counted_df.groupBy("endpoint").agg(last_page).collect()


def _http_get(url: str) -> tuple[int | None, str | None]:
    try:
        try:
            response = urlopen(Request(url, headers=HEADERS), timeout=TIMEOUT_SECONDS)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status or 200, response.read().decode(
                "utf-8", errors="replace"
            )
    except (OSError, HTTPException):
        return None, None


def _fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(LANDING_SCHEMAS["api_pages"])
    for batch in batches:
        for request in batch.to_pylist():
            status, body = fetch_with_retries(request["url"])
            page = {
                **request,
                "fetched_at": datetime.now(UTC),
                "status": status,
                "body": body,
            }
            yield pa.RecordBatch.from_pylist([page], schema)
