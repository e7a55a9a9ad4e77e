"""Resolve the source and warehouse locations passed to a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.tables import union_with_label
from tillworks.schemas import ENTITIES, LANDING_SCHEMAS
from tillworks.sources.database import DatabaseSettings, DatabaseWarehouse
from tillworks.sources.file_order import with_file_order
from tillworks.sources.landing import landed_path, read_landed
from tillworks.sources.service import fetch_pages_strict
from tillworks.sources.storage import Location
from tillworks.sources.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at a JDBC URL, ``catalog:<database>`` or a directory path."""
    if location.startswith("jdbc:"):
        return DatabaseWarehouse(spark, DatabaseSettings.from_environment(location))
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return FolderWarehouse(spark, location)


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read API responses from a service URL, or a directory's ``api_pages`` table or JSON files."""
    if str(source).startswith(("http://", "https://")):
        return fetch_pages_strict(spark, source)
    if Location(spark, landed_path(source, "api_pages")).exists():
        return read_landed(spark, source, "api_pages")
    return read_json_files(spark, source)


def read_json_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read saved feeds as pages, numbered within each feed by file path and then by line.

    Each of ``products``, ``carts`` and ``users`` is a file or directory with the suffix ``.json``
    (one response per file) or ``.jsonl`` (one record per line). Only JSON Lines files are
    splittable, so use that format for large feeds.
    """
    feeds = {}
    for entity in ENTITIES:
        json_path = f"{source_dir}/{entity}.json"
        jsonl_path = f"{source_dir}/{entity}.jsonl"
        if Location(spark, jsonl_path).exists():
            text_df = spark.read.text(jsonl_path)
            body = F.concat(F.lit("["), "value", F.lit("]"))
        else:
            text_df = spark.read.text(json_path, wholetext=True)
            body = F.col("value")
        pages = text_df.select(
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.lit(200).alias("status"),
            body.alias("body"),
        )
        feeds[entity] = with_file_order(pages, "page_id")
    return union_with_label(feeds, "endpoint").select(
        *LANDING_SCHEMAS["api_pages"].names
    )
