"""Table schemas, readers and document key helpers for a text corpus."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.landing import landed_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 2 MB, unless a limit is already configured.

    Every task holds several copies of a batch off-heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "2m")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(landed_path(data_dir, table))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a query plan literal to avoid starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build the composite join key ``doc`` from ``doc_id`` and ``text_hash``.

    Unlike the id alone, it is null-safe in joins and distinguishes different texts that share
    an id.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and all columns nested in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key(), F.struct("*").alias("row"))
