"""Ingest landed pages: quarantine invalid pages and flatten the records from valid ones."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.lineage import store_measured
from tillworks.schemas import ENTITIES
from tillworks.sources.pages import failure_reason, parse_page_records, explode_records

log = logging.getLogger(__name__)

QUARANTINED_PAGES = "quarantined_pages"

# Matches a JSON password field, even if its value is truncated.
PASSWORD_FIELD_PATTERN = (
    r'(?is)("password"\s*+:\s*+)(?:"(?:[^"\\]++|\\.?)*+"?|[^,}\s]++)'
)


class IngestResult(NamedTuple):
    """Typed records and record counts per entity, plus the invalid pages."""

    feeds: dict[str, DataFrame]
    counts: dict[str, int]
    unusable: DataFrame


def ingest_pages(
    pages: DataFrame,
    entities: Sequence[str] = ENTITIES,
    *,
    new_fields: bool = False,
    passwords: bool = False,
) -> IngestResult:
    """Parse all pages in a single scan and materialize the typed records in one column per entity.

    ``page_id`` and ``position`` preserve feed order. Invalid pages get a ``reason``, and any
    passwords in their body are redacted.
    """

    def parse_entity(entity: str) -> Column:
        records = parse_page_records(
            F.col("body"), entity, new_fields=new_fields, passwords=passwords
        )
        return F.when(F.col("endpoint") == entity, records)

    is_invalid = F.coalesce(*map(F.array_size, entities)).isNull()
    parsed, counts = store_measured(
        pages.filter(F.col("endpoint").isin(*entities))
        .withColumns({entity: parse_entity(entity) for entity in entities})
        .withColumn(
            "body",
            F.when(
                is_invalid, F.regexp_replace("body", PASSWORD_FIELD_PATTERN, '$1"***"')
            ),
        )
        .withColumn("reason", F.when(is_invalid, failure_reason(F.col("status")))),
        **{entity: total(F.array_size(entity)) for entity in entities},
    )
    log.info("extracted %s", counts)
    feeds = {entity: explode_records(parsed, entity) for entity in entities}
    return IngestResult(feeds, counts, parsed.dropna(subset="reason").drop(*entities))


def flatten_products(records: DataFrame) -> DataFrame:
    """Flatten the product rating struct into columns, leaving other columns unchanged."""
    return records.select(
        *records.drop("rating").columns,
        F.col("rating.rate").alias("rating_rate"),
        F.col("rating.count").alias("rating_count"),
    )


def flatten_carts(records: DataFrame) -> DataFrame:
    """Explode carts into one uncleaned row per entry. Empty carts get a row with ``entry_no`` 0."""
    carts = records.withColumn("n_entries", F.array_size("products").cast("long"))
    return carts.select(
        "*", F.posexplode_outer("products").alias("index", "entry")
    ).select(
        "page_id",
        "position",
        F.coalesce(F.col("index") + 1, F.lit(0)).cast("long").alias("entry_no"),
        "id",
        F.col("userId").alias("user_id"),
        "date",
        F.col("__v").alias("version"),
        "n_entries",
        F.col("entry.productId").alias("product_id"),
        "entry.quantity",
    )


def flatten_users(records: DataFrame) -> DataFrame:
    """Flatten each user's name and address structs into columns, omitting the password."""
    return records.select(
        "page_id",
        "position",
        "id",
        "email",
        "username",
        "phone",
        "name.*",
        "address.city",
        "address.street",
        "address.number",
        "address.zipcode",
        F.col("address.geolocation.lat").alias("latitude"),
        F.col("address.geolocation.long").alias("longitude"),
        F.col("__v").alias("version"),
    )
