"""Cleaning rules shared by the batch, staged, incremental and streaming loads.

Nested input columns may be typed or serialized as text, as in a CSV snapshot. Missing and
unparseable values become null and never cause a row to be dropped.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import parse_instant
from tillworks.functions.numbers import non_finite_to_null, truncate
from tillworks.functions.pricing import high_rated, price_tier, round_price
from tillworks.functions.text import full_name, normalize, strip
from tillworks.operators.dedup import first_per_key
from tillworks.schemas import SOURCE_SCHEMAS, feed_order_columns
from tillworks.sources.snapshots import decode_cells

# Source user columns that are excluded from the warehouse.
DROPPED_USER_COLUMNS = ("password", "name", "address", "__v")

# Maps a cart record's source id columns to their warehouse names.
CART_ID_RENAMES = {"id": "cart_id", "userId": "user_id"}


def first_per_id(records: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the first arrival even if incomplete. Null ids form one group."""
    order_cols = feed_order_columns(records)
    if not order_cols:
        raise ValueError(
            "records need seq, or page_id and position, to tell which came first"
        )
    return first_per_key(records, ["id"], order_cols)


def with_loaded_at(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``loaded_at`` (default: now) as a literal, so every action sees the same timestamp."""
    return df.withColumn("loaded_at", F.lit(loaded_at or datetime.now(UTC)))


def flatten_rating(records: DataFrame) -> DataFrame:
    """Flatten the ``rating`` struct into ``rating_rate`` and ``rating_count``."""
    rating_cols = {
        "rating_rate": non_finite_to_null(F.col("rating.rate")),
        "rating_count": F.col("rating.count"),
    }
    return records.withColumns(rating_cols).drop("rating")


def flatten_address(records: DataFrame) -> DataFrame:
    """Extract ``city`` and ``zipcode`` from the ``address`` struct, unchanged."""
    return records.withColumns(
        {"city": F.col("address.city"), "zipcode": F.col("address.zipcode")}
    )


def classify_products(products: DataFrame) -> DataFrame:
    """Derive ``price_tier`` and ``high_rated`` from the rounded price and the rating."""
    return products.withColumns(
        {
            "price_tier": price_tier(F.col("price")),
            "high_rated": high_rated(F.col("rating_rate")),
        }
    )


def normalize_products(records: DataFrame) -> DataFrame:
    """Apply row-level cleaning to product records. Other columns pass through."""
    flattened = flatten_rating(decode_cells(records, SOURCE_SCHEMAS["products"]))
    normalized_cols = {
        "title": strip("title"),
        "category": normalize("category"),
        "price": round_price(F.col("price")),
    }
    return classify_products(flattened.withColumns(normalized_cols))


def normalize_users(records: DataFrame) -> DataFrame:
    """Apply row-level cleaning to user records and drop passwords. Other columns pass through."""
    normalized_cols = {
        "email": normalize("email"),
        "username": strip("username"),
        "full_name": full_name("name.firstname", "name.lastname"),
    }
    decoded = decode_cells(records, SOURCE_SCHEMAS["users"])
    return flatten_address(decoded.withColumns(normalized_cols)).drop(
        *DROPPED_USER_COLUMNS
    )


def cart_lines(
    carts: DataFrame, *passthrough_cols: Column | str, keep_empty: bool = False
) -> DataFrame:
    """Explode carts into typed line items with a 1-based ``line_no`` and ``passthrough_cols``.

    With ``keep_empty``, an empty cart produces one row with a null ``line_no``.
    """
    parsed = decode_cells(carts, SOURCE_SCHEMAS["carts"]).select(
        *(F.col(source).alias(target) for source, target in CART_ID_RENAMES.items()),
        parse_instant(F.col("date")).alias("date"),
        F.struct(*passthrough_cols).alias("carried"),
        "products",
    )
    # An inner explode would make Spark add a filter on the array, parsing serialized arrays twice.
    exploded = parsed.select(
        "*", F.posexplode_outer("products").alias("index", "entry")
    )
    return exploded.filter(F.col("index").isNotNull() | keep_empty).select(
        "cart_id",
        (F.col("index") + 1).cast("long").alias("line_no"),
        "user_id",
        "date",
        F.col("entry.productId").alias("product_id"),
        truncate(F.col("entry.quantity")).alias("quantity"),
        "carried.*",
    )


def clean_products(records: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the product dimension by cleaning the first record for each id."""
    return with_loaded_at(
        normalize_products(first_per_id(records)).drop(*feed_order_columns(records)),
        loaded_at,
    )


def clean_carts(records: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the cart line fact table. Resent carts and repeated products are not deduplicated."""
    return with_loaded_at(cart_lines(records).drop("line_no"), loaded_at)


def clean_users(records: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the user dimension with one row per record, keeping duplicate ids."""
    return with_loaded_at(
        normalize_users(records).drop(*feed_order_columns(records)), loaded_at
    )


def unique_users(records: DataFrame) -> DataFrame:
    """Return the cleaned first record for each non-null user id, so joins do not fan out."""
    return clean_users(first_per_id(records.filter(F.col("id").isNotNull())))


CLEANERS = {"products": clean_products, "carts": clean_carts, "users": clean_users}


def clean_all(
    feeds: Mapping[str, DataFrame], loaded_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Clean each entity's records, all with the same ``loaded_at``."""
    loaded_at = loaded_at or datetime.now(UTC)
    return {
        entity: CLEANERS[entity](records, loaded_at)
        for entity, records in feeds.items()
    }
