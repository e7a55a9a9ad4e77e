"""Queries that each apply one rule to a landed table, showing ``seq``, the input and the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import pricing, text
from tillworks.functions.dates import parse_instant
from tillworks.functions.numbers import non_finite_to_null, parse_decimal, truncate
from tillworks.plans.cleaning import rules
from tillworks.schemas import SOURCE_SCHEMAS
from tillworks.sources.landing import read_landed
from tillworks.sources.snapshots import decode_cells


def decode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot rating cell with its decoded rate and count."""
    snapshot_df = read_landed(spark, data_dir, "snapshot_products").withColumn(
        "cell", F.col("rating")
    )
    return decode_cells(snapshot_df, SOURCE_SCHEMAS["products"]).select(
        "seq", "cell", "rating.*"
    )


def flatten_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's rating into rate and count columns."""
    flattened_df = rules.flatten_rating(read_landed(spark, data_dir, "raw_products"))
    return flattened_df.select("seq", "id", "rating_rate", "rating_count")


def flatten_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city and zip code from each user's address."""
    flattened_df = rules.flatten_address(read_landed(spark, data_dir, "raw_users"))
    return flattened_df.select("seq", "id", "city", "zipcode")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw user columns that are not passed to the warehouse, leaving the rest as is."""
    return read_landed(spark, data_dir, "raw_users").drop(*rules.DROPPED_USER_COLUMNS)


def explode_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode carts into lines, keeping each line's source record and array position."""
    lines = rules.cart_lines(read_landed(spark, data_dir, "raw_carts"), "seq")
    return lines.select("seq", "line_no", "cart_id", "product_id", "quantity")


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each cart's id columns under their warehouse names, including carts without lines."""
    carts = read_landed(spark, data_dir, "raw_carts")
    return carts.select("seq", *rules.CART_ID_RENAMES).withColumnsRenamed(
        rules.CART_ID_RENAMES
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by id, keeping the first record."""
    deduplicated_df = rules.first_per_id(read_landed(spark, data_dir, "raw_products"))
    return deduplicated_df.select("seq", "id", "title")


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product title before and after trimming whitespace."""
    products = read_landed(spark, data_dir, "raw_products")
    return products.select("seq", "title", text.strip("title").alias("stripped"))


def lower_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw category and its normalized lowercase form."""
    products = read_landed(spark, data_dir, "raw_products")
    return products.select(
        "seq", "category", text.normalize("category").alias("filed_under")
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot price string and its parsed numeric value."""
    products = read_landed(spark, data_dir, "snapshot_products")
    return products.select(
        "seq", "price", parse_decimal(F.col("price")).alias("number")
    )


def round_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price before and after rounding to cents."""
    products = read_landed(spark, data_dir, "raw_products")
    return products.select(
        "seq", "price", pricing.round_price(F.col("price")).alias("rounded")
    )


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rounded price and its price tier."""
    tier = pricing.price_tier(F.col("rounded"))
    return round_price(spark, data_dir).select(
        "seq", "rounded", tier.alias("price_tier")
    )


def high_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating and its ``high_rated`` flag."""
    is_high_rated = pricing.high_rated(F.col("rating.rate")).alias("high_rated")
    return read_landed(spark, data_dir, "raw_products").select(
        "seq", "rating.rate", is_high_rated
    )


def cast_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart line's quantity before and after truncation to an integer."""
    lines = read_landed(spark, data_dir, "raw_carts").select(
        "seq", F.inline("products")
    )
    return lines.select("seq", "quantity", truncate(F.col("quantity")).alias("units"))


def parse_cart_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's date string and its parsed timestamp."""
    carts = read_landed(spark, data_dir, "raw_carts")
    return carts.select("seq", "date", parse_instant(F.col("date")).alias("instant"))


def stamp_loaded_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's fetch time and the shared timestamp a load started now would assign."""
    return rules.with_loaded_at(
        read_landed(spark, data_dir, "raw_carts").select("seq", "fetched_at")
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first name, last name and concatenated full name."""
    full_name_col = text.full_name("name.firstname", "name.lastname").alias("full_name")
    return read_landed(spark, data_dir, "raw_users").select(
        "seq", "name.*", full_name_col
    )


def truncate_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed title and its truncated chart label."""
    label = text.truncate_label("stripped").alias("label")
    return strip_text(spark, data_dir).select("seq", "stripped", label)


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price and its dollar-formatted display string."""
    formatted_price = text.dollars(non_finite_to_null(F.col("price"))).alias("shown")
    return read_landed(spark, data_dir, "raw_products").select(
        "seq", "price", formatted_price
    )
