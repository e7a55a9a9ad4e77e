"""Clean product, cart and user tables built from the raw feeds in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.cleaning import rules
from tillworks.sources.landing import read_landed


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product id, with normalized text, rounded price, tier and rating flag."""
    return rules.clean_products(read_landed(spark, data_dir, "raw_products"))


def clean_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per cart line item."""
    return rules.clean_carts(read_landed(spark, data_dir, "raw_carts"))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per user record, without the password."""
    return rules.clean_users(read_landed(spark, data_dir, "raw_users"))


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned users deduplicated by id, keeping the first record."""
    return rules.unique_users(read_landed(spark, data_dir, "raw_users"))


def products_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned products and cart lines, the inputs to most reports."""
    return clean_products(spark, data_dir), clean_carts(spark, data_dir)
