"""Approximate queries over the raw feeds in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.cleaning.queries import clean_carts, products_and_lines
from tillworks.plans.estimates import sketches
from tillworks.plans.sales.queries import cart_totals
from tillworks.sources.warehouse import FolderWarehouse


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, and per category across all months."""
    return sketches.approx_distinct_buyers(*products_and_lines(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily buyer sketches and use them to estimate daily, weekly and monthly buyers."""
    warehouse = FolderWarehouse.new(spark)
    warehouse.load(
        "daily_buyers", sketches.daily_buyer_sketches(clean_carts(spark, data_dir))
    )
    return sketches.rolling_active_users(warehouse.read("daily_buyers"))


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return sketches.approx_cart_value_quantiles(cart_totals(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products in the cart lines, with approximate counts."""
    return sketches.approx_top_products(clean_carts(spark, data_dir))
