"""Catalog reports over the raw products in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.catalog import assortment, typical_values
from tillworks.plans.cleaning.queries import clean_products


def category_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by price tier and summarize ratings for each category."""
    return assortment.category_tier_matrix(clean_products(spark, data_dir))


def weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category, with ratings weighted by vote count."""
    return assortment.weighted_top_rated(clean_products(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are listed more than once under different ids."""
    return assortment.duplicate_listings(clean_products(spark, data_dir))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices and ratings with medians, and flag the imputed values."""
    return typical_values.fill_missing_values(clean_products(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category, such as misplaced decimal points."""
    return typical_values.price_outliers(clean_products(spark, data_dir))
