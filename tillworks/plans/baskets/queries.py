"""Basket reports over the raw carts in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.baskets import affinity
from tillworks.plans.cleaning.queries import clean_carts


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return affinity.products_bought_together(clean_carts(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two to four products."""
    return affinity.frequent_bundles(clean_carts(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their PageRank in the co-purchase graph."""
    return affinity.product_pagerank(clean_carts(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into co-purchase communities for shelf placement and bundling."""
    return affinity.product_communities(clean_carts(spark, data_dir))
