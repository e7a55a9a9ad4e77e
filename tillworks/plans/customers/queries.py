"""Customer reports over the raw feeds in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.cleaning.queries import (
    clean_carts,
    clean_users,
    products_and_lines,
)
from tillworks.plans.customers import accounts, loyalty, scores


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5."""
    return scores.user_rfm_scores(*products_and_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first-order month."""
    return loyalty.cohort_retention(clean_carts(spark, data_dir))


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's repeat buyer count and median reorder interval in days."""
    return loyalty.reorder_intervals(clean_carts(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or phone number."""
    return accounts.linked_accounts(clean_users(spark, data_dir))
