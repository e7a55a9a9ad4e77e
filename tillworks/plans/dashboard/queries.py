"""Dashboard queries over the raw feeds in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.plans.cleaning.queries import clean_carts, clean_products, clean_users
from tillworks.plans.dashboard import widgets
from tillworks.plans.dashboard.history import HISTORY_TABLE, compute_kpi_history
from tillworks.plans.dashboard.refresh import read_dashboard, refresh_dashboard
from tillworks.sources.landing import read_entities, read_landed, read_updates
from tillworks.sources.warehouse import FolderWarehouse


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the product, cart line and user counts and the average product price."""
    # Each array element becomes one cart line, so summing the array sizes avoids an explode.
    line_count = read_landed(spark, data_dir, "raw_carts").agg(
        total(F.array_size("products"))
    )
    return widgets.compute_kpis(
        clean_products(spark, data_dir), line_count, clean_users(spark, data_dir)
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the three clean tables."""
    return kpi_summary(spark, data_dir).drop("avg_price", "avg_product_price")


def avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted average product price."""
    return widgets.compute_catalog_metrics(clean_products(spark, data_dir)).select(
        "avg_price"
    )


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category."""
    return widgets.products_by_category(clean_products(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per price tier, most frequent first."""
    return widgets.tier_distribution(clean_products(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated products."""
    return widgets.top_rated_products(clean_products(spark, data_dir))


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average product price per category."""
    return widgets.avg_price_by_category(clean_products(spark, data_dir))


def quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity, line count and cart count for each product id in the carts."""
    return widgets.quantity_by_product(clean_carts(spark, data_dir))


def join_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity ordered and full title of each catalog product, unsorted."""
    return widgets.sum_quantities_with_titles(
        clean_products(spark, data_dir), clean_carts(spark, data_dir)
    )


def sort_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by quantity ordered, keeping full titles for exports that can fit them."""
    return widgets.rank_by_quantity(join_product_titles(spark, data_dir))


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-seller chart data: quantity ordered per catalog product, descending."""
    return widgets.order_quantities(
        clean_products(spark, data_dir), clean_carts(spark, data_dir)
    )


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all products by descending price."""
    return widgets.product_listing(clean_products(spark, data_dir))


def backfill_dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPIs for every past fetch date and return the stored history."""
    history = compute_kpi_history(
        read_entities(spark, data_dir, "raw"), read_updates(spark, data_dir)
    )
    warehouse = FolderWarehouse.new(spark)
    warehouse.load(HISTORY_TABLE, history)
    return warehouse.read(HISTORY_TABLE)
