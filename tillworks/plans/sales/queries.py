"""Entry points that build the sales reports from the raw feeds in a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.cleaning.queries import products_and_lines, unique_users
from tillworks.plans.sales import orders, products
from tillworks.sources.warehouse import FolderWarehouse


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order line fact table, denormalized with product and user attributes."""
    users = unique_users(spark, data_dir)
    facts = orders.order_line_facts(*products_and_lines(spark, data_dir), users)
    warehouse = FolderWarehouse.new(spark)
    warehouse.load("order_line_facts", facts)
    return warehouse.read("order_line_facts")


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and revenue of each order."""
    return orders.cart_totals(*products_and_lines(spark, data_dir))


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, buyers, units and revenue, with rolling 7-day and cumulative revenue."""
    return orders.daily_orders(*products_and_lines(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category, price tier and month, with all subtotals."""
    return orders.revenue_cube(*products_and_lines(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, buyers and sales by user city."""
    users = unique_users(spark, data_dir)
    return orders.revenue_by_city(*products_and_lines(spark, data_dir), users)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return products.top_products_per_category(*products_and_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) and C (the rest)."""
    return products.product_abc_classes(*products_and_lines(spark, data_dir))


def unordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no orders in the last 90 days, including those never ordered."""
    return products.unordered_products(*products_and_lines(spark, data_dir))


def rating_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how product ratings correlate with units sold in each category."""
    return products.rating_and_demand(*products_and_lines(spark, data_dir))
