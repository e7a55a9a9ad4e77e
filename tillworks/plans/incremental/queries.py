"""Incremental jobs over a landing folder: run the initial load, then apply the updates."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.cleaning.queries import clean_carts, clean_products, unique_users
from tillworks.plans.incremental import (
    addresses,
    cart_lines,
    effects,
    held_lines,
    prices,
)
from tillworks.plans.incremental.product_totals import (
    TOTALS_TABLE,
    update_product_totals,
)
from tillworks.plans.incremental.updates import apply_updates
from tillworks.sources.landing import read_entities, read_landed, read_updates
from tillworks.sources.warehouse import FolderWarehouse


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products and return the table with each row marked kept, updated or inserted."""
    warehouse = FolderWarehouse.new(spark)
    apply_updates("products", data_dir, warehouse)
    return (
        warehouse.read("products")
        .drop("loaded_at", "update_seq")
        .fillna("kept", "action")
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users and return the table. Nulls never overwrite existing values."""
    warehouse = FolderWarehouse.new(spark)
    apply_updates("users", data_dir, warehouse)
    return warehouse.read("users").drop("loaded_at", "fetched")


def merge_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cart edits and return the lines of each cart's latest version."""
    warehouse = _create_cart_lines_warehouse(spark, data_dir)
    cart_lines.merge_cart_edits(read_landed(spark, data_dir, "cart_updates"), warehouse)
    return cart_lines.read_current_lines(warehouse)


def reload_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cart edits and summarize the changes to each monthly partition."""
    warehouse = _create_cart_lines_warehouse(spark, data_dir)
    before = cart_lines.read_current_lines(warehouse)
    rewritten_months = cart_lines.merge_cart_edits(
        read_landed(spark, data_dir, "cart_updates"), warehouse
    )
    return cart_lines.summarize_month_changes(
        before, cart_lines.read_current_lines(warehouse), rewritten_months
    )


def incremental_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per product before and after the cart edits, with units removed and added."""
    warehouse = _create_cart_lines_warehouse(spark, data_dir)
    update_product_totals(warehouse)
    cart_lines.merge_cart_edits(read_landed(spark, data_dir, "cart_updates"), warehouse)
    update_product_totals(warehouse)
    return warehouse.read(TOTALS_TABLE)


def release_held_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cart lines, release the held ones the updates resolve, and return each line's status."""
    warehouse = FolderWarehouse.new(spark)
    held_lines.load_or_hold_lines(read_entities(spark, data_dir, "raw"), warehouse)
    held_lines.release(read_updates(spark, data_dir), warehouse)
    return held_lines.read_line_statuses(warehouse)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the validity periods of each product's prices and tiers."""
    updates = read_landed(spark, data_dir, "product_updates")
    warehouse = FolderWarehouse.new(spark)
    warehouse.load(
        "price_history", prices.price_history(clean_products(spark, data_dir), updates)
    )
    return warehouse.read("price_history")


def user_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city history as validity periods."""
    updates = read_landed(spark, data_dir, "user_updates")
    return addresses.build_city_history(unique_users(spark, data_dir), updates)


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that the product updates would add or change."""
    updates = read_landed(spark, data_dir, "product_updates")
    return prices.catalog_diff(clean_products(spark, data_dir), updates)


def revenue_at_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue at order-time prices and at its initial price."""
    return prices.revenue_at_order_price(
        clean_products(spark, data_dir),
        read_landed(spark, data_dir, "product_updates"),
        clean_carts(spark, data_dir),
    )


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product price change with units sold in the four weeks before and after."""
    return effects.price_change_effect(
        clean_products(spark, data_dir),
        read_landed(spark, data_dir, "product_updates"),
        clean_carts(spark, data_dir),
    )


def edited_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cart edits that added or removed each product, or changed its quantity."""
    warehouse = _create_cart_lines_warehouse(spark, data_dir)
    next_version = cart_lines.lines_table(warehouse).state().version + 1
    cart_lines.merge_cart_edits(read_landed(spark, data_dir, "cart_updates"), warehouse)
    return effects.edited_products(
        cart_lines.change_log(warehouse, next_version).read()
    )


def _create_cart_lines_warehouse(spark: SparkSession, data_dir: str) -> FolderWarehouse:
    warehouse = FolderWarehouse.new(spark)
    cart_lines.load_cart_lines(read_landed(spark, data_dir, "raw_carts"), warehouse)
    return warehouse
