"""Incrementally load one entity's table from a landing folder."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillworks.plans.incremental import cart_lines, dimensions
from tillworks.plans.incremental.product_totals import update_product_totals
from tillworks.sources.landing import read_landed
from tillworks.sources.warehouse import FolderWarehouse


class UpdateSpec(NamedTuple):
    """An entity's target table, initial load function, update feed and merge function."""

    table: str
    load: Callable[[DataFrame, FolderWarehouse], object]
    updates: str
    merge: Callable[[DataFrame, FolderWarehouse], object]


UPDATE_SPECS = {
    "products": UpdateSpec(
        "products",
        dimensions.load_products,
        "product_updates",
        dimensions.merge_product_updates,
    ),
    "users": UpdateSpec(
        "users", dimensions.load_users, "user_updates", dimensions.merge_user_updates
    ),
    "carts": UpdateSpec(
        "cart_lines",
        cart_lines.load_cart_lines,
        "cart_updates",
        cart_lines.merge_cart_edits,
    ),
}


def apply_updates(entity: str, data_dir: str, warehouse: FolderWarehouse) -> None:
    """Merge landed updates into the entity's table, initializing it from the raw feed if missing.

    For carts, the product totals are also updated. This operation is idempotent.
    """
    spec = UPDATE_SPECS[entity]
    if not warehouse.exists(spec.table):
        spec.load(read_landed(warehouse.spark, data_dir, f"raw_{entity}"), warehouse)
    spec.merge(read_landed(warehouse.spark, data_dir, spec.updates), warehouse)
    if entity == "carts":
        update_product_totals(warehouse)
