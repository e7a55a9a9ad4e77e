"""Upserts into ``products`` and ``users``.

The fetch time of each stored value is tracked, so merges are idempotent and order-independent:
late, duplicate or arbitrarily batched updates produce the same table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.dedup import last_per_key
from tillworks.operators.merge import merge_changes
from tillworks.plans.cleaning import rules
from tillworks.plans.incremental.quarantine import quarantine_invalid_updates
from tillworks.sources.warehouse import FolderWarehouse

USER_FIELDS = ("email", "username", "phone", "full_name", "city", "zipcode")


def load_products(
    records: DataFrame, warehouse: FolderWarehouse, bucket: Column | None = None
) -> int:
    """Overwrite ``products`` with the cleaned first record for each non-null id."""
    products = rules.clean_products(records.dropna(subset="id"))
    return warehouse.table("products", bucket).replace(products)


def load_users(records: DataFrame, warehouse: FolderWarehouse) -> int:
    """Overwrite ``users`` with the cleaned first record for each non-null id."""
    return warehouse.load("users", rules.unique_users(records))


def merge_product_updates(
    updates: DataFrame, warehouse: FolderWarehouse, bucket: Column | None = None
) -> list[str] | None:
    """Upsert the latest record for each product id, replacing the whole row.

    Upserted rows get ``updated_at``, ``update_seq`` and an ``action``: ``inserted`` if the id was
    not in the initial load, else ``updated``. If the table is partitioned by a ``bucket`` of the
    id, only the affected buckets are read and rewritten, and their labels are returned.
    """
    valid_updates = quarantine_invalid_updates(updates, warehouse, "product_updates")
    changes = (
        rules.with_loaded_at(rules.normalize_products(valid_updates))
        .withColumnsRenamed({"fetched_at": "updated_at", "seq": "update_seq"})
        .withColumn("action", F.lit("inserted"))
    )
    table = warehouse.table("products", bucket)
    affected_buckets = table.partitions_of(valid_updates)
    table.replace(
        merge_changes(
            table.read(affected_buckets), changes, ["id"], _get_latest_products
        ),
        affected_buckets,
    )
    return affected_buckets


def merge_user_updates(updates: DataFrame, warehouse: FolderWarehouse) -> int:
    """Upsert the latest non-null value of each user field and return the table's row count.

    Upserted rows get ``updated_at`` and ``fetched``, which holds each field's fetch time and seq.
    """
    existing = warehouse.read("users")
    if "updated_at" not in existing.columns and not _has_unique_ids(existing):
        raise ValueError(
            "users has repeated ids, as a refresh leaves it; use load_users first"
        )
    records = rules.with_loaded_at(
        rules.normalize_users(
            quarantine_invalid_updates(updates, warehouse, "user_updates")
        )
    )
    fetch_order = F.struct("fetched_at", "seq")
    changes = records.select(
        "id",
        *USER_FIELDS,
        "loaded_at",
        F.col("fetched_at").alias("updated_at"),
        F.struct(*(fetch_order.alias(name) for name in USER_FIELDS)).alias("fetched"),
    )
    return warehouse.load(
        "users", merge_changes(existing, changes, ["id"], _merge_latest_user_fields)
    )


def _has_unique_ids(rows: DataFrame) -> bool:
    return rows.groupBy("id").count().filter(F.col("count") > 1).isEmpty()


def _get_latest_products(rows: DataFrame) -> DataFrame:
    # Break ties between duplicate updates by keeping the one loaded first.
    order_by = ["updated_at", "update_seq", -F.unix_micros("loaded_at")]
    only_inserts = F.every(F.col("action").eqNullSafe("inserted"))
    action = F.when(only_inserts, "inserted").when(F.count("action") > 0, "updated")
    return last_per_key(rows, ["id"], order_by, action=action)


def _merge_latest_user_fields(rows: DataFrame) -> DataFrame:
    def latest_non_null(name: str) -> Column:
        versioned_value = F.struct(
            F.col("fetched")[name].alias("delivery"), F.col(name).alias("value")
        )
        return F.max(F.when(F.col(name).isNotNull(), versioned_value))

    return rows.groupBy("id").agg(
        *(latest_non_null(name)["value"].alias(name) for name in USER_FIELDS),
        F.min("loaded_at").alias("loaded_at"),
        F.max("updated_at").alias("updated_at"),
        F.struct(
            *(latest_non_null(name)["delivery"].alias(name) for name in USER_FIELDS)
        ).alias("fetched"),
    )
