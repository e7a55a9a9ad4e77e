"""Test that incremental merges are idempotent and independent of batching and arrival order."""

from datetime import UTC, datetime
from threading import current_thread, main_thread

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, expected, collect_rows
from tests.landing import at, cart, product, records, table, user
from tillworks.plans.cleaning.rules import clean_products, clean_users
from tillworks.plans.incremental import cart_lines, held_lines, prices
from tillworks.plans.incremental.product_totals import (
    TOTALS_TABLE,
    update_product_totals,
)
from tillworks.plans.incremental.updates import UPDATE_SPECS
from tillworks.sources.landing import read_entities, read_landed, read_updates
from tillworks.sources.warehouse import FolderWarehouse

JANUARY, FEBRUARY, MARCH = (f"2024-0{month}-10T00:00:00Z" for month in (1, 2, 3))


def merge(warehouse, *edits):
    return cart_lines.merge_cart_edits(
        records(warehouse.spark, "cart_updates", edits), warehouse
    )


def load(warehouse, *carts):
    cart_lines.load_cart_lines(records(warehouse.spark, "raw_carts", carts), warehouse)


@pytest.mark.parametrize("entity", ["products", "users"])
def test_upsert_is_idempotent_and_handles_out_of_order_updates(
    spark, shops, warehouse, entity
):
    _, load_table, updates_name, merge_updates = UPDATE_SPECS[entity]
    load_table(read_landed(spark, shops["awkward"], f"raw_{entity}"), warehouse)
    updates_df = read_landed(spark, shops["awkward"], updates_name)
    is_recent = F.col("fetched_at") > at(days=1)
    merge_updates(updates_df.filter(is_recent), warehouse)
    merge_updates(updates_df.filter(~is_recent), warehouse)

    merged_df = warehouse.read(entity)
    expected_table = expected(shops["awkward"], f"upsert_{entity}")
    result_df = (
        merged_df.fillna({"action": "kept"}) if entity == "products" else merged_df
    )
    assert_same_rows(result_df.select(expected_table.column_names), expected_table)
    merge_updates(updates_df, warehouse)
    assert_same_rows(warehouse.read(entity), merged_df)

    quarantined_df = warehouse.read(f"quarantined_{updates_name}")
    null_id_df = updates_df.filter("id IS NULL").select("seq").distinct()
    assert_same_rows(quarantined_df.select("seq"), null_id_df)
    assert "password" not in quarantined_df.columns + merged_df.columns


def test_user_merge_rejects_duplicate_ids_in_target(spark, warehouse):
    warehouse.load(
        "users", clean_users(records(spark, "raw_users", [user(1, 1), user(2, 1)]))
    )
    with pytest.raises(ValueError, match="repeated ids"):
        UPDATE_SPECS["users"].merge(
            records(spark, "user_updates", [user(3, 1)]), warehouse
        )


def test_merge_rewrites_only_affected_partitions_even_if_emptied(warehouse):
    load(
        warehouse,
        cart(1, 1, (5, 1.0), date=JANUARY),
        cart(2, 2, (6, 1.0), date=FEBRUARY),
    )
    lines_table = cart_lines.lines_table(warehouse)
    february_files = lines_table.read(["2024-02"]).inputFiles()
    moved_cart = cart(3, 1, (7, 3.0), version=1, date=MARCH)

    assert merge(warehouse, moved_cart) == ["2024-01", "2024-03"]
    assert sorted(lines_table.state().folders) == ["2024-02", "2024-03"]
    assert lines_table.read(["2024-02"]).inputFiles() == february_files
    state = lines_table.state()
    assert merge(warehouse, moved_cart) == []
    assert lines_table.state() == state


def test_stale_version_does_not_restore_emptied_cart(warehouse):
    load(warehouse, cart(1, 1, (5, 1.0), (6, 1.0)))
    merge(warehouse, cart(2, 1, version=2))
    merge(warehouse, cart(3, 1, (7, 1.0), version=1))
    assert cart_lines.read_current_lines(warehouse).isEmpty()
    merge(warehouse, cart(4, 1, (8, 1.0), version=3))
    assert collect_rows(
        cart_lines.lines_table(warehouse).read().select("product_id")
    ) == [(8,)]


def test_product_totals_apply_each_pending_merge_exactly_once(warehouse):
    def refresh_totals():
        update_product_totals(warehouse)
        return warehouse.read(TOTALS_TABLE)

    load(warehouse, cart(1, 1, (5, 2.0)), cart(2, 2, (5, 10.0)))
    assert_same_rows(refresh_totals(), [(5, 12, 0, 0, 12)])
    merge(warehouse, cart(3, 1, (5, 3.0), version=1))
    merge(warehouse, cart(4, 1, (6, 1.0), version=2))
    assert_same_rows(refresh_totals(), [(5, 12, 5, 3, 10), (6, 0, 0, 1, 1)])
    assert_same_rows(refresh_totals(), [(5, 12, 5, 3, 10), (6, 0, 0, 1, 1)])
    load(warehouse, cart(1, 1, (9, 4.0)))
    assert_same_rows(refresh_totals(), [(9, 4, 0, 0, 4)])


def test_price_is_effective_from_fetch_timestamp(spark):
    products_df = clean_products(
        records(spark, "raw_products", [product(1, 1, price=1.0)])
    )
    price_changes = [(2.0, 10), (3.0, 12), (None, 20)]
    updates = [
        product(h, 1, price=price, fetched_at=at(hours=h)) for price, h in price_changes
    ]
    order_times = [
        at(hours=10, microseconds=-1),
        at(hours=10),
        at(hours=12),
        at(days=9),
    ]
    lines = [(1, ordered_at, 10**i) for i, ordered_at in enumerate(order_times)]
    result_df = prices.revenue_at_order_price(
        products_df,
        records(spark, "product_updates", updates),
        table(spark, "product_id long, date timestamp, quantity long", lines),
    )
    assert collect_rows(result_df) == [(1, 4, 0, 332_100, 111_100)]


def test_price_timeline_spreads_single_day_hot_key_across_partitions(many_tasks):
    product_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    lines_df = many_tasks.range(30_000).select(
        product_id, F.timestamp_seconds("id"), F.lit(1)
    )
    lines_df = lines_df.toDF("product_id", "date", "quantity")
    catalog_df = many_tasks.range(1).withColumn("price", F.lit(1.0))
    price_update = product(
        1, 0, price=2.0, fetched_at=datetime.fromtimestamp(3_000, UTC)
    )
    updates_df = records(many_tasks, "product_updates", [price_update])

    partition_sizes_df = (
        prices.price_timeline(catalog_df, updates_df, lines_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 6_000
    hot_key_df = prices.revenue_at_order_price(catalog_df, updates_df, lines_df).filter(
        "product_id = 0"
    )
    assert collect_rows(hot_key_df) == [
        (0, 10_000, 0, 1_000 * 100 + 9_000 * 200, 1_000_000)
    ]


def test_held_line_release_is_incremental_and_idempotent(spark, shops, warehouse):
    updates = read_updates(spark, shops["awkward"])
    held_lines.load_or_hold_lines(
        read_entities(spark, shops["awkward"], "raw"), warehouse
    )
    held_lines.release({**updates, "users": updates["users"].limit(0)}, warehouse)
    held_lines.release(updates, warehouse)
    assert held_lines.release(updates, warehouse)[held_lines.RESOLVED] == 0
    expected_table = expected(shops["awkward"], "release_held_lines")
    assert_same_rows(held_lines.read_line_statuses(warehouse), expected_table)


def test_lines_with_all_foreign_keys_known_skip_lookup_join(
    spark_at_scale, tmp_path, monkeypatch
):
    join_input_counts = []
    original_lookup = held_lines.lookup

    def spy_on_lookup(lines_df, *args):
        if current_thread() is main_thread():
            join_input_counts.append(lines_df.count())
        return original_lookup(lines_df, *args)

    monkeypatch.setattr(held_lines, "lookup", spy_on_lookup)
    carts = [
        cart(1, 1, (9, 1), (1, 1), userId=9),
        cart(2, 2, (9, 1), None, userId=None),
    ]
    carts += [cart(seq, seq, (1, 1)) for seq in range(3, 100)]
    rows = {
        "products": [product(1, 1), product(2, 1)],
        "users": [user(1, 1)],
        "carts": carts,
    }
    feeds = {name: records(spark_at_scale, f"raw_{name}", rows[name]) for name in rows}
    warehouse = FolderWarehouse(spark_at_scale, str(tmp_path))
    held_lines.load_or_hold_lines(feeds, warehouse)
    expected_rows = [(1, 1, "both"), (1, 2, "user"), (2, 1, "product"), (2, 2, None)]
    expected_rows += [(seq, 1, None) for seq in range(3, 100)]
    statuses_df = held_lines.read_line_statuses(warehouse)
    assert_same_rows(statuses_df.select("seq", "line_no", "waiting_for"), expected_rows)
    assert join_input_counts == [3, 3]
