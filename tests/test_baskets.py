"""Test that pair and frequent itemset counts are exact for all basket sizes."""

import random

from pyspark.sql import functions as F

from tests import brute_force
from tests.cases import on
from tests.compare import assert_same_rows
from tests.landing import table
from tillworks.operators.pairs import find_frequent_itemsets, count_pairs
from tillworks.plans.baskets.affinity import frequent_bundles


def generate_baskets():
    rng = random.Random(3)
    sizes = [1, 2, 3] * 15 + [5, 6, 7, 7, 9, 12, 16, 16]
    return [set(rng.sample(range(-3, 13), size)) for size in sizes]


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return table(spark, "basket long, item long", rows)


def test_pair_counts_are_exact_when_baskets_exceed_tile_size(either_spark):
    baskets = generate_baskets()
    actual_df = count_pairs(
        make_basket_items(either_spark, baskets), min_baskets=3, tile_size=3
    )
    assert_same_rows(
        actual_df,
        [
            (*pair, n)
            for pair, n in brute_force.count_frequent_pairs(baskets, 3).items()
        ],
    )


def test_itemset_counts_are_exact_when_baskets_exceed_tile_size(spark):
    baskets = generate_baskets()
    actual_df = find_frequent_itemsets(
        make_basket_items(spark, baskets), min_baskets=4, max_size=4, tile_size=3
    )
    expected = brute_force.count_frequent_itemsets(baskets, 4)
    assert any(len(itemset) == 4 for itemset in expected)
    assert_same_rows(actual_df, [(list(itemset), n) for itemset, n in expected.items()])


def test_counts_basket_with_five_billion_pairs_without_enumerating_them(spark):
    large_basket_df = spark.range(100_000).select(
        F.lit(-1).cast("long").alias("basket"), "id"
    )
    items_df = make_basket_items(spark, [{1, 2}, {1, 2, 3}, {5, 200_000}]).union(
        large_basket_df
    )
    assert_same_rows(
        count_pairs(items_df, min_baskets=2), [(1, 2, 3), (1, 3, 2), (2, 3, 2)]
    )


def test_bundles_require_minimum_relative_support(spark):
    baskets = [{2, 10}] * 3 + [{3, 4}] * 2 + [{9}] * 4
    cart_lines_df = make_basket_items(spark, baskets).toDF("cart_id", "product_id")
    actual_df = frequent_bundles(cart_lines_df, max_size=2, min_baskets=1, one_in=4)
    assert_same_rows(actual_df, [("2,10", 2, 3, 3 / 9)])


@on("frequent_bundles", "small", "awkward", "empty")
def test_bundles_match_brute_force(result, data_dir):
    baskets = brute_force.read_baskets(data_dir)
    expected = [
        (",".join(map(str, itemset)), len(itemset), n, n / len(baskets))
        for itemset, n in brute_force.count_frequent_itemsets(baskets, 5).items()
    ]
    assert_same_rows(result, expected)
