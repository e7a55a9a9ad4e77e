"""Exact co-occurrence counts for items in baskets of any size.

Items are collected one tile at a time, and a small basket fits in a single tile. Among the large
baskets, each item's largest are deferred rather than expanded into pairs: a pair that occurs in
``min_baskets`` baskets must also occur in one outside the ``min_baskets - 1`` largest of either
item, so it is generated there and only looked up in the deferred baskets. The rest of the large
baskets is split into tiles, and the tile pairs are distributed across the cluster. Nothing is
capped or sampled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin, pin_with_metrics
from tillworks.operators.ranking import top_k_per_group
from tillworks.operators.tables import union_all
from tillworks.session import shuffle_partitions

TILE_SIZE = 512

# Each deferred basket costs one lookup per candidate pair, so keep this limit small.
MAX_DEFERRED_BASKETS = 4


def find_frequent_items(
    items: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of items in at least ``min_baskets`` baskets, and each item's ``count``.

    Less frequent items cannot belong to a pair or itemset that meets this threshold.
    """
    counts, metrics = pin_with_metrics(
        items.groupBy("item").count().filter(F.col("count") >= min_baskets),
        n_items=F.count("*"),
    )
    frequent = lookup(
        items, counts.select("item"), "item", "left_semi", max_rows=metrics["n_items"]
    )
    return frequent, counts


def count_pairs(
    items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``a`` < ``b`` in at least ``min_baskets`` baskets, with the count as ``weight``.

    ``items`` must contain distinct, non-null rows of ``basket`` and ``item``.
    """
    candidates, look_up_deferred = _find_candidate_pairs(items, min_baskets, tile_size)
    counts = candidates.groupBy("a", "b").agg(F.count("*").alias("weight"))
    if look_up_deferred:
        counts = pin(counts)
        deferred = look_up_deferred(counts.select("a", "b")).select("a", "b", F.lit(1))
        counts = (
            counts.union(deferred)
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("weight"))
        )
    return counts.filter(F.col("weight") >= min_baskets)


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, max_size: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find sorted itemsets of two to ``max_size`` ``members`` in at least ``min_baskets`` baskets.

    As in Zaki's Eclat (2000), every frequent k-itemset is the union of two frequent (k-1)-itemsets
    with the same parent. Each level is therefore another pair search: its items are the ids of
    those itemsets, and its baskets group them by original basket and parent.
    """
    items, item_counts = find_frequent_items(items, min_baskets)
    itemsets = item_counts.select("item", F.array("item").alias("members"))
    levels, all_small = [], False
    for _ in range(1, max_size):
        if all_small:
            pairs = _generate_basket_pairs(pin(_collect_basket_items(items)))
        else:
            pairs, look_up_deferred = _find_candidate_pairs(
                pin(items), min_baskets, tile_size
            )
            # Baskets never grow between levels, so skip the size check once they are all small.
            all_small = look_up_deferred is None
            if look_up_deferred:
                pairs = pairs.union(
                    pin(look_up_deferred(pairs.select("a", "b").distinct()))
                )
        itemsets = pin(_frequent_unions(pairs, itemsets, min_baskets))
        levels.append(itemsets.select("members", "n_baskets"))
        by_parent = pairs.select(F.struct("basket", "a"), F.struct("a", "b")).toDF(
            "basket", "pair"
        )
        items = lookup(
            by_parent, itemsets.select("pair", "item"), "pair", "inner"
        ).drop("pair")
    return union_all(levels)


def _frequent_unions(
    pairs: DataFrame, itemsets: DataFrame, min_baskets: int
) -> DataFrame:
    """Merge the members of each frequent pair of ``itemsets`` and assign the result a new id."""
    unions = pairs.groupBy("a", "b").count().filter(F.col("count") >= min_baskets)
    for side in ("a", "b"):
        unions = unions.join(
            itemsets.select("item", "members").toDF(side, f"{side}_members"), side
        )
    return unions.select(
        F.struct("a", "b").alias("pair"),
        F.monotonically_increasing_id().alias("item"),
        F.sort_array(F.array_union("a_members", "b_members")).alias("members"),
        F.col("count").alias("n_baskets"),
    )


def _find_candidate_pairs(
    items: DataFrame, min_baskets: int, tile_size: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame] | None]:
    """Return (``basket``, ``a``, ``b``) rows covering every pair that meets ``min_baskets``.

    Also return a function that looks up the remaining occurrences of given pairs in deferred
    baskets, or None if there are no large baskets.
    """
    sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large, metrics = pin_with_metrics(
        sizes.filter(F.col("size") > tile_size), n_large=F.count("*")
    )
    if not metrics["n_large"]:
        return _generate_basket_pairs(_collect_basket_items(items)), None

    with_size = lookup(items, large, "basket")
    in_large = pin(with_size.filter(F.col("size").isNotNull()))
    n_deferred = min(min_baskets - 1, MAX_DEFERRED_BASKETS)
    deferred = pin(
        top_k_per_group(in_large, ["item"], [F.desc("size"), "basket"], n_deferred)
    )
    remaining = in_large.join(deferred, ["basket", "item"], "left_anti")
    in_small = with_size.filter(F.col("size").isNull())
    candidates = _generate_basket_pairs(_collect_basket_items(in_small)).union(
        _generate_tiled_pairs(remaining, tile_size)
    )
    return candidates, partial(_look_up_pairs, set_aside=deferred, in_large=in_large)


def _collect_basket_items(items: DataFrame) -> DataFrame:
    """Collect each basket's items into a sorted array. Every basket must fit in one tile."""
    return items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("index") + 2, F.array_size("items"))
    return baskets.select("*", F.posexplode("items").alias("index", "a")).select(
        "basket", "a", F.explode(later_items).alias("b")
    )


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    n_tiles = F.ceil(F.col("size") / tile_size)
    tiles = items.groupBy(
        "basket",
        n_tiles.alias("n_tiles"),
        F.pmod(F.xxhash64("item"), n_tiles).alias("tile"),
    ).agg(F.collect_list("item").alias("items"))
    n_partitions = shuffle_partitions(items.sparkSession)

    def replicate_tiles(axis: str, other_axis: str, items_col: str) -> DataFrame:
        tile_ids = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
        return tiles.select(
            "basket",
            F.col("tile").alias(axis),
            tile_ids.alias(other_axis),
            F.col("items").alias(items_col),
        ).repartition(n_partitions, "basket", "row", "column")

    return (
        replicate_tiles("row", "column", "firsts")
        .join(
            replicate_tiles("column", "row", "seconds").hint("merge"),
            ["basket", "row", "column"],
        )
        .select("basket", F.explode("firsts").alias("a"), "seconds")
        .select("basket", "a", F.explode("seconds").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )


def _look_up_pairs(
    pairs: DataFrame, set_aside: DataFrame, in_large: DataFrame
) -> DataFrame:
    """Find occurrences of ``pairs`` in the baskets deferred (``set_aside``) for either item."""

    def directed_pair(item_col: str, partner_col: str) -> Column:
        return F.struct(
            F.col(item_col).alias("item"), F.col(partner_col).alias("partner")
        )

    baskets_by_item = set_aside.groupBy("item").agg(
        F.collect_list("basket").alias("baskets")
    )
    bidirectional = pairs.select(
        "*", F.inline(F.array(directed_pair("a", "b"), directed_pair("b", "a")))
    )
    probes = (
        lookup(bidirectional, baskets_by_item, "item", "inner")
        .select(
            "a",
            "b",
            F.explode("baskets").alias("basket"),
            F.col("partner").alias("item"),
        )
        .withColumn("entry", F.struct("basket", "item"))
    )
    entries = in_large.select(F.struct("basket", "item").alias("entry"))
    return (
        lookup(probes, entries, "entry", "left_semi")
        .select("basket", "a", "b")
        .distinct()
    )
