"""Market basket reports. A basket is the set of product ids across all lines of one cart id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.graph.communities import detect_communities
from tillworks.operators.graph.contraction import symmetrize_edges
from tillworks.operators.graph.pagerank import pagerank
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin
from tillworks.operators.pairs import (
    find_frequent_items,
    find_frequent_itemsets,
    count_pairs,
)
from tillworks.operators.ranking import top_k_per_group


def basket_items(lines: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and ``item``, deduplicating repeated and resent lines."""
    return pin(
        lines.select("cart_id", "product_id").dropna().distinct().toDF("basket", "item")
    )


def build_product_graph(lines: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Build edges between products sharing at least ``min_baskets`` baskets, weighted by count."""
    items, _ = find_frequent_items(basket_items(lines), min_baskets)
    return count_pairs(items, min_baskets)


def products_bought_together(
    lines: DataFrame, k: int = 5, min_baskets: int = 3
) -> DataFrame:
    """Return each product's top ``k`` co-purchased products (partners) by shared basket count.

    ``confidence`` is the fraction of the product's baskets that contain the partner, and ``lift``
    is the confidence divided by the partner's support across all baskets.
    """
    items = basket_items(lines)
    n_baskets = items.agg(F.count_distinct("basket")).scalar()
    frequent, item_counts = find_frequent_items(items, min_baskets)
    pairs = symmetrize_edges(count_pairs(frequent, min_baskets))
    top_pairs = pin(top_k_per_group(pairs, ["a"], [F.desc("weight"), "b"], k))
    with_counts = lookup(top_pairs, item_counts.toDF("b", "n_b"), "b").join(
        item_counts.toDF("a", "n_a"), "a"
    )
    confidence = F.col("weight") / F.col("n_a")
    return with_counts.select(
        F.col("a").alias("product_id"),
        "position",
        F.col("b").alias("partner_id"),
        F.col("weight").alias("n_both"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / n_baskets)).alias("lift"),
    )


def frequent_bundles(
    lines: DataFrame, max_size: int = 4, min_baskets: int = 5, one_in: int = 50_000
) -> DataFrame:
    """Find all frequent itemsets of two to ``max_size`` products.

    An itemset must occur in at least ``min_baskets`` baskets and have support >= ``1 / one_in``.
    """
    items = basket_items(lines)
    n_baskets = items.select("basket").distinct().count()
    threshold = max(min_baskets, -(-n_baskets // one_in))
    return find_frequent_itemsets(items, threshold, max_size).select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("bundle"),
        F.array_size("members").alias("n_products"),
        "n_baskets",
        (F.col("n_baskets") / n_baskets).alias("support"),
    )


def product_pagerank(lines: DataFrame) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph."""
    return pagerank(build_product_graph(lines)).toDF(
        "product_id", "n_partners", "strength", "score"
    )


def product_communities(lines: DataFrame) -> DataFrame:
    """Detect connected communities of products co-purchased more often than expected by chance."""
    return detect_communities(build_product_graph(lines)).toDF(
        "product_id", "community_id", "community_size"
    )
