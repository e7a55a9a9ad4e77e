"""Brute-force reference implementations of the graph and market basket algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import numpy as np

from tests.compare import expected, collect_rows

Edges = dict[tuple[int, int], int]


def read_baskets(data_dir: str) -> list[set[int]]:
    """Read the set of product ids for each cart id in a landing directory."""
    baskets = defaultdict(set)
    for cart_id, product_id in collect_rows(expected(data_dir, "basket_items")):
        baskets[cart_id].add(product_id)
    return list(baskets.values())


def count_frequent_pairs(baskets: Iterable[set[int]], min_baskets: int) -> Edges:
    """Return support counts for item pairs that occur in at least ``min_baskets`` baskets."""
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_baskets}


def count_frequent_itemsets(
    baskets: list[set[int]], min_baskets: int
) -> dict[tuple, int]:
    """Return support counts for itemsets of size 2 to 4 in at least ``min_baskets`` baskets."""
    frequent_itemsets = current_level = count_frequent_pairs(baskets, min_baskets)
    for _ in range(2):
        counts = Counter(
            (*itemset, item)
            for itemset in current_level
            for basket in baskets
            if basket.issuperset(itemset)
            for item in basket
            if item > itemset[-1]
        )
        current_level = {
            itemset: count for itemset, count in counts.items() if count >= min_baskets
        }
        frequent_itemsets = frequent_itemsets | current_level
    return frequent_itemsets


def find_connected_components(edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to its connected component, including the node itself."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def pagerank(edges: Edges) -> dict[int, tuple[int, int, float]]:
    """Compute each node's degree, strength (weighted degree) and exact PageRank score."""
    nodes = sorted({node for pair in edges for node in pair})
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edges.items():
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    strength = weights.sum(axis=0)
    identity = np.eye(len(nodes))
    scores = np.linalg.solve(
        identity - 0.85 * weights / strength, np.full(len(nodes), 0.15)
    )
    return {
        node: (np.count_nonzero(weights[i]), strength[i], scores[i] / len(nodes))
        for i, node in enumerate(nodes)
    }


def modularity(edges: Edges, community: dict[int, int]) -> float:
    """Compute the fraction of edge weight within communities minus that expected at random."""
    total_weight = sum(edges.values())
    strength = Counter()
    for pair, weight in edges.items():
        for node in pair:
            strength[community[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (s / (2 * total_weight)) ** 2 for s in strength.values()
    )
