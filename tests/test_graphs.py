"""Test connected components, PageRank and community detection against brute-force results."""

import random
import re
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.cases import on
from tests.compare import assert_same_rows, collect_rows
from tests.landing import read_landing_rows, table
from tillworks.operators.graph.communities import detect_communities
from tillworks.operators.graph.components import connected_components


def build_product_edges(data_dir):
    return brute_force.count_frequent_pairs(brute_force.read_baskets(data_dir), 2)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(-(2**62), 2**62, 2**40), 1_500)
    edges = [
        *pairwise(chain),
        *((7, leaf) for leaf in range(8, 900)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    components = brute_force.find_connected_components(
        edge for edge in edges if edge != (5, 5)
    )
    expected_rows = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected_rows
    )


@on("linked_accounts", "medium", "awkward", "empty")
def test_linked_accounts_match_brute_force(result, data_dir):
    edges = []
    for user in read_landing_rows(data_dir, "raw_users"):
        if user["id"] is not None:
            email = (user["email"] or "").strip().lower()
            digits = re.sub("[^0-9]", "", user["phone"] or "")
            edges.append((user["id"], ("email", email) if email else user["id"]))
            edges.append(
                (user["id"], ("phone", digits) if digits.strip("0") else user["id"])
            )
    expected_rows = []
    for node, component in brute_force.find_connected_components(edges).items():
        if isinstance(node, int):
            user_ids = [member for member in component if isinstance(member, int)]
            expected_rows.append((node, min(user_ids), len(user_ids)))
    assert_same_rows(result, expected_rows)


@on("product_pagerank", "small", "awkward", "empty")
def test_pagerank_is_within_one_percent_of_exact_solution(result, data_dir):
    exact = brute_force.pagerank(build_product_edges(data_dir))
    assert sorted(result["product_id"].to_pylist()) == list(exact)
    for product_id, degree, weighted_degree, score in collect_rows(result):
        assert (degree, weighted_degree) == exact[product_id][:2]
        assert score == pytest.approx(exact[product_id][2], rel=0.01)
    assert sum(result["score"].to_pylist()) == pytest.approx(
        1 if exact else 0, abs=1e-9
    )


@on("product_communities", "medium", "awkward", "empty")
def test_communities_are_connected_and_meet_modularity_threshold(result, data_dir):
    edges = build_product_edges(data_dir)
    labels = {
        product_id: community_id for product_id, community_id, _ in collect_rows(result)
    }
    assert set(labels) == {node for pair in edges for node in pair}
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    components = brute_force.find_connected_components(
        [*internal_edges, *zip(labels, labels, strict=True)]
    )
    assert_same_rows(
        result,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )
    if len(labels) >= 500:
        assert brute_force.modularity(edges, labels) >= 0.45


def test_chain_with_increasing_weights_splits_into_communities(spark):
    chain = {(i, i + 1): i + 2 for i in range(200)}
    edges_df = table(
        spark, "a long, b long, weight long", [(*pair, w) for pair, w in chain.items()]
    )
    labels = {
        node: community_id
        for node, community_id, _ in collect_rows(
            detect_communities(edges_df, min_gain=0.1)
        )
    }
    assert brute_force.modularity(chain, labels) >= 0.5


def test_cliques_joined_by_weak_edge_are_separate_communities(spark):
    cliques = [
        (a, b, 5)
        for start in (0, 10)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    edges_df = table(spark, "a long, b long, weight long", [*cliques, (4, 10, 1)])
    expected_rows = [(start + i, start, 5) for start in (0, 10) for i in range(5)]
    assert_same_rows(detect_communities(edges_df), expected_rows)
