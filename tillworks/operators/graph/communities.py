"""Community detection by parallel greedy modularity maximization.

The modularity gain follows Clauset, Newman and Moore, "Finding community structure in very large
networks" (2004). Communities merge only along edges, so each is internally connected. All
randomness comes from hashing node IDs, so the result is deterministic.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.graph.contraction import (
    Labels,
    symmetrize_edges,
    resolve_final_groups,
)
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store, store_measured

# Gains are divided by this power of the neighbour's strength, so nodes don't all join one hub.
HUB_PENALTY = 0.25

# In each iteration, one in this many nodes is held fixed to break up long chains of moves.
ANCHOR_SPACING = 8


class Graph(NamedTuple):
    """A graph with one node per community: symmetric edges, including self-loops, and strengths."""

    edges: DataFrame
    strengths: DataFrame
    n_nodes: int
    weight: int
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame) -> "Graph":
        """Build a graph from materialized edges. Sums are exact, so row order has no effect."""
        nodes = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("weight").alias("strength"),
            total(F.when(F.col("a") == F.col("b"), F.col("weight"))).alias("inner"),
        )
        strength = F.col("strength").cast("decimal(18)")
        nodes, metrics = store_measured(
            nodes,
            n_nodes=F.count("*"),
            weight=total("strength"),
            inner=total("inner"),
            squares=total(strength * strength),
        )
        total_weight = max(metrics["weight"], 1)
        modularity = (
            metrics["inner"] / total_weight - int(metrics["squares"]) / total_weight**2
        )
        return cls(
            edges, nodes.drop("inner"), metrics["n_nodes"], total_weight, modularity
        )

    def own_labels(self) -> DataFrame:
        """Label each node with its own ID."""
        return self.strengths.select("node", F.col("node").alias("label"))


def detect_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node`` of a weighted graph with its community's ``first_node`` and ``n_nodes``.

    Merging stops once an iteration improves modularity by less than ``min_gain``. An iteration
    that does not improve it is discarded.
    """
    graph = Graph.of(symmetrize_edges(store(edges.select("a", "b", "weight"))))
    merges = [Labels(graph.own_labels(), graph.n_nodes)]
    gain = min_gain
    while graph.n_nodes and gain >= min_gain:
        labels = _resolve_moves(graph, _find_best_moves(graph, seed=len(merges)))
        contracted = labels.apply(graph.edges, "a", "b").groupBy("a", "b")
        merged = Graph.of(store(contracted.agg(F.sum("weight").alias("weight"))))
        gain = merged.modularity - graph.modularity
        if gain <= 0:
            break
        merges.append(labels)
        graph = merged
    return resolve_final_groups(merges)


def _find_best_moves(graph: Graph, seed: int) -> Labels:
    """Find each node's highest-gain neighbour, keeping it only if stronger to prevent cycles."""
    edges = graph.edges.filter(F.col("a") != F.col("b"))
    for endpoint in ("a", "b"):
        strengths = graph.strengths.toDF(endpoint, f"{endpoint}_strength")
        edges = lookup(
            edges, strengths, endpoint, max_rows=graph.n_nodes, keyed_like=graph.edges
        )
        edges = edges.withColumn(f"{endpoint}_lot", F.xxhash64(F.lit(seed), endpoint))
    gain = F.col("weight") - F.col("a_strength") / graph.weight * F.col("b_strength")
    is_stronger = F.array("b_strength", "b_lot") > F.array("a_strength", "a_lot")
    candidate = F.struct(
        gain / F.col("b_strength") ** HUB_PENALTY,
        "b_lot",
        "b",
        is_stronger.alias("stronger"),
    )
    return Labels.store(
        edges.filter((gain > 0) & (F.col("a_lot") % ANCHOR_SPACING != 0))
        .groupBy("a")
        .agg(F.max(candidate).alias("best"))
        .filter("best.stronger")
        .select(F.col("a").alias("node"), F.col("best.b").alias("label"))
    )


def _resolve_moves(graph: Graph, moves: Labels) -> Labels:
    """Label each node with the root of its move chain, if that is at most two hops away.

    Other nodes are deferred to the next iteration, so long chains never merge distant nodes.
    """
    moved_nodes = moves.rows.select(F.col("node").alias("label"))
    two_hop_labels = moves.apply(moves.rows, "label")
    resolved = lookup(
        two_hop_labels, moved_nodes, "label", "left_anti", max_rows=moves.n_rows
    )
    return Labels.store(
        Labels(resolved, moves.n_rows).apply(graph.own_labels(), "label")
    )
