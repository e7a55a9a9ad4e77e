"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node merges into the neighbour that comes first in a new pseudo-random order. The
graph never grows, and its node count shrinks by a constant factor regardless of topology, so a path
of n nodes takes about log(n) iterations where label propagation would take n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.graph.contraction import (
    Labels,
    symmetrize_edges,
    resolve_final_groups,
)
from tillworks.operators.lineage import store_measured

# Number of additional hops along the chain of representatives in each iteration.
HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's ``first_node`` and ``n_nodes``."""
    merges = []
    edges, n_edges = _simplify_edges(edges)
    while n_edges or not merges:
        merges.append(_merge_neighbours(edges, seed=len(merges)))
        edges, n_edges = _simplify_edges(merges[-1].apply(edges, "a", "b"))
    return resolve_final_groups(merges)


def _merge_neighbours(edges: DataFrame, seed: int) -> Labels:
    candidates = symmetrize_edges(edges).select(
        F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("option")
    )
    min_candidate = F.min_by("option", F.xxhash64(F.lit(seed), "option"))
    representatives = Labels.store(
        candidates.groupBy("node").agg(min_candidate.alias("label"))
    )
    labels = representatives.rows
    for _ in range(HOPS):
        labels = representatives.apply(labels, "label")
    return Labels.store(labels)


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges, metrics = store_measured(
        canonical.filter("a <> b").distinct(), n_edges=F.count("*")
    )
    return edges, metrics["n_edges"]
