"""Distributed topological sort that preserves the log order of nodes as far as possible.

A node is deferred only if it depends on a later one, directly or transitively, so a long chain that
is already sorted adds no passes. Pointer jumping doubles the shortcut length on every pass, which
resolves a deferred chain of n nodes in about 2 log2(n) passes. A path takes a linear number of
passes only if it keeps diverging from its nodes' nearest dependencies, or shares its anchor with a
cycle.

All steps are node-level joins; no graph is ever collected into a single task.
"""

from collections.abc import Iterator
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup, salted_lookup
from tillworks.operators.lineage import store, store_measured

# Most logs converge within this many passes, avoiding the cost of pointer jumping.
LINEAR_PASSES = 2

# No chain has 2**48 nodes, and lags that grow around a cycle stay within 64 bits.
MAX_DOUBLING_PASSES = 48

CYCLIC_LAG = 2**63 - 1


def find_deferred_nodes(edges: DataFrame) -> DataFrame:
    """Compute sort keys for deferred nodes, given edges from ``node`` to its dependency ``needs``.

    Nodes compare in log order. The result has each deferred ``node``, its ``anchor`` (its latest
    transitive dependency) and its 1-based ``lag``. Sorting by anchor, lag and node, with every
    other node as its own anchor at lag 0, puts each node after all its dependencies. The
    exceptions are flagged ``cyclic``: they are on a cycle, or depend on one with the same anchor,
    and sort last within that anchor.
    """
    deferred = _propagate_anchors(edges)
    dependencies = deferred.withColumnRenamed("node", "needs")
    same_anchor_edges = edges.join(deferred, "node").join(
        dependencies, ["needs", "anchor"], "left_semi"
    )
    return _with_lags(deferred, store(same_anchor_edges.select("node", "needs")))


def _propagate_anchors(edges: DataFrame) -> DataFrame:
    """Propagate the latest anchor from each node to its dependents until convergence."""
    candidates = edges.select("node", F.col("needs").alias("anchor"))
    anchors = candidates.limit(0)
    paths = _paths(edges)
    while True:
        updates = candidates.filter("anchor >= node").withColumn("known", F.lit(False))
        latest = updates.unionByName(anchors.withColumn("known", F.lit(True))).groupBy(
            "node"
        )
        latest = latest.agg(F.max(F.struct("anchor", "known")).alias("best")).select(
            "node", "best.*"
        )
        latest, metrics = store_measured(latest, n_new=F.count_if(~F.col("known")))
        anchors = latest.drop("known")
        if not metrics["n_new"]:
            return anchors
        candidates = (
            next(paths)
            .join(anchors.toDF("needs", "anchor"), "needs")
            .select("node", "anchor")
        )


def _with_lags(deferred: DataFrame, same_anchor_edges: DataFrame) -> DataFrame:
    """Add ``lag`` and ``cyclic``, given the edges between deferred nodes with the same anchor.

    After k passes, ``waits`` is true if a path of k edges starts at the node. An anchor is resolved
    when no lag increased, which rules out a cycle, or when no node was unblocked, in which case all
    nodes still blocked are cyclic.
    """
    nodes = deferred.withColumns({"lag": F.lit(1).cast("long"), "waits": F.lit(True)})
    paths = _paths(same_anchor_edges)
    is_blocked = F.col("held").eqNullSafe(True)
    while True:
        updates = (
            next(paths)
            .join(nodes.withColumnRenamed("node", "needs"), "needs")
            .groupBy("node")
        )
        updates = updates.agg(
            F.expr("max(lag + span) offer"), F.expr("any(waits and span = 1) held")
        )
        nodes = store(
            nodes.join(updates, "node", "left").select(
                "node",
                "anchor",
                F.greatest("lag", "offer").alias("lag"),
                is_blocked.alias("waits"),
                (F.col("offer") > F.col("lag")).alias("grew"),
                (F.col("waits") & ~is_blocked).alias("freed"),
            )
        )
        anchors = nodes.groupBy("anchor").agg(
            F.bool_or("grew").alias("growing"), F.bool_or("freed").alias("open")
        )
        unconverged, metrics = store_measured(
            anchors.filter("growing"), n_open=F.count_if("open")
        )
        if not metrics["n_open"]:
            break
    is_cyclic = F.col("waits") & F.col("growing").isNotNull()
    lag = F.when(is_cyclic, CYCLIC_LAG).otherwise(F.col("lag")).alias("lag")
    return lookup(nodes, unconverged, "anchor").select(
        "node", "anchor", lag, is_cyclic.alias("cyclic")
    )


def _paths(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the direct edges and any shortcuts for each pass, with their hop count as ``span``.

    Shortcuts follow each node's nearest dependency: the first one logged after it, or the latest
    one if there is none.
    """
    direct_edges = edges.select("node", "needs", F.lit(1).alias("span"))
    yield from repeat(direct_edges, LINEAR_PASSES)
    later_dependency = F.when(F.col("needs") > F.col("node"), F.col("needs"))
    shortcuts = edges.groupBy("node").agg(
        F.coalesce(F.min(later_dependency), F.max("needs"))
    )
    for exponent in range(1, MAX_DOUBLING_PASSES + 1):
        doubled = salted_lookup(
            shortcuts.toDF("node", "via"),
            shortcuts.toDF("via", "needs"),
            "via",
            "inner",
        )
        shortcuts = store(doubled.select("node", "needs"))
        yield direct_edges.union(shortcuts.withColumn("span", F.lit(2**exponent)))
    yield from repeat(direct_edges)
