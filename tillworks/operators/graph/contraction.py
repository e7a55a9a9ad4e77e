"""Graph contraction helpers: merge nodes and map the original nodes to their final groups."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store_measured


class Labels(NamedTuple):
    """A materialized mapping from ``node`` to the ``label`` it merges into, with its row count."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def store(cls, df: DataFrame) -> "Labels":
        """Materialize the mapping and count its rows."""
        df, metrics = store_measured(df.select("node", "label"), n_rows=F.count("*"))
        return cls(df, metrics["n_rows"])

    def apply(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace node IDs in ``columns`` with their labels. Unlabelled nodes are unchanged."""
        relabelled = df
        for column in columns:
            labels = self.rows.select("node", "label").toDF(column, "_label")
            relabelled = (
                lookup(relabelled, labels, column, max_rows=self.n_rows, keyed_like=df)
                .withColumn(column, F.coalesce("_label", column))
                .select(*df.columns)
            )
        return relabelled


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.union(edges.withColumns({"a": F.col("b"), "b": F.col("a")}))


def resolve_final_groups(merges: Sequence[Labels]) -> DataFrame:
    """Map each ``node`` of the first merge to its final group's ``first_node`` and ``n_nodes``.

    Each merge must label every node that carries over to the next. Merges are composed in reverse,
    starting with the last and smallest, so the first is joined only once.
    """
    labels = merges[-1]
    for prev_labels in reversed(merges[:-1]):
        labels = Labels(labels.apply(prev_labels.rows, "label"), prev_labels.n_rows)
    members = Labels.store(labels.rows).rows
    groups = members.groupBy("label").agg(
        F.min("node").alias("first_node"), F.count("*").alias("n_nodes")
    )
    return lookup(members, groups, "label", max_rows=labels.n_rows).drop("label")
