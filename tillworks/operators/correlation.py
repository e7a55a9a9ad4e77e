"""Spearman's rank correlation within groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.ranking import value_ranks
from tillworks.session import run_concurrently

ROUNDING_TOLERANCE = 1e-9


def rank_correlation(df: DataFrame, group_col: str, x: str, y: str) -> DataFrame:
    """Compute ``rank_correlation`` of two non-null columns per group; null if either is constant.

    Tied values get their average rank. Ranks are computed per distinct value and joined to the
    counts of distinct value pairs, so no task sorts a whole group.
    """

    def compute_centred_ranks(column: str) -> DataFrame:
        centred_rank = F.col("below") + (F.col("ties") - F.col("size")) / 2
        return value_ranks(df, [group_col], column).select(
            F.struct(group_col, column).alias("_value"),
            centred_rank.alias(f"_rank_{column}"),
        )

    pairs = df.groupBy(group_col, x, y).count()
    for column, ranks in run_concurrently(
        df.sparkSession, compute_centred_ranks, (x, y)
    ).items():
        pairs = lookup(
            pairs.withColumn("_value", F.struct(group_col, column)), ranks, "_value"
        )

    count = F.col("count")
    x_rank = F.col(f"_rank_{x}")
    y_rank = F.col(f"_rank_{y}")
    denominator = F.sqrt(
        F.sum(count * x_rank * x_rank) * F.sum(count * y_rank * y_rank)
    )
    correlation = F.try_divide(F.sum(count * x_rank * y_rank), denominator)
    thresholded = F.when(F.abs(correlation) <= ROUNDING_TOLERANCE, 0.0).otherwise(
        correlation
    )
    return pairs.groupBy(group_col).agg(thresholded.alias("rank_correlation"))
