"""Aggregation by a possibly skewed key whose cardinality grows with the table.

A task holds all its groups in memory, at many times their shuffle size. Spark sizes tasks by
compressed shuffle bytes and never exceeds the session's shuffle partition count, so large tables
are partitioned by row count instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.joins import (
    SALT,
    find_hot_keys,
    salt_hot_keys,
    estimate_task_count,
)

# An aggregate function that can merge its own partial results (e.g. sum or min), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def aggregate_by_key(
    df: DataFrame,
    key: str,
    distinct: str,
    *,
    keyed_like: DataFrame,
    **aggregates: AggregateSpec
) -> DataFrame:
    """Compute ``aggregates`` and ``n_distinct`` (non-null values of ``distinct``) for each key.

    The task count scales with the row count to keep task size bounded. The row count and hot keys
    come from ``keyed_like``, a cheaper table with the same key distribution. Hot keys are salted by
    ``distinct``, so the per-bucket distinct counts can be summed; duplicates of a value go to the
    same task, which holds them as one row.
    """
    distinct_count = F.count_distinct(distinct).alias("n_distinct")
    agg_exprs = [
        agg_func(column).alias(name) for name, (agg_func, column) in aggregates.items()
    ]
    n_tasks = estimate_task_count(df.sparkSession, keyed_like.count())
    if not n_tasks:
        return df.groupBy(key).agg(distinct_count, *agg_exprs)
    hot_keys, _ = find_hot_keys(keyed_like, key, n_tasks)
    if not hot_keys.isEmpty():
        salted = salt_hot_keys(df, key, hot_keys, by=distinct).repartition(
            n_tasks, key, SALT
        )
        df = salted.groupBy(key, SALT).agg(distinct_count, *agg_exprs)
        distinct_count = total("n_distinct").alias("n_distinct")
        agg_exprs = [
            agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
        ]
    return df.repartition(n_tasks, key).groupBy(key).agg(distinct_count, *agg_exprs)
