"""Deduplication by key using an explicit sort order.

``dropDuplicates`` keeps an arbitrary row. These functions aggregate instead, so each task reduces a
key to one row before the shuffle and hot keys cause no skew. Null keys form a single group, and
rows that tie in the sort order must be exact duplicates. A single sort column must be non-null;
with multiple sort columns, nulls sort first.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key in sort order."""
    return _select_per_key(df, keys, order_by, F.min_by, {})


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the last row per key in sort order; ``aggregates`` override individual columns."""
    return _select_per_key(df, keys, order_by, F.max_by, aggregates)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[str, Column | str], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate per column, rather than per row, so that Spark can prune unused columns."""
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = (
        aggregates.get(name, agg_func(name, sort_key)).alias(name)
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
