"""Distributed row numbers, running totals and exact quantiles that avoid single-task sorts.

A window over a whole table, or over a skewed group holding a third of it, runs in a single task.
Instead, rows are sorted across partitions, each partition is numbered independently, and only one
subtotal per partition is collected to compute the partition offsets.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin_with_metrics

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
ROW_IDS_PER_PARTITION = 1 << 33


def with_position(
    df: DataFrame, order_by: SortOrder, drop: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``order_by`` and prepend a 1-based ``position`` column.

    List columns needed only for sorting in ``drop`` to avoid materializing them.
    """
    sorted_df = df.orderBy(*order_by).drop(*drop)
    partitioned, (offset,) = _compute_partition_offsets(sorted_df, [F.lit(1)])
    position = offset + F.col("_row") % ROW_IDS_PER_PARTITION + 1
    return partitioned.select(position.alias("position"), *sorted_df.columns)


def with_running_totals(
    df: DataFrame, order_by: SortOrder, **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each integer expression, named after its keyword."""
    partitioned, offsets = _compute_partition_offsets(
        df.orderBy(*order_by), list(amounts.values())
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (offset + F.sum(amount).over(window)).alias(name)
        for (name, amount), offset in zip(amounts.items(), offsets, strict=True)
    )
    return partitioned.select(*df.columns, *totals)


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``position`` prepended. Each task emits at most ``k`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return (
        df.orderBy(*order_by).limit(k).select(position.alias("position"), *df.columns)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position`` in the group.

    Spark plans this filter as a group limit that also runs before the shuffle, so each task emits
    at most ``k`` rows per group, even for hot keys.
    """
    ranked = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("long")
    )


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rank the distinct non-null values within each group in ascending order.

    Returns the group and value columns, ``below`` (rows with a smaller value), ``ties`` (rows with
    this value) and ``size`` (rows in the group). Null group keys are treated like any other key.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("ties"))
    )
    cumulative = with_running_totals(
        counts, [*group_cols, value_col], _through=F.col("ties")
    ).withColumns(
        {"_group": F.struct(*group_cols), "_before": F.col("_through") - F.col("ties")}
    )
    group_stats = cumulative.groupBy("_group").agg(
        F.min("_before").alias("_start"), F.sum("ties").alias("size")
    )
    n_below = F.col("_before") - F.col("_start")
    return lookup(cumulative, group_stats, "_group").select(
        *group_cols, value_col, n_below.alias("below"), "ties", "size"
    )


def value_at(value_col: str, index: Column) -> Column:
    """Aggregate ``value_ranks`` output to the group's value at a zero-based ``index``."""
    contains_index = (F.col("below") <= index) & (
        index < F.col("below") + F.col("ties")
    )
    return F.max(F.when(contains_index, F.col(value_col)))


def lower_median(value_col: str) -> Column:
    """Aggregate ``value_ranks`` output to the median, taking the lower of two middle values."""
    return value_at(value_col, F.floor((F.col("size") - 1) / 2))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate ``value_ranks`` output to an exact quantile, using linear interpolation."""
    index = (F.col("size") - 1) * probability
    low = value_at(value_col, F.floor(index))
    high = value_at(value_col, F.ceil(index))
    return low + (high - low) * F.max(index - F.floor(index))


def _compute_partition_offsets(
    df: DataFrame, amounts: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Add ``_slice`` and ``_row`` to sorted rows, and sum each amount over preceding partitions.

    The sort is materialized because its range boundaries could change on recomputation.
    """
    numbered = df.withColumns(
        {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    partitioned, metrics = pin_with_metrics(numbered, last_slice=F.max("_slice"))
    if not metrics["last_slice"]:
        return partitioned, [F.lit(0)] * len(amounts)
    sums = F.array(*(total(amount) for amount in amounts))
    subtotals = dict(partitioned.groupBy("_slice").agg(sums).collect())
    ordered_subtotals = [
        subtotals.get(i, [0] * len(amounts)) for i in range(metrics["last_slice"])
    ]
    prefix_sums = (
        accumulate(column, initial=0) for column in zip(*ordered_subtotals, strict=True)
    )
    offset_array = F.from_json(
        F.lit(json.dumps(list(zip(*prefix_sums, strict=True)))), "array<array<long>>"
    )
    offsets = df.sparkSession.range(1).select(
        F.posexplode(offset_array).alias("_slice", "_starts")
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_slice")
    return with_offsets, [F.col("_starts")[i] for i in range(len(amounts))]
