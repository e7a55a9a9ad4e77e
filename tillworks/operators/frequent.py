"""Approximate frequent items (heavy hitters), found in one pass without shuffling input rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch tracking k values has a count error of at most this factor * n_rows / k.
SKETCH_ERROR_FACTOR = 3.5

# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, value: Column, min_support: float, error: float
) -> DataFrame:
    """Return each non-null ``value`` with an estimated ``count`` of at least ``min_support * total``.

    ``total`` is exact. Each count is accurate to within ``error * total``, and the number of rows
    returned is bounded by ``SKETCH_ERROR_FACTOR / error``.
    """
    return estimate_counts(df, value, error).filter(
        F.col("count") >= F.col("total") * min_support
    )


def estimate_counts(df: DataFrame, value: Column, error: float) -> DataFrame:
    """Estimate counts like ``find_frequent_values``, but without a minimum support.

    If the sketch reports no frequent values, return one row with only ``total`` populated.
    """
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / error)
    partial_sketches = (
        df.select(
            value.alias("value"), (F.spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .dropna()
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    # Group by a constant so empty partitions don't emit an empty sketch, which Spark cannot encode.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_rows").alias("total"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
    return merged_sketch.select(F.inline_outer(estimates), "total").toDF(
        "value", "count", "total"
    )
