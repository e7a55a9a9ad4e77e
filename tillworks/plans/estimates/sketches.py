"""Approximate distinct buyer counts, quantiles and top products with documented accuracy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day, utc_month
from tillworks.operators.frequent import find_frequent_values
from tillworks.operators.joins import lookup

# A HyperLogLog (HLL) sketch with 2^14 registers takes 16 KB and has a standard error of 0.8%.
LOG2_REGISTERS = 14

# Quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def approx_distinct_buyers(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month. A null month marks the all-time rollup."""
    categories = products.select(F.col("id").alias("product_id"), "category").dropna()
    purchases = lines.select(
        "product_id", "user_id", utc_month("date").alias("month")
    ).dropna()
    monthly_sketches = (
        lookup(purchases, categories, "product_id", "inner")
        .groupBy("category", "month")
        .agg(_buyer_sketch())
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy("category", "month")
        .agg(_estimate_distinct_buyers(F.col("buyers")).alias("approx_buyers"))
    )


def daily_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Count lines that have a user and build a mergeable ``buyers`` sketch per UTC ``day``."""
    purchases = lines.select(utc_day("date").alias("day"), "user_id").dropna()
    return purchases.groupBy("day").agg(F.count("*").alias("n_lines"), _buyer_sketch())


def rolling_active_users(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing calendar-day windows using only daily sketches.

    A day may have multiple sketches, so sketches for late-arriving data can simply be appended.
    """
    age = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.sum(F.when(age == 0, F.col("n_lines"))).alias("n_lines"),
            *(
                _estimate_distinct_buyers(F.when(age < days, F.col("buyers"))).alias(
                    f"users_{days}d"
                )
                for days in window_sizes
            ),
        )
        .dropna(subset="n_lines")
    )


def approx_cart_value_quantiles(
    carts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count carts and estimate cart value percentiles per month, excluding null dates."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        carts.dropna(subset="date")
        .groupBy(utc_month("date").alias("month"))
        .agg(
            F.count("*").alias("n_carts"),
            F.percentile_approx("revenue_cents", probabilities, RANK_ACCURACY).alias(
                "values"
            ),
        )
        .withColumns(
            {f"p{p}_cents": F.col("values")[i] for i, p in enumerate(percentiles)}
        )
        .drop("values")
    )


def approx_top_products(
    lines: DataFrame, min_share: float = 0.0003, error: float = 0.0001
) -> DataFrame:
    """Return products estimated to appear in at least ``min_share`` of lines with a product id.

    ``total_lines`` counts those lines exactly. Estimates are within ``error * total_lines``.
    """
    frequent_products = find_frequent_values(
        lines, F.col("product_id"), min_share, error
    )
    return frequent_products.toDF("product_id", "approx_lines", "total_lines")


def _buyer_sketch() -> Column:
    return F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("buyers")


def _estimate_distinct_buyers(sketch: Column) -> Column:
    # Union the sketch with itself to force an estimate from its registers alone. Unlike the
    # running estimate, the registers do not depend on row order.
    merged = F.hll_union_agg(sketch)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
