"""Cohort retention and reorder intervals.

Lines are deduplicated by month or day before any window function, so window partitions are bounded
by the date range, even for a skewed account with a third of all orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day, utc_month
from tillworks.functions.numbers import total
from tillworks.operators.ranking import quantile


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention for cohorts defined by first-order month."""
    active_months = (
        lines.select("user_id", utc_month("date").alias("month")).dropna().distinct()
    )
    counts = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("month_offset"),
        )
        .agg(F.count("*").alias("n_users"))
    )
    with_size = counts.withColumn(
        "cohort_size", F.max("n_users").over(Window.partitionBy("cohort"))
    )
    return with_size.withColumn("retention", F.col("n_users") / F.col("cohort_size"))


def reorder_intervals(lines: DataFrame) -> DataFrame:
    """Compute each product's buyer count, repeat buyer count and median gap between order days."""
    order_days = (
        lines.select("product_id", "user_id", utc_day("date").alias("day"))
        .dropna()
        .distinct()
    )
    purchase_window = Window.partitionBy("product_id", "user_id").orderBy("day")
    purchases = order_days.select(
        "product_id",
        F.row_number().over(purchase_window).alias("turn"),
        F.datediff("day", F.lag("day").over(purchase_window)).alias("gap"),
    )
    gap_counts = purchases.groupBy("product_id", "gap").agg(
        F.count_if(F.col("turn") == 1).alias("first_purchases"),
        F.count_if(F.col("turn") == 2).alias("second_purchases"),
        F.count("gap").alias("ties"),
    )
    product_window = Window.partitionBy("product_id")
    rank_cols = {
        "below": F.sum("ties").over(product_window.orderBy("gap")) - F.col("ties"),
        "size": F.sum("ties").over(product_window),
    }
    return (
        gap_counts.withColumns(rank_cols)
        .groupBy("product_id")
        .agg(
            total("first_purchases").alias("n_buyers"),
            total("second_purchases").alias("n_repeat_buyers"),
            total("ties").alias("n_gaps"),
            quantile("gap", 0.5).alias("median_gap_days"),
        )
    )
