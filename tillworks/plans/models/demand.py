"""Forecast daily unit demand per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import total
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin_with_metrics
from tillworks.operators.tables import union_all

LEVEL_WEEKS = 12
PATTERN_WEEKS = 52

# Pseudo-count added to each weekday's line count to keep seasonality flat when orders are sparse.
PRIOR_LINES = 20


def forecast_category_demand(
    products: DataFrame, lines: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units per category for ``horizon_days`` days starting at ``cutoff``.

    Uses only lines before the cutoff. The forecast is the category's recent level times a
    store-wide weekday factor. The level is a median, so it is robust to bulk orders and promotions.
    """
    day = F.col("day")
    categories = products.select(F.col("id").alias("product_id"), "category").dropna()
    history = lines.select(
        "product_id", "quantity", utc_day("date").alias("day")
    ).filter(day < cutoff)
    in_pattern_window = day >= cutoff - timedelta(weeks=PATTERN_WEEKS)
    daily_sales, metrics = pin_with_metrics(
        lookup(history, categories, "product_id", "inner")
        .groupBy("category", "day")
        .agg(total("quantity").alias("units"), F.count("*").alias("n_lines")),
        weekdays=F.struct(
            *(
                total(
                    F.when(in_pattern_window & (F.weekday(day) == i), F.col("n_lines"))
                )
                for i in range(7)
            )
        ),
    )
    weights = [n_lines + PRIOR_LINES for n_lines in metrics["weekdays"]]
    weekday_factor = F.lit([7 * weight / sum(weights) for weight in weights])[
        F.weekday(day)
    ]

    level_start = cutoff - timedelta(weeks=LEVEL_WEEKS)
    date_spine = (
        daily_sales.select("category")
        .distinct()
        .withColumn("day", _explode_date_range(level_start, cutoff))
    )
    levels = (
        union_all([daily_sales.filter(day >= level_start), date_spine])
        .groupBy("category", "day")
        .agg(total("units").alias("units"))
        .groupBy("category")
        .agg(
            F.greatest(F.median(F.col("units") / weekday_factor), F.lit(0.0)).alias(
                "level"
            )
        )
    )
    return levels.withColumn(
        "day", _explode_date_range(cutoff, cutoff + timedelta(horizon_days))
    ).select(
        "category", "day", (F.col("level") * weekday_factor).alias("forecast_units")
    )


def _explode_date_range(start: date, end: date) -> Column:
    """Generate one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(1))))
