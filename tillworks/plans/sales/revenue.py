"""Line revenue, calculated as quantity times the product's price in integer cents.

Revenue is null, and contributes 0 to sums, if the product is unknown, the quantity or price is
missing, or the result overflows a 64-bit integer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.functions.pricing import cents
from tillworks.operators.joins import lookup

# Quantities of larger magnitude are outliers and are grouped separately before pricing.
MAX_NORMAL_QUANTITY = 1_000_000


def price_list(products: DataFrame, *attributes: str) -> DataFrame:
    """Select ``product_id``, ``price_cents`` and ``attributes`` for products with a non-null id."""
    return products.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"),
        cents(F.col("price")).alias("price_cents"),
        *attributes,
    )


def priced_lines(
    products: DataFrame,
    lines: DataFrame,
    *attributes: str,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per line with ``price_cents``, ``revenue_cents`` and product attributes."""
    priced_df = lookup(
        lines, price_list(products, *attributes), "product_id", keyed_like=keyed_like
    )
    return priced_df.withColumn(
        "revenue_cents", F.try_multiply("quantity", "price_cents")
    )


def units_and_revenue() -> tuple[Column, Column]:
    """Return the units and revenue aggregates that all sales reports apply to priced lines."""
    return total("quantity").alias("units"), total("revenue_cents").alias(
        "revenue_cents"
    )


def quantity_outlier_key() -> Column:
    """Return a grouping key that isolates outliers so they cannot overflow other lines' revenue."""
    is_normal = F.col("quantity").between(-MAX_NORMAL_QUANTITY, MAX_NORMAL_QUANTITY)
    return F.when(~is_normal, F.col("quantity")).alias("outsized")


def product_sales(products: DataFrame, lines: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate units and revenue for each catalog product with at least one line.

    All lines of a product share one price, so quantities are pre-aggregated before the join.
    """
    quantities_df = lines.groupBy("product_id", quantity_outlier_key()).agg(
        F.sum("quantity").alias("quantity")
    )
    return (
        quantities_df.join(price_list(products, *attributes), "product_id")
        .withColumn("revenue_cents", F.try_multiply("quantity", "price_cents"))
        .groupBy("product_id", *attributes)
        .agg(*units_and_revenue())
    )
