"""One transformation of the clean tables per widget. ``position`` gives the display order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.functions.pricing import TIER_LABELS
from tillworks.functions.text import dollars, truncate_label
from tillworks.operators.ranking import top_k, with_position
from tillworks.operators.tables import combine_aggregates

LISTING_COLUMNS = (
    "id",
    "title",
    "category",
    "price",
    "price_tier",
    "rating_rate",
    "high_rated",
)


def compute_catalog_metrics(products: DataFrame) -> DataFrame:
    """Return the product count and unweighted average price, both numeric and dollar-formatted."""
    return products.agg(
        F.count("*").alias("total_products"),
        F.avg("price").alias("avg_price"),
        dollars(F.avg("price")).alias("avg_product_price"),
    )


def kpi_summary(products: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return the KPIs as a single row. ``total_orders`` counts cart lines, not carts."""
    return compute_kpis(products, lines.agg(F.count("*")), users)


def compute_kpis(
    products: DataFrame, line_count: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute ``kpi_summary`` from a line count given as a single-value DataFrame."""
    return combine_aggregates(
        compute_catalog_metrics(products),
        line_count.toDF("total_orders"),
        users.agg(F.count("*").alias("total_users")),
    ).select(
        "total_products",
        "total_orders",
        "total_users",
        "avg_price",
        "avg_product_price",
    )


def products_by_category(products: DataFrame) -> DataFrame:
    """Count products per category, ordered by category. Null categories are excluded."""
    counts = products.filter(F.col("category").isNotNull()).groupBy("category").count()
    return with_position(counts, ["category"])


def tier_distribution(products: DataFrame) -> DataFrame:
    """Count products per price tier, most frequent first."""
    tiers = products.select(F.col("price_tier").alias("tier")).dropna()
    return top_k(
        tiers.groupBy("tier").count(), [F.desc("count"), "tier"], len(TIER_LABELS)
    )


def top_rated_products(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by rating with truncated titles, breaking ties by lowest id."""
    ratings = products.select("id", "title", "rating_rate", "price", "category")
    top_rated = top_k(
        ratings, [F.desc_nulls_last("rating_rate"), F.asc_nulls_last("id")], k
    )
    return top_rated.withColumn("title", truncate_label("title", suffix="..."))


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Return each category's unweighted average price (null if no prices), ordered by category."""
    categorized = products.filter(F.col("category").isNotNull())
    avg_prices = categorized.groupBy("category").agg(F.avg("price").alias("price"))
    return with_position(avg_prices, ["category"])


def quantity_by_product(lines: DataFrame) -> DataFrame:
    """Aggregate quantity, line and cart counts per product id, including ids not in the catalog."""
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            total("quantity").alias("quantity"),
            F.count("*").alias("n_lines"),
            F.count_distinct("cart_id").alias("n_carts"),
        )
    )


def sum_quantities_with_titles(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the total quantity and full title of each catalog product with a cart line.

    Aggregating first leaves one row per product on both sides, avoiding join skew on best sellers.
    """
    quantities = lines.groupBy("product_id").agg(total("quantity").alias("quantity"))
    return quantities.join(
        products.select("id", "title"), F.col("product_id") == F.col("id")
    )


def rank_by_quantity(quantities: DataFrame) -> DataFrame:
    """Rank products by descending quantity, breaking ties by product id."""
    return with_position(quantities, [F.desc("quantity"), "product_id"])


def order_quantities(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank catalog products by descending quantity ordered, with titles truncated for the chart."""
    return rank_by_quantity(
        sum_quantities_with_titles(products, lines).withColumn(
            "title", truncate_label("title")
        )
    )


def product_listing(products: DataFrame) -> DataFrame:
    """List all products by descending price, nulls last."""
    sort_order = [F.desc_nulls_last("price"), F.asc_nulls_last("id")]
    return with_position(products.select(*LISTING_COLUMNS), sort_order)
