"""Product reports: top sellers, ABC classes, unsold products and rating/demand correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import total
from tillworks.operators.correlation import rank_correlation
from tillworks.operators.lineage import pin
from tillworks.operators.ranking import top_k_per_group, with_running_totals
from tillworks.plans.sales.revenue import product_sales


def top_products_per_category(
    products: DataFrame, lines: DataFrame, k: int = 5
) -> DataFrame:
    """Return each category's top ``k`` products by revenue, with their share of its total."""
    sales = pin(
        product_sales(products, lines, "category", "title").dropna(subset="category")
    )
    category_totals = sales.groupBy("category").agg(
        F.sum("revenue_cents").alias("category_cents")
    )
    top_products = top_k_per_group(
        sales, ["category"], [F.desc("revenue_cents"), "product_id"], k
    )
    return top_products.join(category_totals, "category").select(
        "category",
        "position",
        "product_id",
        "title",
        "units",
        "revenue_cents",
        F.try_divide("revenue_cents", "category_cents").alias("revenue_share"),
    )


def product_abc_classes(
    products: DataFrame, lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of higher-ranked products: A if it is under
    ``a_percent``, B if under ``b_percent``, otherwise C.
    """
    revenue = F.col("revenue_cents")
    sales = pin(product_sales(products, lines).filter(revenue > 0).drop("units"))
    ranked = with_running_totals(
        sales, [revenue.desc(), "product_id"], position=F.lit(1), cents_so_far=revenue
    ).withColumn("all_cents", sales.agg(F.sum(revenue)).scalar())

    # Compare as decimals, since floating-point error could misclassify a share of exactly 80%.
    scaled_preceding_revenue = (F.col("cents_so_far") - revenue).cast(
        "decimal(20)"
    ) * 100
    total_revenue = F.col("all_cents").cast("decimal(20)")
    return ranked.select(
        "product_id",
        "position",
        "revenue_cents",
        (F.col("cents_so_far") / F.col("all_cents")).alias("cumulative_share"),
        F.when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def unordered_products(
    products: DataFrame, lines: DataFrame, days: int = 90
) -> DataFrame:
    """Find catalog products with no orders in the last ``days`` UTC days, as of the latest line."""
    order_stats = pin(
        lines.groupBy(F.col("product_id").alias("id")).agg(
            F.count("*").alias("n_lines"), F.max("date").alias("last_ordered")
        )
    )
    latest_day = order_stats.agg(utc_day(F.max("last_ordered"))).scalar()
    days_since_last_order = F.datediff(latest_day, utc_day("last_ordered"))
    catalog = products.select("id", "title", "category", "price").dropna(subset="id")
    return (
        catalog.join(order_stats, "id", "left")
        .filter(F.col("last_ordered").isNull() | (days_since_last_order >= days))
        .select(
            *catalog.columns,
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.col("n_lines").isNull().alias("never_ordered"),
            "last_ordered",
        )
    )


def rating_and_demand(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare mean units sold for high-rated and other products in each category.

    Also reports each category's rank correlation between rating and units sold.
    """
    units_sold = lines.groupBy(F.col("product_id").alias("id")).agg(
        total("quantity").alias("units")
    )
    rated_products = pin(
        products.select("id", "category", "rating_rate", "high_rated")
        .dropna()
        .join(units_sold, "id", "left")
        .fillna(0, subset="units")
    )
    category_means = rated_products.groupBy("category").agg(
        F.count("*").alias("n_products"),
        F.avg(F.when(F.col("high_rated"), F.col("units"))).alias(
            "avg_units_high_rated"
        ),
        F.avg(F.when(~F.col("high_rated"), F.col("units"))).alias("avg_units_other"),
    )
    return category_means.join(
        rank_correlation(rated_products, "category", "rating_rate", "units"), "category"
    )
