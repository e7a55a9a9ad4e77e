"""Catalog changes and point-in-time prices, which a full reload would discard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.functions.pricing import cents, price_tier
from tillworks.operators.dedup import last_per_key
from tillworks.operators.history import build_validity_periods
from tillworks.operators.ranking import with_running_totals
from tillworks.operators.tables import union_all
from tillworks.plans.cleaning.rules import normalize_products
from tillworks.plans.sales.revenue import quantity_outlier_key, price_list

COMPARED_FIELDS = (
    "title",
    "price",
    "description",
    "category",
    "image",
    "rating_rate",
    "rating_count",
)


def catalog_diff(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the products the latest updates would add or change, with the changed fields."""

    def pack_fields(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(*COMPARED_FIELDS, "price_tier").alias(name))

    latest = last_per_key(updates.dropna(subset="id"), ["id"], ["fetched_at", "seq"])
    old, new = F.col("old"), F.col("new")
    changed_fields = F.concat_ws(
        ",",
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_FIELDS),
    )
    return (
        pack_fields(normalize_products(latest), "new")
        .join(pack_fields(products, "old"), "id", "left")
        .filter(old.isNull() | (changed_fields != ""))
        .select(
            "id",
            F.when(old.isNull(), "added").otherwise("changed").alias("change_type"),
            F.when(old.isNotNull(), changed_fields).alias("changed_fields"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
            old["price_tier"].alias("old_tier"),
            new["price_tier"].alias("new_tier"),
        )
    )


def observed_prices(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every non-null ``price`` per ``id`` with its ``seen_at``, null for catalog prices.

    Of an id's records with the same fetch time, only the last is used, even if its price is null.
    """
    clean_updates = normalize_products(
        last_per_key(updates, ["id", "fetched_at"], ["seq"])
    )
    observations = clean_updates.select(
        "id", "price", F.col("fetched_at").alias("seen_at")
    )
    return union_all([products.select("id", "price"), observations]).dropna(
        subset=["id", "price"]
    )


def price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one numbered period per run of equal prices; a reverted price starts a new period."""
    observations = observed_prices(products, updates).withColumn(
        "price_tier", price_tier(F.col("price"))
    )
    return build_validity_periods(
        observations, "id", "seen_at", ["price", "price_tier"]
    )


def revenue_at_order_price(
    products: DataFrame, updates: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each product's revenue from dated lines at the order-time and initial prices.

    This as-of join avoids a range join of lines to price periods. Prices and lines form one
    range-partitioned timeline, so even a best seller's busiest day is spread over many tasks.
    A running count of price rows gives each line the number of its most recent price.
    """
    timeline = price_timeline(products, updates, lines)
    sales = (
        timeline.dropna(subset="n_lines")
        .groupBy("product_id", "price_no", "outsized")
        .agg(total("n_lines").alias("n_lines"), total("units").alias("units"))
    )
    prices = timeline.filter("n_lines IS NULL").select(
        "product_id", "price_no", "set_to"
    )
    return (
        sales.join(prices, ["product_id", "price_no"], "left")
        .groupBy("product_id", "outsized")
        .agg(
            total("n_lines").alias("n_lines"),
            total(F.when(F.isnull("set_to"), F.col("n_lines"))).alias("unpriced_lines"),
            total(F.try_multiply("units", "set_to")).alias("revenue_cents"),
            total("units").alias("units"),
        )
        .join(price_list(products), "product_id", "left")
        .groupBy("product_id")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_lines", "unpriced_lines", "revenue_cents")
            ),
            total(F.try_multiply("units", "price_cents")).alias(
                "catalog_revenue_cents"
            ),
        )
    )


def price_timeline(
    products: DataFrame, updates: DataFrame, lines: DataFrame
) -> DataFrame:
    """Union observed prices (``set_to``) with sales per timestamp, adding a running ``price_no``."""
    sales = (
        lines.dropna(subset=["product_id", "date"])
        .groupBy("product_id", F.col("date").alias("at"), quantity_outlier_key())
        .agg(F.count("*").alias("n_lines"), total("quantity").alias("units"))
    )
    prices = observed_prices(products, updates).select(
        F.col("id").alias("product_id"),
        F.col("seen_at").alias("at"),
        cents(F.col("price")).alias("set_to"),
    )
    # Price rows have null n_lines and sort first, so they apply to orders at the same timestamp.
    order_by = ["product_id", "at", "n_lines"]
    is_price = F.isnull("n_lines").cast("int")
    return with_running_totals(union_all([sales, prices]), order_by, price_no=is_price)
