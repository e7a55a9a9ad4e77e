"""Impact analysis of updates: sales around price changes, and cart edits per product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import total
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin_with_metrics
from tillworks.operators.tables import union_all
from tillworks.plans.incremental.prices import observed_prices


def price_change_effect(
    products: DataFrame, updates: DataFrame, lines: DataFrame, days: int = 28
) -> DataFrame:
    """Return each end-of-day price change with the units sold in the ``days`` before and after.

    Both windows exclude the day of the change. ``days_before`` and ``days_after`` count the days
    of each window between the shop's first and last order, so a change at the edge of the history
    is not mistaken for a drop in sales. Prices and sales are aggregated by day first, so each
    product's window partition has at most one row per day.
    """
    prices = observed_prices(products, updates).select(
        F.col("id").alias("product_id"),
        utc_day("seen_at").alias("day"),
        F.struct("seen_at", "price").alias("seen"),
    )
    sales = lines.select(
        "product_id", utc_day("date").alias("day"), "quantity"
    ).dropna()
    epoch_day = F.unix_date("day")
    product_window = Window.partitionBy("product_id").orderBy(epoch_day)
    # The source uses 1970-01-01 as a sentinel for unknown dates.
    order_day = F.when(F.col("units").isNotNull() & (epoch_day != 0), epoch_day)
    daily, order_range = pin_with_metrics(
        union_all([prices, sales])
        .groupBy("product_id", "day")
        .agg(F.max("seen")["price"].alias("price"), F.sum("quantity").alias("units")),
        first=F.coalesce(F.min(order_day), F.lit(1)),
        last=F.coalesce(F.max(order_day), F.lit(0)),
    )

    def sum_units(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("units").over(product_window.rangeBetween(start, end)), F.lit(0)
        )

    def count_observed_days(start: int, end: int) -> Column:
        first_day = F.greatest(epoch_day + start, F.lit(order_range["first"]))
        return F.greatest(
            F.least(epoch_day + end, F.lit(order_range["last"])) - first_day + 1,
            F.lit(0),
        )

    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    periods = {"before": (-days, -1), "after": (1, days)}
    return daily.select(
        "product_id",
        "day",
        F.last("price", ignorenulls=True).over(preceding_window).alias("old_price"),
        F.col("price").alias("new_price"),
        *(
            sum_units(*bounds).alias(f"units_{period}")
            for period, bounds in periods.items()
        ),
        *(
            count_observed_days(*bounds).alias(f"days_{period}")
            for period, bounds in periods.items()
        ),
    ).filter(F.col("old_price") != F.col("new_price"))


def edited_products(changes: DataFrame) -> DataFrame:
    """Summarize the change log of one cart-edit merge by product.

    Counts the existing carts that added or removed the product, or raised or lowered its quantity.
    Carts first inserted by the merge are not edits and are excluded.
    """
    is_removed = F.col("change") == "removed"
    units = F.coalesce("quantity", F.lit(0))
    per_cart = changes.groupBy("cart_id", "product_id").agg(
        F.sum(F.when(is_removed, units)).alias("before"),
        F.sum(F.when(~is_removed, units)).alias("after"),
    )
    existing_cart_ids = changes.filter(is_removed).select("cart_id").distinct()
    before, after = F.col("before"), F.col("after")
    return (
        lookup(per_cart, existing_cart_ids, "cart_id", "left_semi")
        .filter(F.col("product_id").isNotNull() & ~before.eqNullSafe(after))
        .groupBy("product_id")
        .agg(
            F.count_if(before.isNull()).alias("taken_in"),
            F.count_if(after.isNull()).alias("taken_out"),
            F.count_if(after > before).alias("raised"),
            F.count_if(after < before).alias("lowered"),
            (total(after) - total(before)).alias("net_units"),
        )
    )
