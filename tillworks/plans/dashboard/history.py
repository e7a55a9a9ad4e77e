"""Historical end-of-day KPIs, reconstructed from the change feeds.

Daily table snapshots are never rebuilt. Each record is reduced to one state per day, the deltas
between consecutive states are summed by day, and the KPIs are the running totals of those sums.
Both the per-record windows and the final global window therefore hold at most one row per day.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import total
from tillworks.functions.pricing import round_price
from tillworks.operators.dedup import last_per_key
from tillworks.operators.lineage import pin, pin_with_metrics
from tillworks.operators.tables import union_all
from tillworks.plans.cleaning.rules import first_per_id

HISTORY_TABLE = "dashboard_history"

# Add and subtract prices as decimals so that running totals accumulate no rounding error.
PRICE_DECIMAL_TYPE = "decimal(26, 2)"


def compute_kpi_history(
    feeds: Mapping[str, DataFrame], updates: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute product, cart line and user counts and mean price as of each UTC day with a fetch.

    The results match merging everything fetched through that day. The initial product and user
    loads count from the start, and records with a null id are excluded.
    """
    prices = pin(_daily_prices(feeds["products"], updates["products"]))
    decimal_price = F.col("price").try_cast(PRICE_DECIMAL_TYPE)
    product_deltas = _compute_deltas(
        prices,
        total_products=F.lit(1),
        n_prices=F.isnotnull("price").cast("int"),
        prices=decimal_price,
    )
    users = union_all(
        [feeds["users"].select("id"), updates["users"].select("id", _fetch_day())]
    )
    first_seen = (
        users.dropna(subset="id")
        .groupBy("id")
        .agg(F.min(F.struct("day")).alias("first"))
    )
    fetch_days = (df.select(_fetch_day()) for df in (feeds["carts"], *updates.values()))
    deltas = union_all(
        [
            product_deltas,
            _compute_deltas(
                _daily_carts(feeds["carts"], updates["carts"]),
                total_orders=F.col("n_lines"),
            ),
            first_seen.select("first.day", F.lit(1).alias("total_users")),
            *fetch_days,
        ]
    )
    measure_cols = deltas.drop("day").columns
    daily_deltas, date_range = pin_with_metrics(
        deltas.groupBy("day").agg(*(total(name).alias(name) for name in measure_cols)),
        first=F.min("day"),
        last=F.max("day"),
    )
    cumulative = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in measure_cols}
    )
    price_sum = F.col("prices").cast("double") + F.coalesce("outsized", F.lit(0))
    return (
        cumulative.dropna(subset="day")
        .join(_sum_overflow_prices(prices, **date_range), "day", "left")
        .withColumn("avg_price", F.try_divide(price_sum, "n_prices"))
        .select("day", "total_products", "total_orders", "total_users", "avg_price")
    )


def _fetch_day() -> Column:
    return utc_day("fetched_at").alias("day")


def _daily_prices(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each product's last ``price`` per update ``day``. The initial load has a null day."""
    dated_updates = updates.select("id", _fetch_day(), "price", "fetched_at", "seq")
    latest_per_day = last_per_key(dated_updates, ["id", "day"], ["fetched_at", "seq"])
    states = union_all(
        [latest_per_day, first_per_id(catalog.select("seq", "id", "price"))]
    )
    price = round_price(F.col("price")).alias("price")
    return states.dropna(subset="id").select("id", "day", price)


def _daily_carts(carts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``n_lines`` for each cart's highest revision as of each ``day`` it was fetched."""
    records = union_all([carts, updates.withColumn("is_edit", F.lit(True))]).dropna(
        subset="id"
    )
    revision = F.struct(
        "__v", "fetched_at", "is_edit", "seq", F.array_size("products").alias("n")
    )
    daily_revisions = records.groupBy("id", _fetch_day()).agg(
        F.max(revision).alias("revision")
    )
    current_revision = F.max("revision").over(Window.partitionBy("id").orderBy("day"))
    return daily_revisions.select("id", "day", current_revision["n"].alias("n_lines"))


def _compute_deltas(states: DataFrame, **measures: Column) -> DataFrame:
    """Compute the change in each measure from the record's previous state."""
    window = Window.partitionBy("id").orderBy("day")
    zero = F.lit(0)
    return states.select(
        "day",
        *(
            (
                F.coalesce(value, zero) - F.coalesce(F.lag(value).over(window), zero)
            ).alias(name)
            for name, value in measures.items()
        ),
    )


def _sum_overflow_prices(
    prices: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Sum the prices in effect on each day that overflow ``PRICE_DECIMAL_TYPE``."""
    next_update_day = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    validity_periods = prices.select(
        "price",
        F.coalesce("day", F.lit(first)).alias("since"),
        F.coalesce(F.date_sub(next_update_day, 1), F.lit(last)).alias("until"),
    )
    return (
        validity_periods.dropna()
        .filter(
            F.col("price").try_cast(PRICE_DECIMAL_TYPE).isNull()
            & (F.col("since") <= F.col("until"))
        )
        .select(F.explode(F.sequence("since", "until")).alias("day"), "price")
        .groupBy("day")
        .agg(F.sum("price").alias("outsized"))
    )
