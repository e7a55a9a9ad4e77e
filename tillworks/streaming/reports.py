"""Streaming aggregations that update a report table after every micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label, utc_hour
from tillworks.functions.numbers import total
from tillworks.functions.text import truncate_label
from tillworks.operators.lineage import pin, store
from tillworks.plans.cleaning.rules import cart_lines, clean_products
from tillworks.plans.incremental.dimensions import load_products, merge_product_updates
from tillworks.plans.sales.revenue import priced_lines, units_and_revenue
from tillworks.schemas import LONG, STRING, TIMESTAMP, record
from tillworks.streaming.runner import StreamRun

ORDER_QUANTITIES_TABLE = "live_order_quantities"
HOURLY_ORDERS_TABLE = "hourly_orders"
CATALOG_SUMMARY_TABLE = "catalog_summary"
CATALOG_SUBTOTALS_TABLE = "catalog_subtotals"


def keep_order_quantities(run: StreamRun) -> None:
    """Maintain ``live_order_quantities``: label, units and line count per catalog product.

    Each batch is added to the stored totals exactly once, rewriting only the affected buckets.
    """
    metric_cols = ("quantity", "n_lines")
    run.output(
        ORDER_QUANTITIES_TABLE,
        record(product_id=LONG, title=STRING, quantity=LONG, n_lines=LONG),
    )
    table = run.bucketed(ORDER_QUANTITIES_TABLE, "product_id")
    catalog = clean_products(run.fixed("raw_products"))
    labels = store(
        catalog.select(
            F.col("id").alias("product_id"), truncate_label("title").alias("title")
        )
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        sums = lines.groupBy("product_id").agg(total("quantity"), F.count("*"))
        batch_totals = pin(
            labels.join(sums.toDF("product_id", *metric_cols), "product_id")
        )
        buckets = table.partitions_of(batch_totals)
        grouped = (
            table.read(buckets).unionByName(batch_totals).groupBy("product_id", "title")
        )
        table.replace(
            grouped.agg(*(total(name).alias(name) for name in metric_cols)),
            buckets,
            batch_id,
        )

    order_lines = cart_lines(run.stream("raw_carts")).select("product_id", "quantity")
    run.consume(ORDER_QUANTITIES_TABLE, order_lines, process_batch)


def keep_hourly_orders(run: StreamRun) -> None:
    """Maintain ``hourly_orders``: line count, units and revenue per UTC order hour and category.

    Each batch is added to the stored hourly totals exactly once, however late its carts arrive.
    Only the affected month partitions are rewritten.
    """
    group_cols = ("hour_start", "category")
    metric_cols = ("n_lines", "units", "revenue_cents")
    schema = record(
        hour_start=TIMESTAMP, category=STRING, **dict.fromkeys(metric_cols, LONG)
    )
    table = run.output(HOURLY_ORDERS_TABLE, schema, month_label("hour_start"))
    catalog = pin(
        clean_products(run.fixed("raw_products")).select("id", "price", "category")
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        batch_totals = pin(
            priced_lines(catalog, lines, "category")
            .groupBy(utc_hour("date").alias("hour_start"), "category")
            .agg(F.count("*").alias("n_lines"), *units_and_revenue())
        )
        months = table.partitions_of(batch_totals)
        grouped = table.read(months).unionByName(batch_totals).groupBy(*group_cols)
        table.replace(
            grouped.agg(*(total(name).alias(name) for name in metric_cols)),
            months,
            batch_id,
        )

    dated_lines = cart_lines(run.stream("raw_carts")).dropna(subset="date")
    run.consume(
        HOURLY_ORDERS_TABLE,
        dated_lines.select("date", "product_id", "quantity"),
        process_batch,
    )


def keep_catalog_summary(run: StreamRun) -> None:
    """Upsert product updates into ``products`` and keep ``catalog_summary`` in sync with it.

    The first run bootstraps the table from the raw catalog. Each batch rewrites the affected
    product buckets and their subtotals, which are then rolled up into the summary. Every step is
    idempotent.
    """
    warehouse = run.warehouse
    if not warehouse.exists("products"):
        load_products(run.fixed("raw_products"), warehouse, run.bucket("id"))
    products_table = run.bucketed("products", "id")
    subtotals_table = warehouse.table(CATALOG_SUBTOTALS_TABLE)
    summary_table = warehouse.table(CATALOG_SUMMARY_TABLE)

    def refresh_summary(buckets: list[str] | None) -> None:
        subtotals = _compute_subtotals(
            products_table.read(buckets), products_table.partition
        )
        if buckets is not None:
            subtotals = subtotals.union(
                subtotals_table.read().filter(~F.col("bucket").isin(buckets))
            )
        subtotals_table.replace(subtotals)
        grouped = subtotals_table.read().groupBy("category")
        summary = grouped.agg(
            *(total(name).alias(name) for name in ("n_products", "n_high_rated")),
            F.try_divide(F.sum("prices"), F.sum("n_prices")).alias("avg_price"),
        )
        summary_table.replace(summary, progress=products_table.state().version)

    def process_batch(updates: DataFrame, _batch_id: int) -> None:
        refresh_summary(
            merge_product_updates(updates, warehouse, products_table.partition)
        )

    if not summary_table.holds(products_table.state().version):
        refresh_summary(None)
    run.consume(CATALOG_SUMMARY_TABLE, run.stream("product_updates"), process_batch)


def _compute_subtotals(products: DataFrame, bucket: Column) -> DataFrame:
    return (
        products.dropna(subset=["id", "category"])
        .groupBy(bucket.alias("bucket"), "category")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if("high_rated").alias("n_high_rated"),
            F.sum("price").alias("prices"),
            F.count("price").alias("n_prices"),
        )
    )
