"""Materialize each widget's rows so the dashboard can render without scanning the warehouse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.lineage import pin
from tillworks.operators.tables import combine_aggregates, union_with_label
from tillworks.plans.dashboard import widgets
from tillworks.session import run_concurrently
from tillworks.sources.warehouse import Warehouse

# Maps each KPI caption to its metric column, in display order.
KPI_COLUMNS = {
    "Total Products": "total_products",
    "Total Orders": "total_orders",
    "Total Users": "total_users",
    "Avg Product Price": "avg_price",
}


class DashboardInputs(NamedTuple):
    """Widget inputs, computed in a single pass over each of the three tables."""

    products: DataFrame
    demand: DataFrame
    user_count: DataFrame


def take_reading(warehouse: Warehouse) -> DashboardInputs:
    """Read one snapshot of the tables so widgets stay consistent during concurrent loads."""
    tables = warehouse.read_tables()
    inputs = DashboardInputs(
        products=tables["products"].select(*widgets.LISTING_COLUMNS),
        demand=tables["carts"]
        .groupBy("product_id")
        .agg(total("quantity").alias("quantity"), F.count("*").alias("n_lines")),
        user_count=tables["users"].agg(F.count("*").alias("total_users")),
    )
    return DashboardInputs(*run_concurrently(warehouse.spark, pin, inputs).values())


def _build_kpi_cards(reading: DashboardInputs) -> DataFrame:
    metrics = combine_aggregates(
        widgets.compute_catalog_metrics(reading.products),
        reading.demand.agg(total("n_lines").alias("total_orders")),
        reading.user_count,
    )
    cards = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(caption).alias("caption"),
            F.col(metric).cast("double").alias("figure"),
        )
        for position, (caption, metric) in enumerate(KPI_COLUMNS.items(), start=1)
    )
    return metrics.select(F.inline(F.array(*cards)))


class Widget(NamedTuple):
    """A widget's query and the columns it displays."""

    compute: Callable[[DashboardInputs], DataFrame]
    label: str
    value: str
    per_product: bool = False

    def rows(self, reading: DashboardInputs) -> DataFrame:
        """Return the widget's rows in the shared schema: position, product_id, label, value."""
        return self.compute(reading).select(
            F.col("position").cast("long"),
            (F.col("id") if self.per_product else F.lit(None))
            .cast("long")
            .alias("product_id"),
            F.col(self.label).alias("label"),
            F.col(self.value).cast("double").alias("value"),
        )


WIDGETS = {
    "kpi_summary": Widget(_build_kpi_cards, "caption", "figure"),
    "products_by_category": Widget(
        lambda reading: widgets.products_by_category(reading.products),
        "category",
        "count",
    ),
    "tier_distribution": Widget(
        lambda reading: widgets.tier_distribution(reading.products), "tier", "count"
    ),
    "top_rated_products": Widget(
        lambda reading: widgets.top_rated_products(reading.products),
        "title",
        "rating_rate",
        per_product=True,
    ),
    "avg_price_by_category": Widget(
        lambda reading: widgets.avg_price_by_category(reading.products),
        "category",
        "price",
    ),
    "order_quantities": Widget(
        lambda reading: widgets.order_quantities(reading.products, reading.demand),
        "title",
        "quantity",
        per_product=True,
    ),
    "product_listing": Widget(
        lambda reading: widgets.product_listing(reading.products),
        "title",
        "price",
        per_product=True,
    ),
}


def refresh_dashboard(warehouse: Warehouse) -> dict[str, int]:
    """Overwrite each widget's ``widget_<name>`` table and return the row count per table."""
    reading = take_reading(warehouse)
    widget_dfs = run_concurrently(
        warehouse.spark, lambda name: WIDGETS[name].rows(reading), WIDGETS
    )
    return warehouse.replace_all(
        {f"widget_{name}": widget_dfs[name] for name in WIDGETS}
    )


def read_dashboard(warehouse: Warehouse) -> DataFrame:
    """Read the stored rows of every widget, all from the same refresh."""
    tables = warehouse.read_tables(f"widget_{name}" for name in WIDGETS)
    return union_with_label(dict(zip(WIDGETS, tables.values(), strict=True)), "widget")
