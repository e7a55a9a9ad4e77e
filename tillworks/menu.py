"""Registry of named landing-directory queries and warehouse reports."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillworks import plans, streaming
from tillworks.plans.baskets import affinity
from tillworks.plans.catalog import assortment, typical_values
from tillworks.plans.customers import accounts, loyalty, scores
from tillworks.plans.dashboard import widgets
from tillworks.plans.estimates import sketches
from tillworks.plans.models import buyers, categories, demand, prices, recommendations
from tillworks.plans.quality import arrivals, keys
from tillworks.plans.sales import orders, products
from tillworks.sources.warehouse import Warehouse

# Reports that depend only on the three warehouse tables.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        widgets.kpi_summary,
        widgets.products_by_category,
        widgets.tier_distribution,
        widgets.top_rated_products,
        widgets.avg_price_by_category,
        widgets.quantity_by_product,
        widgets.order_quantities,
        widgets.product_listing,
        keys.orphan_references,
        arrivals.volume_anomalies,
        assortment.category_tier_matrix,
        assortment.weighted_top_rated,
        assortment.duplicate_listings,
        typical_values.fill_missing_values,
        typical_values.price_outliers,
        orders.cart_totals,
        orders.daily_orders,
        orders.revenue_cube,
        products.top_products_per_category,
        products.product_abc_classes,
        products.unordered_products,
        products.rating_and_demand,
        scores.user_rfm_scores,
        loyalty.cohort_retention,
        loyalty.reorder_intervals,
        accounts.linked_accounts,
        affinity.products_bought_together,
        affinity.frequent_bundles,
        affinity.product_pagerank,
        affinity.product_communities,
        sketches.approx_distinct_buyers,
        sketches.approx_top_products,
        categories.predict_category,
        prices.estimate_price,
        buyers.predict_repeat_purchase,
        recommendations.recommend_products,
        demand.forecast_category_demand,
    )
}


def run_report(name: str, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Run a warehouse report by name. ``cutoff`` ends the history used by predictive reports."""
    tables = warehouse.read_tables()
    inputs = {**tables, "lines": tables["carts"], "cutoff": cutoff}
    params = inspect.signature(REPORTS[name]).parameters
    return REPORTS[name](
        **{key: value for key, value in inputs.items() if key in params}
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, data_dir)`` functions in the retail ``queries`` modules, by name."""
    modules = (
        info
        for package in (plans, streaming)
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in (info.name for info in modules if info.name.endswith(".queries"))
        for name, function in inspect.getmembers(
            importlib.import_module(module), _is_query
        )
    }


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__.endswith(".queries")
        and not member.__name__.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    )
