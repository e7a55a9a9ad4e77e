"""Test dashboard widgets on a small dataset against manually calculated expected values."""

import pytest

from tests.compare import collect_rows
from tests.landing import cart, product, records, user
from tillworks.plans.cleaning.rules import clean_all, clean_products
from tillworks.plans.dashboard import refresh, widgets


@pytest.fixture(scope="module")
def tables(spark):
    feeds = {
        "products": [
            product(1, 1, title=" Mug\t", price=20.004, category="Kitchen "),
            product(
                2,
                2,
                title="Tandem bicycle with a wicker box",
                price=999.99,
                category="bikes",
            ),
            product(3, 3, price=None, category=None, rating=None),
            product(4, 1, title="Mug, sent again", price=1.0),
        ],
        "carts": [
            cart(1, 1, (1, 2.0), (1, 1.9), (2, 3.0)),
            cart(2, 2, (404, 50.0)),
            cart(3, 3),
        ],
        "users": [user(1, 1), user(2, 1)],
    }
    return clean_all(
        {name: records(spark, f"raw_{name}", rows) for name, rows in feeds.items()}
    )


def test_kpis_count_lines_as_orders_and_exclude_null_prices_from_mean(tables):
    (kpis,) = collect_rows(
        widgets.kpi_summary(*tables.values()).drop("avg_product_price")
    )
    assert kpis == (3, 4, 2, pytest.approx(509.995))


def test_breakdowns_exclude_products_without_category_or_tier(tables):
    expected_categories = [(1, "bikes", 1), (2, "kitchen", 1)]
    assert (
        collect_rows(widgets.products_by_category(tables["products"]))
        == expected_categories
    )
    assert collect_rows(widgets.tier_distribution(tables["products"])) == [
        (1, "Budget", 1)
    ]


def test_best_sellers_exclude_unknown_products_and_break_ties_by_id(tables):
    result_df = widgets.order_quantities(tables["products"], tables["carts"])
    assert collect_rows(result_df) == [
        (1, 1, 3, 1, "Mug"),
        (2, 2, 3, 2, "Tandem bicycle with a wicker b"),
    ]


def test_top_rated_products_break_ties_by_lowest_id(spark):
    tied_products_df = records(
        spark, "raw_products", [product(i, 12 - i) for i in range(12)]
    )
    result_df = widgets.top_rated_products(clean_products(tied_products_df)).select(
        "id", "title"
    )
    assert collect_rows(result_df) == [(i, f"Mug {i}...") for i in range(1, 11)]


def test_refresh_is_isolated_from_concurrent_load(tables, warehouse, monkeypatch):
    take_snapshot = refresh.take_reading

    def snapshot_then_truncate(store):
        snapshot = take_snapshot(store)
        store.replace_all({name: df.filter("false") for name, df in tables.items()})
        return snapshot

    warehouse.replace_all(tables)
    monkeypatch.setattr(refresh, "take_reading", snapshot_then_truncate)
    assert list(refresh.refresh_dashboard(warehouse).values()) == [4, 2, 1, 3, 2, 2, 3]
