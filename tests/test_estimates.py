"""Test that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

from tests.cases import on
from tests.compare import assert_same_rows, expected, collect_rows
from tests.landing import at, table
from tillworks.plans.estimates import sketches

DATASETS = ("medium", "awkward", "empty")


def get_expected_lines(data_dir, *columns):
    return collect_rows(expected(data_dir, "priced_lines").select(columns).drop_null())


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@on("approx_distinct_buyers", *DATASETS)
def test_distinct_buyers(result, data_dir):
    buyers = defaultdict(set)
    for category, month, user_id in get_expected_lines(
        data_dir, "category", "month", "user_id"
    ):
        buyers[category, month].add(user_id)
        buyers[category, None].add(user_id)
    assert_same_rows(result.select(["category", "month"]), buyers)
    assert all(
        close(n, len(buyers[category, month]))
        for category, month, n in collect_rows(result)
    )


@on("approx_rolling_active_users", *DATASETS)
def test_rolling_active_users(result, data_dir):
    buyers = defaultdict(list)
    for day, user_id in get_expected_lines(data_dir, "day", "user_id"):
        buyers[day].append(user_id)
    assert_same_rows(
        result.select(["day", "n_lines"]), [(d, len(u)) for d, u in buyers.items()]
    )
    for day, _, *estimates in collect_rows(result):
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            active_users = {
                u
                for d, users in buyers.items()
                if 0 <= (day - d).days < window_days
                for u in users
            }
            assert close(estimate, len(active_users))


def test_sketches_of_late_arriving_lines_can_be_appended(spark):
    def build_sketches(*lines):
        return sketches.daily_buyer_sketches(
            table(spark, "date timestamp, user_id long", lines)
        )

    combined_df = build_sketches((at(days=0), 1), (at(days=7), 2)).union(
        build_sketches((at(days=7), 2), (at(days=7), 3))
    )
    expected_rows = [(date(2024, 3, 1), 1, 1, 1, 1), (date(2024, 3, 8), 3, 2, 2, 3)]
    assert_same_rows(sketches.rolling_active_users(combined_df), expected_rows)


@on("approx_cart_value_quantiles", *DATASETS)
def test_cart_value_quantiles(result, data_dir):
    values_by_month = defaultdict(list)
    carts = (
        expected(data_dir, "cart_totals").select(["revenue_cents", "date"]).drop_null()
    )
    for value, ordered_at in sorted(collect_rows(carts)):
        values_by_month[ordered_at.date().replace(day=1)].append(value)
    assert_same_rows(
        result.select(["month", "n_carts"]),
        [(m, len(v)) for m, v in values_by_month.items()],
    )
    for month, n_carts, *estimates in collect_rows(result):
        for quantile, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values_by_month[month], value),
                bisect_right(values_by_month[month], value),
            )
            assert any(
                abs(rank + 1 - quantile * n_carts) <= 0.005 * n_carts + 1
                for rank in ranks
            )


@on("approx_top_products", *DATASETS)
def test_top_products(result, data_dir):
    check_top_products(
        result, Counter(p for (p,) in get_expected_lines(data_dir, "product_id"))
    )


def test_top_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN -(id % 1000) ELSE id END"
    )
    lines_df = spark.range(600_000, numPartitions=4).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    exact_counts = Counter(lines_df.toArrow()["product_id"].to_pylist())
    check_top_products(sketches.approx_top_products(lines_df), exact_counts)


def check_top_products(result, exact_counts):
    rows = collect_rows(result)
    n_lines = exact_counts.total()
    assert {p for p, n in exact_counts.items() if n >= 0.0004 * n_lines} <= {
        row[0] for row in rows
    }
    for product_id, estimate, total_lines in rows:
        assert total_lines == n_lines
        assert exact_counts[product_id] >= 0.0002 * n_lines
        assert abs(estimate - exact_counts[product_id]) <= 0.0001 * n_lines
