"""Test reports on small datasets against manually calculated expected values."""

import math
from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.landing import address, at, cart, write_landing_tables, page, product, user
from tillworks.menu import discover_queries
from tillworks.schemas import LANDING_SCHEMAS

MARCH = date(2024, 3, 1)
CATALOG = [product(1, 1, price=10.0), product(2, 2, price=None, category=None)]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, products=CATALOG, carts=(), **tables):
        inputs = {"raw_products": products, "raw_carts": carts, **tables}
        return discover_queries()[name](
            spark,
            write_landing_tables(
                tmp_path, **(dict.fromkeys(LANDING_SCHEMAS, ()) | inputs)
            ),
        )

    return run_report


def order(cart_id, user_id, days, *items, seq=None, **fields):
    """Build a cart dated `days` days after 2024-03-01, or with a null date if `days` is None."""
    order_date = None if days is None else at(days=days).isoformat()
    return cart(
        seq or cart_id, cart_id, *items, userId=user_id, date=order_date, **fields
    )


def day(days):
    return at(days=days).date()


def make_priced_products(*prices, **fields):
    return [
        product(i, i, price=price, **fields) for i, price in enumerate(prices, start=1)
    ]


def make_rating(rate, count=1):
    return {"rating": {"rate": rate, "count": count}}


def test_order_lines_join_first_product_and_user_records(report):
    users = [user(1, 1), user(2, 1, address=address(city="Later")), user(3, None)]
    carts = [order(1, 1, 0, (1, -2.9), (2, 1.0)), order(2, None, None, (9, 1.0))]
    facts_df = report(
        "order_line_facts", [*CATALOG, product(3, 1, price=7.0)], carts, raw_users=users
    )
    assert_same_rows(
        facts_df.select(
            "product_id",
            "price",
            "city",
            "product_known",
            "user_known",
            "revenue_cents",
        ),
        [
            (1, 10.0, "Kilnby", True, True, -2_000),
            (2, None, "Kilnby", True, True, None),
            (9, None, None, False, False, None),
        ],
    )


def test_cart_totals_include_duplicate_cart_records(report):
    carts = [order(1, 8, 3, (1, 2.0), (2, 1.0), None), order(1, 7, 2, (1, 2.0), seq=2)]
    carts.append(order(3, 1, 0))
    assert collect_rows(report("cart_totals", carts=carts)) == [
        (1, 7, at(days=2), 4, 2, 5, 4_000, 2)
    ]


@pytest.mark.parametrize(
    "name",
    ["cart_totals", "daily_orders", "product_abc_classes", "revenue_at_order_price"],
)
def test_revenue_excludes_only_overflowing_lines(report, name):
    result_df = report(name, carts=[order(1, 1, 0, (1, 1e16), (1, 3.0))])
    assert collect_rows(result_df.select("revenue_cents")) == [(3_000,)]


def test_rolling_week_uses_calendar_days_across_date_gaps(report):
    carts = [
        order(1, 1, 0, (1, 1.0)),
        order(2, 1, 6, (1, 2.0)),
        order(3, 2, 6, (2, 5.0)),
    ]
    carts += [
        order(4, None, 7, (1, 4.0)),
        order(5, 2, 30, (1, 8.0)),
        order(6, 3, None, (1, 9.0)),
    ]
    assert_same_rows(
        report("daily_orders", carts=carts),
        [
            (day(0), 1, 1, 1, 1, 1_000, 1_000, 1_000),
            (day(6), 2, 2, 1, 7, 2_000, 3_000, 3_000),
            (day(7), 1, 0, 0, 4, 4_000, 6_000, 7_000),
            (day(30), 1, 1, 0, 8, 8_000, 8_000, 15_000),
        ],
    )


def test_revenue_cube_distinguishes_null_values_from_subtotals(report):
    carts = [order(1, 1, 0, (1, 2.0), (2, 1.0)), order(2, 1, None, (9, 4.0))]
    assert_same_rows(
        report("revenue_cube", carts=carts).filter("level in (0, 3, 6, 7)"),
        [
            (0, "kitchen", "Budget", MARCH, 1, 1, 2, 2_000),
            (0, None, None, MARCH, 1, 1, 1, 0),
            (0, None, None, None, 1, 1, 4, 0),
            (3, "kitchen", None, None, 1, 1, 2, 2_000),
            (3, None, None, None, 2, 2, 5, 0),
            (6, None, None, MARCH, 2, 1, 3, 2_000),
            (6, None, None, None, 1, 1, 4, 0),
            (7, None, None, None, 3, 2, 7, 2_000),
        ],
    )


def test_city_normalization_trims_whitespace_but_keeps_separators(report):
    cities = ["Oslo", "\u3000OSLO\n", "\x1cOslo", " ", None]
    users = [user(i, i, address=address(city=city)) for i, city in enumerate(cities)]
    carts = [
        order(1, 0, 0, (1, 1.0)),
        order(1, 1, 0, (1, 2.0), seq=2),
        order(3, 99, 0, (1, 4.0)),
    ]
    expected_rows = [
        ("oslo", 2, 2, 1, 3, 3_000),
        ("\x1coslo", 1, 0, 0, 0, 0),
        (None, 2, 0, 0, 0, 0),
    ]
    assert_same_rows(
        report("revenue_by_city", carts=carts, raw_users=users), expected_rows
    )


def test_revenue_share_denominator_includes_products_outside_top_five(report):
    carts = [order(1, 1, 0, *((i, 1.0) for i in range(1, 7)))]
    top_products_df = report(
        "top_products_per_category",
        make_priced_products(1.0, 1.0, 1.0, 1.0, 1.0, 5.0),
        carts,
    )
    expected_rows = [(1, 6, 0.5), (2, 1, 0.1), (3, 2, 0.1), (4, 3, 0.1), (5, 4, 0.1)]
    assert_same_rows(
        top_products_df.select("position", "product_id", "revenue_share"), expected_rows
    )


def test_class_a_ends_at_exactly_eighty_percent_cumulative_share(report):
    carts = [order(1, 1, 0, *((i, 1.0) for i in range(1, 6)))]
    assert_same_rows(
        report(
            "product_abc_classes",
            make_priced_products(5.0, 40.0, 40.0, 15.0, -3.0),
            carts,
        ),
        [
            (2, 1, 4_000, 0.4, "A"),
            (3, 2, 4_000, 0.8, "A"),
            (4, 3, 1_500, 0.95, "B"),
            (1, 4, 500, 1.0, "C"),
        ],
    )


def test_lookback_window_includes_ninetieth_day(report):
    days = {1: 100, 2: 11, 3: 10, 4: None}
    carts = [order(i, 1, days[i], (i, 0.0)) for i in days]
    unordered_df = report("unordered_products", make_priced_products(*[1.0] * 5), carts)
    expected_rows = [
        (3, 1, False, at(days=10)),
        (4, 1, False, None),
        (5, 0, True, None),
    ]
    assert_same_rows(unordered_df.drop("title", "category", "price"), expected_rows)


def test_tied_buyers_get_equal_rfm_scores(report):
    carts = [
        order(1, 1, 0, (1, 1.0)),
        order(2, 2, 9, (1, 1.0)),
        order(3, 3, 9, (1, 1.0)),
    ]
    carts += [order(4, 4, 2, (1, 1.0)), order(5, 4, 4, (1, -3.0))]
    assert_same_rows(
        report("user_rfm_scores", carts=carts),
        [
            (1, 9, 1, 1_000, 1, 1, 2),
            (2, 0, 1, 1_000, 3, 1, 2),
            (3, 0, 1, 1_000, 3, 1, 2),
            (4, 5, 2, -2_000, 2, 4, 1),
        ],
    )


def test_cohort_retention_uses_calendar_months(report):
    orders = [(1, 30), (1, 31), (1, 32), (2, 0), (2, 306), (3, 31)]
    carts = [
        order(i, user_id, days, None)
        for i, (user_id, days) in enumerate(orders, start=1)
    ]
    expected_rows = [
        (MARCH, 0, 2, 2, 1.0),
        (MARCH, 1, 1, 2, 0.5),
        (MARCH, 10, 1, 2, 0.5),
    ]
    expected_rows.append((day(31), 0, 1, 1, 1.0))
    assert_same_rows(report("cohort_retention", carts=carts), expected_rows)


def test_median_of_two_reorder_intervals_is_their_mean(report):
    orders = [(1, 0, 1), (1, 0.5, 1), (1, 3, 1), (1, 11, 1), (2, 5, 1), (2, 6, 2)]
    carts = [
        order(i, user_id, days, (product_id, 1.0))
        for i, (user_id, days, product_id) in enumerate(orders, 1)
    ]
    expected_rows = [(1, 2, 1, 2, 5.5), (2, 1, 0, 0, None)]
    assert_same_rows(report("reorder_intervals", carts=carts), expected_rows)


def test_category_tier_matrix_uses_inclusive_upper_bounds(report):
    products = [
        *make_priced_products(20.0, 20.01, 100.0, 999.0),
        product(5, 5, price=999.01, **make_rating(3.0)),
    ]
    products.append(product(6, 6, category=" ", price=0.0, rating=None))
    expected_rows = [
        ("kitchen", 1, 1, 1, 1, 1, 5, 0.8, 3.8),
        ("", 0, 0, 0, 0, 1, 1, 0.0, None),
    ]
    assert_same_rows(report("category_tier_matrix", products), expected_rows)


def test_many_good_ratings_outrank_few_perfect_ratings(report):
    ratings = [(5.0, 10), (4.5, 200), (1.0, 40), (5.5, 99), (5.0, 0)]
    top_rated_df = report(
        "weighted_top_rated",
        [product(i, i, **make_rating(*r)) for i, r in enumerate(ratings)],
    )
    # The prior is the mean of all 250 ratings (990 / 250) with weight 50, contributing 198.
    expected_rows = [
        (1, 1, (900 + 198) / 250),
        (2, 0, (50 + 198) / 60),
        (3, 2, (40 + 198) / 90),
    ]
    assert_same_rows(top_rated_df.select("position", "id", "score"), expected_rows)


def test_duplicate_listing_detection_ignores_case_and_whitespace(report):
    titles = ["Tall Mug", " tall\xa0 MUG", "Tall Müg", "", ""]
    products = [
        product(i, i, title=t, category=None, price=9.0 - i)
        for i, t in enumerate(titles)
    ]
    duplicates_df = report(
        "duplicate_listings", [*products, product(9, 9, title="Tall Mug")]
    )
    assert_same_rows(duplicates_df, [(0, 0, 2, 9.0, 8.0), (1, 0, 2, 8.0, 8.0)])


def test_imputation_uses_category_lower_median_with_global_fallback(report):
    products = [
        *make_priced_products(10.0, 30.0, None),
        product(4, 4, price=60.0, category="toys", **make_rating(2.0)),
    ]
    products.append(product(5, 5, price=None, category=None, rating=None))
    assert_same_rows(
        report("fill_missing_values", products).filter("price_filled"),
        [
            (3, "kitchen", 10.0, 4.0, "Budget", True, True, False),
            (5, None, 30.0, 4.0, "Mid", True, True, True),
        ],
    )


def test_price_at_threshold_is_not_an_outlier(report):
    outliers_df = report(
        "price_outliers",
        make_priced_products(0.99, 1.0, 4.0, 5.0, 6.0, 7.0, 8.0, 32.0, 32.01),
    )
    expected_rows = [
        (1, "kitchen", 99, 400.0, 800.0, "low"),
        (9, "kitchen", 3_201, 400.0, 800.0, "high"),
    ]
    assert_same_rows(outliers_df, expected_rows)


def test_catalog_diff_ignores_differences_removed_by_cleaning(report):
    updates = [product(1, 1, price=10.001, title=" Mug 1 "), product(2, 3, price=60.0)]
    updates += [
        product(4, 2, price=25.0, category=""),
        product(3, 2, price=None, category=None),
    ]
    assert_same_rows(
        report("catalog_diff", product_updates=updates),
        [
            (2, "changed", "price,category", None, 25.0, None, "Mid"),
            (3, "added", None, None, 60.0, None, "Premium"),
        ],
    )


def test_reverted_price_starts_new_validity_period(report):
    price_changes = [(1, 10.0), (2, 99.0), (2, 30.0), (3, None), (4, 10.0)]
    updates = [
        product(i, 1, price=p, fetched_at=at(days=d))
        for i, (d, p) in enumerate(price_changes)
    ]
    assert_same_rows(
        report("product_price_history", product_updates=updates),
        [
            (1, 1, 10.0, "Budget", None, at(days=2), False),
            (1, 2, 30.0, "Mid", at(days=2), at(days=4), False),
            (1, 3, 10.0, "Budget", at(days=4), None, True),
        ],
    )


def test_product_validation_reports_all_rule_violations(report):
    products = [
        product(1, 1),
        product(2, 1, title=" ", price=0.004, **make_rating(5.1)),
    ]
    products.append(
        product(3, None, category=None, price=math.inf, **make_rating(math.nan))
    )
    row2_violations = [
        "repeated_id",
        "blank_title",
        "price_without_tier",
        "rating_out_of_range",
    ]
    row3_violations = [
        "missing_id",
        "blank_category",
        "missing_price",
        "missing_rating",
    ]
    expected_rows = [
        *((2, rule, 1) for rule in row2_violations),
        *((3, rule, None) for rule in row3_violations),
    ]
    assert_same_rows(report("validate_products", products), expected_rows)


def test_primary_key_check_distinguishes_duplicates_from_conflicts(report):
    products = [product(seq, 1, price=math.nan) for seq in (1, 5)] + [product(7, None)]
    users = [user(1, 1), user(2, 1, address=address(number=8)), user(3, 1), user(4, 2)]
    assert_same_rows(
        report("primary_key_check", products, raw_users=users),
        [
            ("products", 1, "repeat", 2, 1, 1, 5),
            ("products", None, "null_id", 1, 1, 7, 7),
            ("users", 1, "conflict", 3, 2, 1, 3),
        ],
    )


def test_orphan_references_exclude_null_keys_and_empty_carts(report):
    carts = [order(1, 5, 2, (9, 2.0), (9, None), None), order(2, None, None, (9, 1.0))]
    carts.append(order(3, 6, 0))
    ordered_at = at(days=2)
    expected_rows = [
        ("product", 9, 3, 2, 3, ordered_at, ordered_at),
        ("user", 5, 3, 1, 2, ordered_at, ordered_at),
    ]
    assert_same_rows(
        report("orphan_references", carts=carts, raw_users=[user(1, None)]),
        expected_rows,
    )


def test_duplicate_response_body_is_detected_across_days(report):
    responses = {1: ("[{},{}]", 500), 2: ("[]", 200), 3: ("[]", 200), 4: (None, None)}
    responses |= {5: ("<html>", 503), 6: ("[{", 200), 30: ("[{},{}]", 200)}
    pages = [
        page(i, "users", body, status=status) for i, (body, status) in responses.items()
    ]
    first_day_rows = [("ok", 1, 2), ("empty", 2, 0), ("no_response", 1, 0)]
    first_day_rows += [("http_error", 1, 0), ("unreadable", 1, 0)]
    expected_rows = [
        *((MARCH, *row) for row in first_day_rows),
        (day(1), "repeat", 1, 2),
    ]
    assert_same_rows(
        report("fetch_error_report", api_pages=pages).drop("endpoint"), expected_rows
    )


def test_late_arrival_buckets_include_boundary_values(report):
    delay_hours = [-1, 0, 1, 2, 24, 168, 169]
    carts = [
        order(i, 1, 1, fetched_at=at(days=1, hours=delay))
        for i, delay in enumerate(delay_hours)
    ]
    result_df = report("late_arrivals", carts=[*carts, order(9, 1, None)])
    assert collect_rows(result_df) == [(MARCH, 7, 1, 2, 2, 1, 1, 8)]


def test_volume_anomalies_flag_missing_days_and_more_than_double_baseline(report):
    lines_per_day = {0: 6, 7: 6, 14: 6, 21: 6, 28: 12, 35: 13, 43: 1}
    carts = [
        order(days, 1, days, *[(1, 1.0)] * n_lines)
        for days, n_lines in lines_per_day.items()
    ]
    expected_rows = [(day(35), 13, 6.0, "high"), (day(42), 0, 9.0, "low")]
    assert_same_rows(report("volume_anomalies", carts=carts), expected_rows)


def test_price_change_on_last_day_has_empty_post_change_window(report):
    price_changes = {10: 11.0, 40: 12.0}
    updates = [
        product(d, 1, price=price, fetched_at=at(days=d))
        for d, price in price_changes.items()
    ]
    units_by_day = {0: 1.0, 10: 2.0, 38: 4.0, 39: 8.0, 40: 16.0}
    carts = [order(days, 1, days, (1, n)) for days, n in units_by_day.items()]
    carts.append(cart(99, 99, (1, 1.0), date="1970-01-01T00:00:00Z"))
    expected_rows = [
        (1, day(10), 10.0, 11.0, 1, 4, 10, 28),
        (1, day(40), 11.0, 12.0, 12, 0, 28, 0),
    ]
    assert_same_rows(
        report("price_change_effect", carts=carts, product_updates=updates),
        expected_rows,
    )


def test_edits_to_existing_carts_are_counted_per_product(report):
    carts = [cart(1, 1, (1, 1.0), (2, 5.0), (3, 2.0), (5, 1.0))]
    edits = [
        cart(1, 1, (1, 3.0), (2, 4.0), (4, 6.0), (5, 1.0), version=1),
        cart(2, 2, (1, 9.0)),
    ]
    expected_rows = [
        (1, 0, 0, 1, 0, 2),
        (2, 0, 0, 0, 1, -1),
        (3, 0, 1, 0, 0, -2),
        (4, 1, 0, 0, 0, 6),
    ]
    assert_same_rows(
        report("edited_products", carts=carts, cart_updates=edits), expected_rows
    )


def test_city_history_ignores_case_and_whitespace_changes(report):
    addresses = [address(city=city) for city in (" KILNBY", None, "Oslo")]
    updates = [
        user(i, 1, address=addr, fetched_at=at(days=i))
        for i, addr in enumerate(addresses)
    ]
    history_df = report(
        "user_city_history", raw_users=[user(1, 1)], user_updates=updates
    )
    expected_rows = [
        (1, 1, "kilnby", None, at(days=2), False),
        (1, 2, "oslo", at(days=2), None, True),
    ]
    assert_same_rows(history_df, expected_rows)


def test_dashboard_backfill_is_point_in_time_correct(report):
    def make_fetched_at(days):
        return {"fetched_at": at(days=days)}

    edit = cart(1, 1, None, version=2, **make_fetched_at(2))
    stale_edit = cart(2, 1, *[None] * 5, version=1, **make_fetched_at(3))
    prices = {2: 2e200, 5: 0.5}
    history_df = report(
        "backfill_dashboard_history",
        carts=[cart(1, 1, None, None, None), cart(2, None, None, **make_fetched_at(5))],
        cart_updates=[edit, stale_edit],
        product_updates=[
            product(d, 3, price=price, **make_fetched_at(d))
            for d, price in prices.items()
        ],
        raw_users=[user(1, 1)],
        user_updates=[user(1, 1), user(2, 2, **make_fetched_at(3))],
    )
    assert_same_rows(
        history_df,
        [
            (day(0), 2, 3, 1, 10.0),
            (day(2), 3, 1, 1, 1e200),
            (day(3), 3, 1, 2, 1e200),
            (day(5), 3, 1, 2, 5.25),
        ],
    )
