"""Test that queries with reference SQL return exactly the same columns, types and rows."""

import pytest

from tests.cases import on
from tests.compare import collect_rows


@on(["clean_products", "clean_carts", "clean_users", "stamp_loaded_at"], "awkward")
def test_all_rows_share_one_load_timestamp(result):
    (loaded_at,) = set(result["loaded_at"].to_pylist())
    assert loaded_at is not None


@on(["order_quantities", "product_listing", "top_rated_products"], "small", "awkward")
def test_ranked_reports_are_sorted_by_position(result):
    assert collect_rows(result.select(["position"])) == [
        (i + 1,) for i in range(result.num_rows)
    ]
