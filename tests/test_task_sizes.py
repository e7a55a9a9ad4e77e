"""Cart and buyer reports scale their partition count with the input without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillworks.operators import joins
from tillworks.plans.customers.scores import summarize_buyers, user_rfm_scores
from tillworks.plans.estimates.sketches import approx_cart_value_quantiles
from tillworks.plans.models.buyers import segment_users
from tillworks.plans.sales.orders import cart_totals

N_LINES = 6_000
LINES_PER_TASK = 500


@pytest.fixture
def products(either_spark):
    return either_spark.range(200).selectExpr(
        "id", "if(id % 9 = 0, null, id / 4) as price"
    )


@pytest.fixture
def lines(either_spark):
    """Line items, three per cart, skewed so that one user has a quarter of the carts."""
    return either_spark.range(N_LINES, numPartitions=2).selectExpr(
        "if(id % 101 = 0, null, id div 3) as cart_id",
        "if(id % 103 = 0, null, if(id % 12 < 3, 0, id div 6)) as user_id",
        "if(id % 107 = 0, null, timestamp_seconds(1700000000 + id * 2000)) as date",
        "if(id % 109 = 0, null, id div 2 % 211) as product_id",
        "if(id % 113 = 0, null, id % 5 - 1) as quantity",
    )


def max_partition_total(df, column):
    return max(
        n for _, n in df.groupBy(F.spark_partition_id()).agg(F.sum(column)).collect()
    )


def test_cart_value_quantiles_use_bounded_partitions(products, lines, monkeypatch):
    expected_rows = approx_cart_value_quantiles(cart_totals(products, lines)).toArrow()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", LINES_PER_TASK)
    carts = cart_totals(products, lines)
    assert max_partition_total(carts, "n_lines") < 2 * LINES_PER_TASK
    assert_same_rows(approx_cart_value_quantiles(carts), expected_rows)


def test_user_segmentation_uses_bounded_partitions(products, lines, monkeypatch):
    expected_rows = summarize_buyers(products, lines).toArrow()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", LINES_PER_TASK)
    buyers = summarize_buyers(products, lines)
    assert (
        max_partition_total(buyers, F.lit(1))
        < 2 * len(expected_rows) * LINES_PER_TASK / N_LINES
    )
    segmented = segment_users(buyers).toArrow()
    assert set(segmented["segment"].to_pylist()) == {1, 2, 3, 4, 5}
    assert_same_rows(segmented.drop_columns("segment"), expected_rows)


def test_rfm_scores_use_bounded_partitions(products, lines, monkeypatch):
    expected_rows = user_rfm_scores(products, lines).toArrow()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", LINES_PER_TASK)
    scores = user_rfm_scores(products, lines)
    assert (
        max_partition_total(scores, F.lit(1))
        < 2 * len(expected_rows) * LINES_PER_TASK / N_LINES
    )
    assert_same_rows(scores, expected_rows)


def test_cart_totals_use_bounded_partitions_with_skewed_cart_id(
    products, lines, monkeypatch
):
    lines = lines.withColumn("cart_id", F.expr("if(cart_id % 3 = 0, 0, cart_id)"))
    expected_rows = cart_totals(products, lines).toArrow()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", LINES_PER_TASK)
    carts = cart_totals(products, lines)
    assert (
        max_partition_total(carts, F.lit(1))
        < 2 * len(expected_rows) * LINES_PER_TASK / N_LINES
    )
    assert_same_rows(carts, expected_rows)
