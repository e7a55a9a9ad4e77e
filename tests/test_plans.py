"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from threading import current_thread, main_thread

import pytest
from pyspark.sql import functions as F

from tillworks.menu import discover_queries
from tillworks.operators import joins
from tillworks.operators.ranking import top_k_per_group
from tillworks.plans.cleaning.rules import clean_carts
from tillworks.plans.sales import revenue
from tillworks.sources.locations import read_pages
from tillworks.sources.pages import parse_page_records, read_records


@pytest.fixture
def plan_of(spark, shops, capsys):
    def explain(query):
        query = (
            discover_queries()[query](spark, shops["small"])
            if isinstance(query, str)
            else query
        )
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return " ".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))


@pytest.mark.parametrize("name", ["clean_carts", "clean_users", "decode_nested"])
def test_row_wise_cleaning_avoids_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan and "Python" not in plan


def test_products_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of("clean_products")
    assert plan.count(") Exchange") == 1 and "partial_min_by" in plan


@pytest.mark.parametrize("name", ["kpi_summary", "join_product_titles", "clean_users"])
def test_unused_columns_are_pruned(plan_of, name):
    scanned_columns = get_scanned_columns(plan_of(name))
    assert not any(
        column in scanned_columns
        for column in ("description", "date", "password", "street")
    )


def test_endpoint_filter_is_pushed_down_and_pages_are_parsed_once(
    spark, shops, plan_of
):
    plan = plan_of(
        clean_carts(read_records(read_pages(spark, shops["small"]), "carts"))
    )
    assert "EqualTo(endpoint,carts)" in plan and "Exchange" not in plan
    assert (
        plan.count("from_json(StructField(held")
        == plan.count("from_json(ArrayType")
        == 1
    )


@pytest.mark.parametrize("new_fields", [False, True])
def test_body_is_parsed_once_with_or_without_new_fields(
    spark, shops, plan_of, new_fields
):
    records = parse_page_records(
        F.col("body"), "users", new_fields=new_fields, passwords=False
    )
    plan = plan_of(read_pages(spark, shops["small"]).select(records.alias("records")))
    assert plan.count("from_json(StructField(held") == 1


@pytest.mark.parametrize("name", ["daily_orders", "revenue_by_city"])
def test_distinct_counts_reuse_single_cart_aggregation(plan_of, name):
    plan = plan_of(name)
    assert "Expand" not in plan and "raw_carts" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_cart_value_quantiles",
        "segment_users",
        "user_rfm_scores",
        "cart_totals",
    ],
)
def test_price_lookup_has_bounded_partition_sizes(
    spark_at_scale, shops, monkeypatch, name
):
    partition_sizes = []

    def lookup_spy(*args, **kwargs):
        priced_df = joins.lookup(*args, **kwargs)
        if current_thread() is main_thread():
            partition_sizes.extend(
                n
                for _, n in priced_df.groupBy(F.spark_partition_id()).count().collect()
            )
        return priced_df

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(revenue, "lookup", lookup_spy)
    discover_queries()[name](spark_at_scale, shops["small"])
    assert sum(partition_sizes) > 3_000 and max(partition_sizes) < 800


def test_cart_lines_are_counted_without_explode(plan_of):
    assert "Generate" not in plan_of("kpi_summary")


def test_pages_partitioned_by_endpoint_use_partition_pruning(
    spark, shops, tmp_path, plan_of
):
    pages_df = read_pages(spark, shops["small"])
    pages_df.write.partitionBy("endpoint").parquet(f"{tmp_path}/api_pages.parquet")
    plan = plan_of(read_records(read_pages(spark, str(tmp_path)), "users"))
    assert re.search(r"PartitionFilters: .*endpoint#\d+ = users", plan)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", F.col("id") % 3)
    assert "row_number(), 5, Partial" in plan_of(
        top_k_per_group(df, ["group"], ["id"], 5)
    )
