"""Test that Bloom filters keep every matching row and drop nearly all others before the shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillworks.llm.screening import filter_by_bloom, sparse_lookup


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = filter_by_bloom(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), "id"
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 100_000
        and filtered_df.count() < 100_100
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_lookup_matches_regular_join(either_spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 > 0, F.col("id"))
    left_df = either_spark.range(3_000).select(join_key.alias("key"), "id")
    lookup_df = either_spark.range(0, 3_000, 7).selectExpr("id as key", "-id as value")
    assert_same_rows(
        sparse_lookup(left_df, lookup_df, "key", how),
        left_df.join(lookup_df, "key", how),
    )
