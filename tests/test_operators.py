"""Tests comparing DataFrame operators with brute-force results, for small tables and at scale."""

import random
import statistics
from itertools import accumulate
from threading import current_thread, main_thread

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.landing import table
from tillworks.operators import joins, ranking
from tillworks.operators.correlation import rank_correlation
from tillworks.operators.dedup import first_per_key, last_per_key
from tillworks.operators.grouping import aggregate_by_key
from tillworks.operators.joins import lookup, pin_and_check_broadcast, tiled_join
from tillworks.operators.merge import merge_changes


def test_first_and_last_per_key_return_whole_rows(spark):
    rows = [(1, 2, 0, "b"), (1, None, 9, None), (None, 1, 1, "x"), (None, 1, 2, None)]
    rows = table(
        spark, "key long, major long, minor long, value string", rows
    ).repartition(3)
    order_by = ["major", "minor"]
    assert_same_rows(
        first_per_key(rows, ["key"], order_by), [(1, None, 9, None), (None, 1, 1, "x")]
    )
    assert_same_rows(
        last_per_key(rows, ["key"], order_by), [(1, 2, 0, "b"), (None, 1, 2, None)]
    )


def test_lookup_matches_plain_join_for_hot_cold_null_and_unmatched_keys(either_spark):
    keys = [1] * 1_000 + [None] * 50 + list(range(2_000))
    fact_df = table(
        either_spark, "key long, n long", [(key, n) for n, key in enumerate(keys)]
    )
    names = {key: str(key) for key in range(1, 2_000, 2)}
    dim_df = table(
        either_spark, "key long, name string", [*names.items(), (None, "nobody")]
    )
    expected_rows = [(key, n, names.get(key)) for n, key in enumerate(keys)]
    assert_same_rows(lookup(fact_df, dim_df, "key"), expected_rows)
    unmatched_rows = [(key, n) for key, n, name in expected_rows if name is None]
    assert_same_rows(lookup(fact_df, dim_df, "key", "left_anti"), unmatched_rows)


def test_lookup_spreads_identical_hot_key_rows_across_partitions(many_tasks):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    fact_df = many_tasks.range(30_000, numPartitions=60).select(key.alias("key"))
    joined_df = lookup(fact_df, many_tasks.range(30_000).toDF("key"), "key")
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2.5 * 30_000 / 24


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, null, id % 1000)"])
def test_lookup_bounds_partition_size_for_large_fact_tables(spark_at_scale, key):
    fact_df = spark_at_scale.range(2_400_000).selectExpr(f"{key} as key")
    joined_df = lookup(
        fact_df, spark_at_scale.range(1_000).selectExpr("id as key", "id"), "key"
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_400_000 and max(partition_sizes) < 750_000


def test_lookup_splits_hot_keys_further_at_high_partition_counts(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1_000)
    fact_df = spark_at_scale.range(60_000).selectExpr(
        "if(id % 14 = 0, 0, id) as key", "id"
    )
    joined_df = lookup(
        fact_df, spark_at_scale.range(60_000).toDF("key"), "key", "inner"
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2_000


@pytest.mark.parametrize("hot_key", ["0", "null"])
@pytest.mark.parametrize("value", ["id % 1001", "if(id % 30 = 0, id % 1001, null)"])
def test_hot_key_is_aggregated_exactly_across_partitions(
    spark, monkeypatch, hot_key, value
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1_000)
    key = f"if(id % 2 = 0, {hot_key}, id div 10)"
    df = spark.range(20_000).selectExpr(f"{key} as key", f"{value} as value", "id")
    expected_df = df.groupBy("key").agg(
        F.count_distinct("value"), F.min("id"), F.sum("id")
    )
    partition_sizes = []
    original_group_by = type(df).groupBy

    def group_by_spy(input_df, *keys):
        if current_thread() is main_thread() and "key" in input_df.columns:
            partition_sizes.extend(
                n
                for _, n in original_group_by(input_df, F.spark_partition_id())
                .count()
                .collect()
            )
        return original_group_by(input_df, *keys)

    monkeypatch.setattr(type(df), "groupBy", group_by_spy)
    actual_df = aggregate_by_key(
        df, "key", "value", keyed_like=df, low=(F.min, "id"), sum=(F.sum, "id")
    )
    assert sum(partition_sizes) >= 20_000 and max(partition_sizes) < 2_500
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_tiled_join_balances_partitions_when_both_sides_are_skewed(many_tasks):
    def make_skewed_df(name):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        return many_tasks.range(1_500).select(key.alias("key"), F.col("id").alias(name))

    joined_df = tiled_join(
        make_skewed_df("a"), make_skewed_df("b"), "key", tile_size=25
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 500 * 500 + 1_000
    assert max(partition_sizes) < 2.5 * sum(partition_sizes) / 24


def test_tiled_join_with_inequalities_matches_brute_force(spark_at_scale):
    rng = random.Random(5)
    keys = [0] * 60 + [1] * 20 + [2, 2, 3, None]
    values = [None, *range(6)]
    left_rows, right_rows = (
        [(key, *rng.choices(values, k=2)) for key in keys] for _ in range(2)
    )
    joined_df = tiled_join(
        table(spark_at_scale, "key long, a long, b long", left_rows),
        table(spark_at_scale, "key long, c long, d long", right_rows),
        "key",
        less=[(F.col("a"), F.col("c")), (-F.col("b"), -F.col("d"))],
        tile_size=10,
    )
    expected_rows = [
        (key, a, b, c, d)
        for key, a, b in left_rows
        for right_key, c, d in right_rows
        if None not in (key, a, b, c, d) and key == right_key and a < c and b > d
    ]
    assert_same_rows(joined_df, expected_rows)


def test_tiled_join_prunes_hot_key_rows_that_cannot_match(spark):
    # Without pruning, this join would need 10**12 comparisons.
    def make_single_key_df(name, start):
        return spark.range(start, start + 10**6).selectExpr("0 AS key", f"id AS {name}")

    joined_df = tiled_join(
        make_single_key_df("a", 10**6 - 2),
        make_single_key_df("b", 0),
        "key",
        less=[(F.col("a"), F.col("b"))],
    )
    assert_same_rows(joined_df, [(0, 10**6 - 2, 10**6 - 1)])


def test_broadcast_size_check_includes_string_data(spark):
    wide_df = spark.range(20).withColumn(
        "text", F.array(F.repeat(F.lit("x"), 1_000_000))
    )
    assert pin_and_check_broadcast(wide_df, ["id"])[1]
    assert not pin_and_check_broadcast(wide_df, ["id", "text"])[1]


def test_positions_and_running_totals_continue_across_partitions(either_spark):
    values = random.Random(1).sample(range(-500, 500), 400)
    df = table(either_spark, "value long", [(value,) for value in values])
    values.sort(reverse=True)
    order_by = [F.desc("value")]
    assert collect_rows(ranking.with_position(df, order_by)) == list(
        enumerate(values, start=1)
    )
    running_totals_df = ranking.with_running_totals(df, order_by, so_far=F.col("value"))
    assert_same_rows(running_totals_df, zip(values, accumulate(values), strict=True))


def test_quantiles_are_exact_for_skewed_small_and_null_groups(either_spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randrange(40) for _ in range(502)],
        "pair": [1, 10],
        None: [3, 3, 8],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    ranks_df = ranking.value_ranks(
        table(either_spark, "g string, v long", rows), ["g"], "v"
    )
    actual_df = ranks_df.groupBy("g").agg(
        ranking.lower_median("v"), ranking.quantile("v", 0.75)
    )
    expected_rows = [
        (
            group,
            statistics.median_low(values),
            statistics.quantiles(values, method="inclusive")[2],
        )
        for group, values in groups.items()
    ]
    assert_same_rows(actual_df, expected_rows)


def test_rank_correlation_averages_tied_ranks_and_is_null_for_constants(spark):
    rows = [("up", 1, 5), ("up", 2, 50), ("up", 9, 51), ("flat", 1, 7), ("flat", 2, 7)]
    rows += [("tied", 1, 1), ("tied", 1, 2), ("tied", 2, 3)]
    actual_df = rank_correlation(
        table(spark, "g string, x long, y long", rows), "g", "x", "y"
    )
    tied_correlation = statistics.correlation([1.5, 1.5, 3], [1, 2, 3])
    assert_same_rows(
        actual_df, [("up", 1.0), ("flat", None), ("tied", tied_correlation)]
    )


def test_merge_combines_changed_keys_and_preserves_unchanged_rows(either_spark):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    target_df = table(either_spark, "key long, n long", [(1, 1), (2, 2), (None, 3)])
    changes_df = table(
        either_spark, "key long, n long", [(2, 10), (2, 10), (None, 5), (4, 4)]
    )
    expected_rows = [(1, 1), (2, 22), (None, 8), (4, 4)]
    assert_same_rows(
        merge_changes(target_df, changes_df, ["key"], sum_by_key), expected_rows
    )
