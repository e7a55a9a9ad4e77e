"""Skew-aware joins from a large fact table to a dimension table with one row per key."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, lt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillworks.functions.numbers import total
from tillworks.operators.frequent import estimate_counts
from tillworks.operators.lineage import pin, pin_with_metrics
from tillworks.session import shuffle_partitions

# Each salt bucket of a hot key is a quarter of a shuffle partition, to keep partitions balanced.
SALT_BUCKETS_PER_PARTITION = 4

# Minimum salt bucket size as a fraction of all rows, which bounds the size of the hot key table.
MIN_SALT_BUCKET_SHARE = 1e-4

# Spark sizes tasks by compressed bytes. Narrow rows need over ten times that in memory when a task
# sorts them for a join and then starts aggregating, so large joins are sized by row count.
ROWS_PER_TASK = 500_000

SALT = "_salt"

FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 16


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    *,
    max_rows: int | None = None,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that is unique on ``key``. Null keys never match.

    The dimension's size is measured first, unless the caller passes ``max_rows``, a known upper
    bound valid only for all-numeric dimensions. If it fits the broadcast threshold, the facts are
    not shuffled. Otherwise each hot key is salted in proportion to its row count. Detecting hot
    keys scans the facts, or ``keyed_like``, a cheaper table with the same key distribution.
    """
    if max_rows is None:
        dimension, can_broadcast = pin_and_check_broadcast(dimension, dimension.columns)
    else:
        can_broadcast = fits_broadcast(
            facts.sparkSession, max_rows, len(dimension.columns)
        )
    if can_broadcast:
        return facts.join(F.broadcast(dimension), key, how)
    return salted_lookup(facts, dimension, key, how, keyed_like=keyed_like)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    *,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``lookup`` against a dimension known to be too large to broadcast.

    The task count scales with the facts, so each task joins at most about ``ROWS_PER_TASK`` rows.
    """
    spark = facts.sparkSession
    keys_df = facts if keyed_like is None else keyed_like
    n_partitions = shuffle_partitions(spark)
    hot_keys, n_rows = find_hot_keys(keys_df, key, n_partitions)
    n_tasks = estimate_task_count(spark, n_rows)
    if n_tasks and n_tasks > SALT_BUCKETS_PER_PARTITION * n_partitions:
        # A single salt bucket would exceed the per-task row limit, so use smaller buckets.
        hot_keys, _ = find_hot_keys(keys_df, key, n_tasks)
    salted_facts = salt_hot_keys(facts, key, hot_keys)
    if n_tasks:
        salted_facts = salted_facts.repartition(n_tasks, key, SALT)
    return _salted_join(salted_facts, dimension, key, hot_keys, how)


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str, max_rows: int, n_fields: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner ``lookup`` for joining the same facts to successive numeric dimensions.

    If the dimensions are too large to broadcast, the facts are salted and partitioned only once.
    """
    if fits_broadcast(facts.sparkSession, max_rows, n_fields):
        yield lambda dimension: facts.join(F.broadcast(dimension), key)
        return
    n_partitions = shuffle_partitions(facts.sparkSession)
    hot_keys, _ = find_hot_keys(facts, key, n_partitions)
    salted_facts = salt_hot_keys(facts, key, hot_keys).repartition(
        n_partitions, key, SALT
    )
    salted_facts = salted_facts.sortWithinPartitions(key, SALT).persist()
    try:
        yield lambda dimension: _salted_join(
            salted_facts, dimension, key, hot_keys, "inner"
        )
    finally:
        salted_facts.unpersist()


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    less: Sequence[tuple[Column, Column]] = (),
    tile_size: int = 2_000,
) -> DataFrame:
    """Inner join two tables whose join key may be skewed on both sides.

    On each side, a key's rows are split into tiles of about ``tile_size`` rows, and each pair of
    tiles gets its own shuffle key. Both sides are read twice.

    ``less`` lists additional join conditions as (left, right) pairs requiring left < right. Hot key
    rows that fail a condition even against the other side's min or max are pruned before the join.
    """
    left_exprs = [lhs for lhs, _ in less]
    right_exprs = [rhs for _, rhs in less]
    min_cols, max_cols = (
        [f"{name}{i}" for i in range(len(less))] for name in ("_least", "_most")
    )
    both_sides = left.select(key, F.lit(True), *left_exprs).toDF(key, "left", *min_cols)
    both_sides = both_sides.unionByName(
        right.select(key, F.lit(False), *right_exprs).toDF(key, "left", *max_cols),
        allowMissingColumns=True,
    )
    grids = both_sides.groupBy(key).agg(
        F.ceil(F.count_if("left") / tile_size).alias("_rows"),
        F.ceil(F.count_if(~F.col("left")) / tile_size).alias("_columns"),
        *(F.min(name).alias(name) for name in min_cols),
        *(F.max(name).alias(name) for name in max_cols),
    )
    grids, metrics = pin_with_metrics(
        grids.filter("_rows > 1 OR _columns > 1"), n_hot=F.count("*")
    )
    if not metrics["n_hot"]:
        return left.join(right, key).filter(_all_less_than(left_exprs, right_exprs))

    def assign_tiles(
        df: DataFrame, split_axis: str, copy_axis: str, may_match: Column
    ) -> DataFrame:
        n_tiles, n_copies = (
            F.coalesce(f"{axis}s", F.lit(1)) for axis in (split_axis, copy_axis)
        )
        return (
            lookup(df, grids, key)
            .filter(F.isnull("_rows") | ((n_copies > 0) & may_match))
            .select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), n_tiles).alias(split_axis),
                F.explode(F.sequence(F.lit(0), n_copies - 1)).alias(copy_axis),
            )
            .repartition(shuffle_partitions(df.sparkSession), key, "_row", "_column")
        )

    left_tiles = assign_tiles(
        left, "_row", "_column", _all_less_than(left_exprs, map(F.col, max_cols))
    )
    right_tiles = assign_tiles(
        right, "_column", "_row", _all_less_than(map(F.col, min_cols), right_exprs)
    )
    joined = left_tiles.join(right_tiles.hint("merge"), [key, "_row", "_column"]).drop(
        "_row", "_column"
    )
    return joined.filter(_all_less_than(left_exprs, right_exprs))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the measured size is within the threshold."""
    rows, can_broadcast = pin_and_check_broadcast(rows, rows.columns)
    return F.broadcast(rows) if can_broadcast else rows


def pin_and_check_broadcast(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Checkpoint ``rows`` and report whether the given columns are small enough to broadcast."""
    text_bytes = F.lit(0).cast("long")
    for name in columns:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, StringType | BinaryType):
            text_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif isinstance(data_type, StructType | ArrayType | MapType):
            text_bytes += F.coalesce(F.octet_length(F.to_json(name)), F.lit(0))
    rows, metrics = pin_with_metrics(
        rows, n_rows=F.count("*"), text_bytes=total(text_bytes)
    )
    return rows, fits_broadcast(rows.sparkSession, n_fields=len(columns), **metrics)


def fits_broadcast(
    spark: SparkSession, n_rows: int, n_fields: int, text_bytes: int = 0
) -> bool:
    """Whether a table of this size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = n_rows * (ROW_OVERHEAD_BYTES + FIELD_BYTES * n_fields) + text_bytes
    return (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a task count that respects ``ROWS_PER_TASK``, or None if Spark's default does."""
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    n_partitions = shuffle_partitions(spark)
    if n_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(n_tasks, n_partitions)


def find_hot_keys(
    facts: DataFrame, key: str, n_partitions: int
) -> tuple[DataFrame, int]:
    """Return the hash and salt bucket count of each key, including null, that exceeds one bucket.

    The underlying sketch has a fixed size, so the result is bounded and safe to broadcast.
    Also returns the row count of ``facts``, computed in the same pass.
    """
    bucket_share = max(
        1 / (SALT_BUCKETS_PER_PARTITION * n_partitions), MIN_SALT_BUCKET_SHARE
    )
    counts = estimate_counts(facts, F.xxhash64(key), error=bucket_share / 2)
    counts, metrics = pin_with_metrics(counts, n_rows=F.max("total"))
    hot_counts = counts.filter(F.col("count") >= F.col("total") * bucket_share)
    n_buckets = F.ceil(F.col("count") / F.col("total") / bucket_share).cast("int")
    hot_keys = hot_counts.select(
        F.col("value").alias("_hash"), n_buckets.alias("_pieces")
    )
    return F.broadcast(hot_keys), metrics["n_rows"] or 0


def salt_hot_keys(
    facts: DataFrame, key: str, hot: DataFrame, by: str | None = None
) -> DataFrame:
    """Add a salt column that splits each hot key into buckets and is 0 for all other keys.

    The salt hashes the row and its input partition ID. This separates identical rows from different
    partitions while staying deterministic on task retry. Rows with the same non-null value in the
    ``by`` column go to the same bucket.
    """
    # Spark cannot hash maps or variants, so cast columns that contain them to strings.
    hash_cols = (
        F.col(name).cast("string") if "map<" in dtype or "variant" in dtype else name
        for name, dtype in facts.dtypes
    )
    salt_hash = F.hash(F.spark_partition_id(), *hash_cols)
    if by is not None:
        salt_hash = F.when(F.isnull(by), salt_hash).otherwise(F.hash(by))
    return _with_salt(facts, key, hot, lambda n_buckets: F.pmod(salt_hash, n_buckets))


def _all_less_than(
    left_exprs: Iterable[Column], right_exprs: Iterable[Column]
) -> Column:
    return reduce(and_, map(lt, left_exprs, right_exprs), F.lit(True))


def _salted_join(
    salted_facts: DataFrame, dimension: DataFrame, key: str, hot: DataFrame, how: str
) -> DataFrame:
    """Join salted facts to the dimension, replicating its hot key rows once per salt bucket."""
    salted_dimension = _with_salt(
        dimension,
        key,
        hot,
        lambda n_buckets: F.explode(F.sequence(F.lit(0), n_buckets - 1)),
    )
    return salted_facts.join(salted_dimension, [key, SALT], how).drop(SALT)


def _with_salt(
    rows: DataFrame, key: str, hot: DataFrame, salt_func: Callable[[Column], Column]
) -> DataFrame:
    joined = rows.join(hot, F.xxhash64(key) == F.col("_hash"), "left")
    return joined.select(
        *rows.columns, salt_func(F.coalesce("_pieces", F.lit(1))).alias(SALT)
    )
