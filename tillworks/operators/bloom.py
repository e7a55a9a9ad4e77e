"""Bloom filtering to split a table into candidate join matches and the rest without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 16-byte rows in a Bloom filter, regardless of key count.
NUM_BLOCKS = 1 << 21

BITS_PER_KEY = 3


def filter_by_bloom(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    Uses a blocked Bloom filter. The false positive rate is about 1% at ten million keys and rises
    beyond that; there are no false negatives.
    """
    return _probe_bloom_filter(df, keys_df, key, "left_semi")


def exclude_by_bloom(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the complement of ``filter_by_bloom``. No returned ``key`` is in ``keys_df``."""
    return _probe_bloom_filter(df, keys_df, key, "left_anti")


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    block, mask = _get_block_and_mask(F.xxhash64(key))
    bloom_filter = keys_df.groupBy(block.alias("_slot")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block == F.col("_slot")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _get_block_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the block index from the hash's low bits and the bit mask from its high bits."""
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return key_hash.bitwiseAND(NUM_BLOCKS - 1), mask
