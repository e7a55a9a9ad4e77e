"""Joins that shuffle only the rows that may have a match.

Most lookup tables match only a small part of a corpus. Prefiltering documents with a Bloom filter
on the join keys avoids shuffling the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.bloom import filter_by_bloom, exclude_by_bloom
from tillworks.operators.joins import pin_and_check_broadcast, salted_lookup


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left- or inner-join a lookup table with few rows per key and no match for most of ``df``.

    The lookup table is broadcast if its measured size is within the session's threshold. Otherwise,
    only rows that pass its Bloom filter are shuffled, with hot keys salted.
    """
    lookup_df, can_broadcast = pin_and_check_broadcast(lookup_df, lookup_df.columns)
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), key, how)
    joined = salted_lookup(
        filter_by_bloom(df, lookup_df, key), lookup_df.hint("merge"), key, how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        exclude_by_bloom(df, lookup_df, key), allowMissingColumns=True
    )
