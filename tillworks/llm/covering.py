"""Link 64-bit fingerprints that differ in few bits, by anchor points.

After Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman, "Anchor-Points Algorithms for
Hamming and Edit Distances Using MapReduce" (ICDT 2014). The anchors are the words of a covering
code: every value has a *home* anchor within the covering radius. Each value is sent to all anchors
within that radius plus the threshold, so it meets every near value at that value's home.

The code is the perfect Hamming code of length 31, with 2**26 anchors and radius 1, applied to each
half of a fingerprint. Near fingerprints are within half the threshold in one half. For three bits
that makes 32 copies of a fingerprint, where a code over all 64 bits at once would need thousands.
"""

import operator
import random
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import create_literal_table
from tillworks.llm.screening import sparse_lookup
from tillworks.operators.lineage import store, store_measured

CODE_LENGTH = 31
COVERING_RADIUS = 1
HALF_BIT_OFFSETS = (0, 32)

EDGE_SCHEMA = "a long, b long"


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 2_000
) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints just as all near pairs would.

    Each task sends a spanning forest of the pairs that it finds, never the pairs themselves.
    Anchors with more than ``max_bucket`` copies are divided until none has, and no pair is lost.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_bucket(batches):
            pairs = _find_near_pairs(
                *(column.to_numpy() for column in buckets.columns), max_distance
            )
            yield pa.record_batch(
                list(_build_spanning_forest(*pairs)), names=["a", "b"]
            )

    return (
        _replicate_to_bounded_buckets(fingerprints, max_distance, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket", F.desc("home"))
        .mapInArrow(compare, EDGE_SCHEMA)
    )


def find_near_duplicate_edges_native(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 2_000
) -> DataFrame:
    """Like ``near_links``, by built-in expressions alone.

    At its home, a fingerprint is linked to its smaller neighbours. It skips those that are near one
    it has taken, since links among smaller fingerprints connect these already.
    """

    def near(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)) <= max_distance

    def take(taken: Column, value: Column) -> Column:
        reached = F.exists(taken, lambda other: near(other, value))
        return F.when(reached, taken).otherwise(F.concat(taken, F.array(value)))

    buckets = (
        _replicate_to_bounded_buckets(fingerprints, max_distance, max_bucket)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.collect_list(F.when(F.col("home"), F.col("fingerprint"))).alias("hosts"),
        )
    )

    def links(host: Column) -> Column:
        smaller = F.filter("members", lambda value: (value < host) & near(value, host))
        taken = F.aggregate(F.sort_array(smaller), F.array().cast("array<long>"), take)
        return F.transform(
            taken, lambda value: F.struct(value.alias("a"), host.alias("b"))
        )

    found = F.inline(F.flatten(F.transform("hosts", links)))
    return buckets.filter(F.size("members") > 1).select(found)


def replicate_to_anchor_buckets(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Each anchor's ``bucket`` with each ``fingerprint`` in its reach, and if that is at ``home``.

    A value's syndrome says which bit flips lead from it to a code word, so the anchors are never
    listed. The table of flips has 497 rows for a distance of 2 or 3, and 36,457 for 6 or 7.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("the distance must be from 0 to 7 bits")
    reach = COVERING_RADIUS + max_distance // len(HALF_BIT_OFFSETS)
    flips = create_literal_table(
        fingerprints.sparkSession,
        (
            {"flips": sum(1 << bit for bit in bits)}
            for n_bits in range(reach + 1)
            for bits in combinations(range(CODE_LENGTH), n_bits)
        ),
        "flips long",
    )
    halves = F.array(
        *(
            F.shiftright("fingerprint", at).bitwiseAND((1 << CODE_LENGTH) - 1)
            for at in HALF_BIT_OFFSETS
        )
    )
    return (
        fingerprints.select("fingerprint", F.posexplode(halves).alias("half", "value"))
        .join(
            F.broadcast(flips), _syndrome(F.col("value")) == _syndrome(F.col("flips"))
        )
        .select(
            (F.col("value").bitwiseXOR(F.col("flips")) * 2 + F.col("half")).alias(
                "bucket"
            ),
            "fingerprint",
            (F.bit_count("flips") <= COVERING_RADIUS).alias("home"),
        )
    )


def _replicate_to_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    copies = replicate_to_anchor_buckets(fingerprints, max_distance)
    settled = []
    for level in count():
        sizes = copies.groupBy("bucket").agg(
            F.count("*").alias("n"), F.max("home").alias("hosts")
        )
        crowded, found = store_measured(
            sizes.filter(F.col("n") > max_bucket), n=F.count("*")
        )
        if not found["n"]:
            break
        marked = sparse_lookup(copies, crowded, "bucket")
        settled.append(marked.filter("n is null").select(*copies.columns))
        copies = _split_buckets(store(marked.filter("hosts")), max_distance, level)
    return reduce(DataFrame.unionByName, settled, copies)


def _syndrome(value: Column) -> Column:
    """The exclusive or of the positions, from 1, of the set bits. It is 0 for a code word."""
    checks = (
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(CODE_LENGTH.bit_length())
    )
    parities = (
        F.bit_count(value.bitwiseAND(mask)) % 2 * (1 << i)
        for i, mask in enumerate(checks)
    )
    return reduce(operator.add, parities)


def _split_buckets(copies: DataFrame, max_distance: int, level: int) -> DataFrame:
    """Deal the bits into one part more than may differ. A near pair agrees in a whole part."""
    bits = random.Random(level).sample(range(64), 64)
    parts = [bits[i :: max_distance + 1] for i in range(max_distance + 1)]
    masks = [
        sum(-(1 << bit) if bit == 63 else 1 << bit for bit in part) for part in parts
    ]
    buckets = (
        F.xxhash64("bucket", F.lit(m), F.col("fingerprint").bitwiseAND(m))
        for m in masks
    )
    return copies.select(
        F.explode(F.array(*buckets)).alias("bucket"), "fingerprint", "home"
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket is cut."""
    unfinished = []
    for batch in batches:
        rows = pa.Table.from_batches([*unfinished, batch])
        buckets = rows["bucket"].to_numpy()
        cut = np.searchsorted(buckets, buckets[-1])
        yield rows.slice(0, cut)
        unfinished = rows.slice(cut).to_batches()
    if unfinished:
        yield pa.Table.from_batches(unfinished)


def _find_near_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, home: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each copy that is at home with the copies after it in its bucket."""
    ends = np.searchsorted(buckets, buckets, side="right")
    hosts = np.flatnonzero(home)
    pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        hosts = hosts[hosts + offset < ends[hosts]]
        if not len(hosts):
            break
        a = fingerprints[hosts]
        b = fingerprints[hosts + offset]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        pairs.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(pairs, axis=1))


def _build_spanning_forest(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs by one link from each of their nodes to the smallest that it can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    moved = nodes[root] != nodes
    return nodes[root][moved], nodes[moved]
