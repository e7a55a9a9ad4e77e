"""Group near-duplicate documents by their SimHash fingerprints.

Based on Charikar (STOC 2002) and Manku, Jain and Das Sarma (WWW 2007): texts that share most of
their shingles have fingerprints with a small Hamming distance. Fingerprints are deduplicated before
the search in ``covering``, so a large group of exact duplicates costs no more than one document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tillworks.llm.corpus import (
    document_key,
    pack_rows,
    use_small_batches,
    text_or_empty,
)
from tillworks.llm.covering import find_near_duplicate_edges
from tillworks.llm.screening import sparse_lookup
from tillworks.operators.graph.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store

HASH_SEED = 42

# Number of hashes per batch, small enough for the per-bit counts to fit in 16 bits.
HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, width: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's ``width``-word shingles, as a long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 hash of more than half the shingles, including duplicates. A text with fewer than
    ``width`` words forms a single shingle, and a text with no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", width) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Groups are the connected components of the graph that links fingerprints within Hamming distance
    ``max_distance``. A component's id is its smallest ``doc_id``, or null if all its ids are null.
    Null and blank texts share the fingerprint zero, which is linked like any other.
    """
    groups = _assign_components(docs, width, max_distance)
    component_id = F.col("first.doc.doc_id").alias("component_id")
    return groups.select("doc.doc_id", "fingerprint", component_id, "component_size")


def deduplicate_by_simhash(
    docs: DataFrame, width: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per component, choosing one with the smallest ``doc_id``."""
    near_duplicates = _assign_components(docs, width, max_distance).filter(
        "component_size > 1"
    )
    keep_flags = (
        near_duplicates.groupBy("doc")
        .agg(
            F.max(F.col("doc") == F.col("first.doc")).alias("stays"),
            F.count("*").alias("n_rows"),
        )
        .filter("not stays or n_rows > 1")
    )
    flagged = sparse_lookup(pack_rows(docs), keep_flags.select("doc", "stays"), "doc")
    representative_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated = flagged.filter("stays").groupBy("doc").agg(representative_row)
    return (
        flagged.filter("stays is null")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _assign_components(docs: DataFrame, width: int, max_distance: int) -> DataFrame:
    use_small_batches(docs.sparkSession)
    hashed_docs = store(
        docs.select(
            document_key(), fingerprint(text_or_empty(), width).alias("fingerprint")
        )
    )
    first_doc = F.min(F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")).alias(
        "first"
    )
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(first_doc, F.count("*").alias("n_rows"))
    )
    connected = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).select(F.col("node").alias("fingerprint"), "first_node")
    members = store(
        fingerprints.join(connected, "fingerprint", "left").withColumn(
            "component", F.coalesce("first_node", "fingerprint")
        )
    )
    components = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("component_size")
    )
    labels = lookup(members.select("fingerprint", "component"), components, "component")
    return lookup(hashed_docs, labels, "fingerprint")


def _simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(width, len(words)))), strict=False
    )
    digests = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, HASH_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
