"""Find documents that contain benchmark items, so they can be excluded from training data.

An item's *containment* in a document is the fraction of its distinct shingles found there. MinHash
estimates Jaccard similarity instead, which is tiny for a short item in a long document. As in Zhu,
Nargesian, Pu and Miller, "LSH Ensemble" (VLDB 2016), partitioning by size relates the two:

1. Items are partitioned by shingle count, each partition spanning a factor of two.
2. A Bloom filter keeps only the document shingles that may occur in the benchmark. For every
   partition whose items could match, these are split into chunks of that partition's size.
3. With both sizes bounded, the containment threshold gives a minimum collision probability, which
   determines the partition's signature length.
4. Items and chunks that share a MinHash value are candidates, verified by exact containment.

The bound holds however an item is scattered over the document. No text is shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import (
    create_literal_table,
    document_key,
    pack_rows,
    text_or_empty,
)
from tillworks.llm.minhash import band_keys, min_required_bands
from tillworks.llm.screening import filter_by_bloom, sparse_lookup
from tillworks.llm.text import tokenize_lowercase, index_range, shingles
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store

# Partition p holds items with at least 2**p shingles; the last covers the maximum array size.
N_PARTITIONS = 31


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_miss_rate: float = 1e-6,
) -> DataFrame:
    """Match documents to benchmark items (``item_id``, ``text``) at containment >= ``threshold``.

    Columns: ``doc_id``, ``item_id``, ``n_equal_items``, ``n_shingles``, ``n_shared`` and
    ``containment``. There are no false positives, and each pair is missed with a probability below
    ``max_miss_rate``.

    Case and punctuation are ignored. Items with identical shingles are reported once, under their
    smallest id. Duplicate document rows are also reported once. An item shorter than ``width``
    words matches only a document of exactly those words, and an item with no words never matches.
    """
    matches = _find_matches(docs, benchmark, width, threshold, max_miss_rate)
    return matches.select("doc.doc_id", *matches.columns[1:])


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, leaving other rows unchanged."""
    match_counts = (
        _find_matches(docs, benchmark, width, threshold, max_miss_rate)
        .groupBy("doc")
        .count()
    )
    return (
        sparse_lookup(pack_rows(docs), match_counts, "doc")
        .filter("count is null")
        .select("row.*")
    )


def add_boundary_line_items(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Add a variant of each item with only its first and last lines, if they total ``min_words``.

    These lines are what survives line deduplication when many documents quote an item inline.
    """
    lines = F.split("text", "\n")
    boundary_text = F.concat_ws(
        "\n", F.get(lines, 0), F.get(lines, F.size(lines) - 1)
    ).alias("text")
    variants = benchmark.filter(F.size(lines) > 2).select("item_id", boundary_text)
    valid_variants = variants.filter(
        F.size(tokenize_lowercase(F.col("text"))) >= min_words
    )
    return benchmark.select("item_id", "text").union(valid_variants)


def plan_size_partitions(
    threshold: float, max_miss_rate: float
) -> list[dict[str, int]]:
    """Compute each partition's ``least_size``, minimum overlap ``least_shared`` and ``n_hashes``.

    An item's signature covers only its rarer shingles (see ``_select_rare_shingles``), some of
    which any matching document contains. A MinHash collides if it comes from one of those and is
    also the minimum of its chunk, whose other ``least_size - 1`` shingles may all be unrelated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    partitions = []
    for size in (1 << p for p in range(N_PARTITIONS)):
        collision_prob = (size * threshold / 2) / (
            size * (1 - threshold / 2) + size - 1
        )
        partitions.append(
            {
                "least_size": size,
                "least_shared": math.ceil(size * threshold),
                "n_hashes": min_required_bands(collision_prob, max_miss_rate),
            }
        )
    return partitions


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    max_miss_rate: float,
) -> DataFrame:
    partitions = create_literal_table(
        docs.sparkSession,
        plan_size_partitions(threshold, max_miss_rate),
        "least_size int, least_shared int, n_hashes int",
    )
    all_shingles = shingles(tokenize_lowercase(text_or_empty()), width)
    items = store(_deduplicate_items(benchmark, all_shingles))
    postings = items.select("item", F.explode("shingles").alias("shingle"))
    keyed_docs = docs.select(document_key(), "text")
    doc_shingles = keyed_docs.select("doc", F.explode(all_shingles).alias("shingle"))
    filtered_docs = store(
        filter_by_bloom(doc_shingles, postings, "shingle")
        .groupBy("doc")
        .agg(F.collect_set("shingle").alias("own"))
    )
    collisions = sparse_lookup(
        _compute_chunk_signatures(filtered_docs, items, partitions, threshold),
        _compute_item_signatures(postings, partitions, threshold),
        "minimum",
        "inner",
    )
    candidates = store(collisions.select("doc", "item").distinct())
    return _verify_candidates(candidates, items, filtered_docs).filter(
        F.col("containment") >= threshold
    )


def _deduplicate_items(benchmark: DataFrame, all_shingles: Column) -> DataFrame:
    return (
        benchmark.select(
            "item_id", F.sort_array(F.array_distinct(all_shingles)).alias("shingles")
        )
        .groupBy("shingles")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_equal_items"))
        .withColumn("item", F.xxhash64("shingles"))
    )


def _compute_item_signatures(
    postings: DataFrame, partitions: DataFrame, threshold: float
) -> DataFrame:
    shingle_frequencies = postings.groupBy("shingle").agg(F.count("*").alias("n_items"))
    items = (
        lookup(postings, shingle_frequencies, "shingle")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_items", "shingle"))).shingle.alias(
                "ranked"
            )
        )
        .select("*", _size_lower_bound("ranked"))
        .join(F.broadcast(partitions), "least_size")
    )
    return items.select(
        "item", _explode_minhashes(_select_rare_shingles(F.col("ranked"), threshold))
    )


def _select_rare_shingles(ranked: Column, threshold: float) -> Column:
    """Drop the ``threshold / 2`` fraction of an item's shingles that are most common across items.

    Otherwise a boilerplate phrase would pair every document and item that contain it.
    """
    return F.slice(
        ranked, 1, F.size(ranked) - F.floor(F.size(ranked) * threshold / 2).cast("int")
    )


def _compute_chunk_signatures(
    filtered_docs: DataFrame, items: DataFrame, partitions: DataFrame, threshold: float
) -> DataFrame:
    n_shingles = F.size("own")
    size = F.col("least_size")
    used_sizes = items.select(_size_lower_bound("shingles"))
    n_sizes = F.least(
        F.length(F.bin(F.ceil(n_shingles / threshold))), F.lit(N_PARTITIONS)
    )
    chunks = F.transform(
        index_range(F.ceil(n_shingles / size).cast("int")),
        lambda i: F.slice("own", i * size + 1, size),
    )
    return (
        filtered_docs.withColumn(
            "least_size", F.explode(F.transform(index_range(n_sizes), _power_of_two))
        )
        .join(
            F.broadcast(partitions.join(used_sizes.distinct(), "least_size")),
            "least_size",
        )
        .filter(n_shingles >= F.col("least_shared"))
        .select("doc", "least_size", "n_hashes", F.explode(chunks).alias("piece"))
        .select("doc", _explode_minhashes(F.col("piece")))
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, filtered_docs: DataFrame
) -> DataFrame:
    """Compute exact containment, joining per shingle to avoid copying a document for each item."""
    pair_columns = ["doc", "item_id", "n_equal_items", "n_shingles"]
    item_shingles = (
        lookup(candidates, items, "item")
        .withColumn("n_shingles", F.size("shingles").cast("long"))
        .select("item", *pair_columns, F.explode("shingles").alias("shingle"))
    )
    doc_shingles = filtered_docs.select("doc", F.explode("own").alias("shingle"))
    return (
        item_shingles.join(doc_shingles.hint("merge"), ["doc", "shingle"], "left_semi")
        .groupBy("item", *pair_columns)
        .agg(F.count("*").alias("n_shared"))
        .select(
            *pair_columns,
            "n_shared",
            F.expr("n_shared / n_shingles").alias("containment")
        )
    )


def _explode_minhashes(shingle_set: Column) -> Column:
    keys = band_keys(
        shingle_set, F.col("n_hashes"), F.lit(1), family=F.col("least_size")
    )
    return F.explode(keys).alias("minimum")


def _size_lower_bound(shingles_col: str) -> Column:
    """Return a shingle set's partition key: its size rounded down to a power of two."""
    return _power_of_two(F.length(F.bin(F.size(shingles_col))) - 1).alias("least_size")


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)
