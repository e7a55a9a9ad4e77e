"""Remove recurring lines before SimHash while keeping near duplicates detectable.

A near duplicate shares passages with its original. Removing them would leave a fragment that
SimHash no longer matches, so both documents would be retained. The ``simhash`` groups are therefore
computed before any passage is removed. This module uses built-in expressions to do so, because line
deduplication runs without Python workers.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import pack_rows, text_or_empty
from tillworks.llm.covering import find_near_duplicate_edges_native
from tillworks.llm.line_templates import (
    DEFAULT_TREE_CONFIG,
    ParseTreeConfig,
    find_recurring_lines,
    find_template_occurrences,
    remove_lines,
)
from tillworks.llm.screening import sparse_lookup
from tillworks.llm.text import shingles, words
from tillworks.operators.graph.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store


def drop_lines_preserving_near_duplicates(
    docs: DataFrame,
    min_documents: int = 5,
    config: ParseTreeConfig = DEFAULT_TREE_CONFIG,
    shingle_size: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Remove lines like ``drop_recurring_lines``, in preparation for ``deduplicate_by_simhash``.

    Texts are compared after removing lines that appear in at least ``min_documents`` of them. A
    near duplicate keeps its other lines and is excluded from passage counts. If its original loses
    a passage shared with a third text, the pair may no longer match, so the duplicate is dropped
    here.
    """
    occurrences = find_template_occurrences(docs, min_documents, config)
    common_lines = store(
        find_recurring_lines(occurrences.withColumn("min_texts", F.lit(min_documents)))
    )
    texts = remove_lines(pack_rows(docs), common_lines).select("doc", "row.text")
    duplicates = store(_find_near_duplicates(texts, shingle_size, max_distance))

    passages = sparse_lookup(
        occurrences.filter(F.col("min_texts") < min_documents), duplicates, "doc"
    )
    passage_lines = find_recurring_lines(passages.filter("original is null"))
    extra_lines = store(
        passage_lines.join(
            common_lines.hint("merge"), ["doc", "line_number"], "left_anti"
        )
    )
    modified_originals = extra_lines.select(F.col("doc").alias("original")).distinct()
    duplicates_to_drop = lookup(duplicates, modified_originals, "original", "inner")

    rows = sparse_lookup(pack_rows(docs), duplicates_to_drop, "doc").filter(
        "original is null"
    )
    return remove_lines(rows, common_lines.unionByName(extra_lines)).select("row.*")


def compute_fingerprints(texts: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Compute the same ``fingerprint`` as ``simhash`` for each ``doc`` with non-blank ``text``."""
    lowercase_words = words(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    )
    doc_shingles = texts.select(
        "doc.*", F.explode(shingles(lowercase_words, shingle_size)).alias("shingle")
    )
    hashes = doc_shingles.withColumn("hash", F.xxhash64("shingle"))
    bit_counts = (F.sum(F.shiftright("hash", i).bitwiseAND(1)) for i in range(64))
    bits = (
        F.shiftleft((2 * n > F.count("*")).cast("long"), i)
        for i, n in enumerate(bit_counts)
    )
    return (
        hashes.groupBy("doc_id", "text_hash")
        .agg(reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))
        .select(F.struct("doc_id", "text_hash").alias("doc"), "fingerprint")
    )


def _find_near_duplicates(
    texts: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Map each ``doc`` to the first in its group (``original``), unless their texts are equal."""
    fingerprints = store(compute_fingerprints(texts, shingle_size))
    edges = find_near_duplicate_edges_native(
        store(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "first_node"
    )
    members = lookup(fingerprints, components, "fingerprint").select(
        "doc", F.coalesce("first_node", "fingerprint").alias("component")
    )
    first_doc = F.min(F.struct(F.isnull("doc.doc_id"), "doc")).doc.alias("original")
    groups = (
        members.groupBy("component")
        .agg(first_doc, F.count("*").alias("n"))
        .filter("n > 1")
    )
    with_originals = lookup(members, groups, "component", "inner")
    return with_originals.filter("doc.text_hash <> original.text_hash").select(
        "doc", "original"
    )
