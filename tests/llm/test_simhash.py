"""Test SimHash fingerprints and connected components against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows, collect_rows
from tests.landing import table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_corpus_rows,
    add_conflicting_columns,
)
from tillworks.llm import covering, queries, simhash


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_offsets = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + 3]).encode(), 42):064b}"
        for i in shingle_offsets
    ]
    majority_bits = (
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes, strict=True)
    )
    return int("".join(majority_bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_brute_force(session, corpus):
    texts = read_corpus_rows(corpus, "documents", "doc_id", "text")
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 3)
    )

    def get_min_doc_id(fingerprint):
        return min(
            {i for i, other in rows if other in components[fingerprint]} - {None},
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(queries.near_duplicates(session, corpus), expected)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(1, 2_000), (3, 2_000), (3, 150), (4, 2_000)]
)
def test_edges_yield_exact_components_for_chains_and_dense_clusters(
    spark_at_scale, distance, max_bucket
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(1, 64, 2), 4)) for _ in range(500)
    }
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    fingerprints_df = table(
        spark_at_scale,
        "fingerprint long",
        [(fingerprint,) for fingerprint in fingerprints],
    )
    edges = collect_rows(
        covering.find_near_duplicate_edges(fingerprints_df, distance, max_bucket)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_fingerprint_replicates_to_one_home_and_fifteen_other_buckets_per_half(spark):
    replicas_df = covering.replicate_to_anchor_buckets(
        table(spark, "fingerprint long", [((1 << 40) + 1,)]), 3
    )
    assert_same_rows(
        replicas_df.distinct().groupBy("home").count(), [(True, 2), (False, 30)]
    )


def test_deduplication_keeps_one_row_per_component(spark_at_scale):
    original = generate_text("original", 3_000)
    duplicates = [
        (22, original),
        (21, original + " more"),
        (None, original.replace("b", "B")),
    ]
    docs = add_conflicting_columns(
        documents(spark_at_scale, [*make_edge_case_documents(), *duplicates])
    )
    deduplicated_df = simhash.deduplicate_by_simhash(docs)
    rows = collect_rows(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and set(map(str, rows)) <= set(
        map(str, collect_rows(docs))
    )
    expected_ids = [1, 4, 5, None, 6, 6, -7, 8, 9, 2**63 - 1, 21]
    assert_same_rows([row[:1] for row in rows], [(doc_id,) for doc_id in expected_ids])
