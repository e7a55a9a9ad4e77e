"""Test that native Spark expressions reproduce the SimHash fingerprints and clusters."""

import random

from tests.compare import assert_same_rows, collect_rows
from tests.landing import table
from tests.llm.corpora import documents, make_edge_case_documents
from tests.llm.test_simhash import find_connected_components, find_near_pairs
from tillworks.llm import covering, near_copies, simhash
from tillworks.llm.corpus import document_key, text_or_empty


def test_native_fingerprints_match_simhash(spark):
    texts = documents(spark, make_edge_case_documents()).select(document_key(), "text")
    expected = texts.select(
        "doc", simhash.fingerprint(text_or_empty()).alias("fingerprint")
    )
    assert_same_rows(
        near_copies.compute_fingerprints(texts),
        expected.filter("fingerprint <> 0").distinct(),
    )


def test_native_edges_yield_same_components_as_all_near_pairs(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        (
            centre
            ^ sum(1 << bit for bit in rng.sample(range(3, 64, 4), rng.randint(1, 5)))
        )
        - 2**63
        for centre in centres * 8 + centres[:1] * 400
    }
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_rows(
        covering.find_near_duplicate_edges_native(fingerprints_df, 3, max_bucket=100)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 3)
    )
