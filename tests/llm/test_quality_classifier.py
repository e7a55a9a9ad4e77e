"""Test the quality classifier's gradients, chunking, held-out accuracy and reproducibility."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.landing import table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_corpus_rows,
    add_conflicting_columns,
)
from tillworks.llm import byte_network, queries
from tillworks.llm.corpus import read_table
from tillworks.llm.quality_classifier import (
    fit_quality,
    is_held_out,
    filter_high_quality,
    score_quality,
)


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    layers = byte_network.init_network(rng)
    return byte_network.Network(*(w + rng.normal(0, 0.1, w.shape) for w in layers))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    texts = [rng.bytes(248) for _ in range(2)]
    labels = np.array([0.0, 1.0])
    chunks = np.array([[list(text[:128]), list(text[120:])] for text in texts])

    def compute_loss(model):
        return -np.log(
            [1 - model.probability(texts[0]), model.probability(texts[1])]
        ).mean()

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("n_bytes", [0, 1, 128, 129, 248, 249, 10_000])
def test_chunks_cover_every_byte_window(n_bytes):
    windows_per_chunk = byte_network.CHUNK_BYTES - byte_network.FILTER_BYTES + 1
    covered_offsets = {
        start + i
        for start in byte_network.get_chunk_offsets(n_bytes)
        for i in range(windows_per_chunk)
    }
    assert covered_offsets >= {0, *range(n_bytes - byte_network.FILTER_BYTES + 1)}


def test_end_of_long_text_affects_score(network):
    text = generate_text(1, 5_000).encode()
    assert network.probability(text + b"#" * 64) != network.probability(
        text + b"a" * 64
    )


def test_scores_and_held_out_accuracy(session, corpus, corpora):
    rows = queries.quality_scores(session, corpus).collect()
    assert_same_rows(
        [(row.doc_id,) for row in rows], read_corpus_rows(corpus, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    if corpus == corpora["sample"]:
        labels = dict(read_corpus_rows(corpus, "labels", "doc_id", "quality"))
        is_correct = [
            r.predicted == labels[r.doc_id]
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 50


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, corpora):
    docs, labels = (
        read_table(spark, corpora["sample"], name) for name in ("documents", "labels")
    )
    flipped_label = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    train_params = {"max_documents": 100, "steps": 10}
    baseline_model = fit_quality(docs, labels, **train_params)
    retrained_model = fit_quality(
        docs.repartition(5), labels.withColumn("quality", flipped_label), **train_params
    )
    assert (
        all(map(np.array_equal, baseline_model, retrained_model))
        and baseline_model.output.any()
    )


def test_single_class_labels_yield_smoothed_prior(spark):
    docs = documents(spark, [(i, generate_text(i, 9)) for i in (0, 1, 2, 3, 4)])
    label_rows = [(0, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, 7), (99, 0)]
    model = fit_quality(
        add_conflicting_columns(docs),
        table(spark, "doc_id long, quality int", label_rows),
    )
    assert model.probability(b"anything") == pytest.approx(0.8)


def test_other_columns_pass_through(spark, network):
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    scored_df = score_quality(docs.withColumn("Score", F.lit("stale")), network)
    assert_same_rows(scored_df.drop("score", "predicted"), docs)
    always_positive_model = network._replace(output_bias=np.array([50.0]))
    assert_same_rows(filter_high_quality(docs, always_positive_model), docs)
