"""Test quality metrics against hand-computed counts, and per-group adaptive limits."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_corpus_rows,
    add_conflicting_columns,
)
from tillworks.llm import quality_rules, queries


def test_counts(spark):
    texts = [
        "a b c a b c d\n \n \nx#\nx#\nx# ",
        "é😀\xa0<|> z",
        "no no no no",
        "no no no",
        None,
    ]
    metrics_df = quality_rules.measure(
        add_conflicting_columns(documents(spark, enumerate(texts)))
    )
    assert collect_rows(metrics_df.select(*quality_rules.COUNT_COLUMNS)) == [
        (10, 13, 3, 1, 6, 4),
        (2, 7, 3, 0, 0, 1),
        (4, 8, 0, 0, 4, 1),
        (3, 6, 0, 0, 0, 1),
        (0, 0, 0, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def mixed_rows():
    def generate_markup(seed):
        return " ".join(f"#{word}" for word in generate_text(seed, 60).split())

    rows = [(i, generate_text(i, 60), "en", "news") for i in range(400)]
    rows += [(i, generate_markup(i), "en", "forum") for i in range(400, 500)]
    rows += [(i, generate_markup(i), None, None) for i in range(500, 600)]
    rows += [(i, generate_text(i, 60), "de", "news") for i in range(600, 900)]
    edge_case_groups = [
        ("en", "news"),
        ("en", "tiny"),
        (None, "tiny"),
        ("rare", "tiny"),
    ]
    return rows + [
        (1_000 + i, generate_markup(i), *group)
        for i, group in enumerate(edge_case_groups)
    ]


def test_outlier_limits_adapt_per_source(either_spark, mixed_rows):
    evaluated_df = quality_rules.evaluate_documents(documents(either_spark, mixed_rows))
    # Small groups fall back to per-language limits, and the rare language to corpus-wide limits.
    expected = [(1_000, ["symbols"]), (1_001, ["symbols"]), (1_003, ["symbols"])]
    assert_same_rows(
        evaluated_df.filter("not kept").select("doc_id", "outlying"), expected
    )


def test_merged_sketches_yield_same_limits_as_full_dataset(spark, mixed_rows):
    def build_sketch(rows):
        return quality_rules.sketch(quality_rules.measure(documents(spark, rows)))

    limits = quality_rules.compute_adaptive_limits(build_sketch(mixed_rows))
    partial_sketches = build_sketch(mixed_rows[::2]).union(
        build_sketch(mixed_rows[1::2])
    )
    assert_same_rows(quality_rules.compute_adaptive_limits(partial_sketches), limits)

    docs = add_conflicting_columns(documents(spark, mixed_rows[-5:])).withColumnRenamed(
        "n_chars", "kept"
    )
    assert_same_rows(
        quality_rules.filter_documents(docs, limits),
        docs.filter("doc_id in (899, 1002)"),
    )


def test_base_rule_boundary_values(spark):
    repeated_text = generate_text("half", 25)
    texts = [
        generate_text(1, 49),
        generate_text(2, 50),
        f"{repeated_text} {repeated_text} {generate_text(3, 50)}",
    ]
    texts.append(f"{repeated_text} {repeated_text} {generate_text(3, 49)}")
    evaluated_df = quality_rules.evaluate_documents(documents(spark, enumerate(texts)))
    expected = [(0, True), (1, False), (2, False), (3, True)]
    assert_same_rows(evaluated_df.select("doc_id", "base_failed"), expected)


def test_verdicts_match_quality_labels(spark, corpora):
    labels = dict(read_corpus_rows(corpora["sample"], "labels", "doc_id", "quality"))
    verdicts = (
        queries.quality_verdicts(spark, corpora["sample"])
        .filter("n_words >= 50")
        .collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in verdicts if row.doc_id in labels
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) > 300
