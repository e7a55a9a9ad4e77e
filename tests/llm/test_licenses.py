"""Test that license notices are detected and identified at any offset, without false positives."""

import random

from tests.compare import assert_same_rows
from tests.landing import table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_corpus_rows,
    add_conflicting_columns,
)
from tillworks.llm import licenses, queries
from tillworks.llm.license_notices import default_notices
from tillworks.llm.minhash import choose_banding

TEMPLATE_SCHEMA = "license string, text string"


def test_notices_match_substring_search(session, corpus):
    license_by_phrase = {
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (doc_id, name)
        for doc_id, text in read_corpus_rows(corpus, "documents", "doc_id", "text")
        for phrase, name in license_by_phrase.items()
        for _ in range((text or "").count(phrase))
    ]
    assert_same_rows(
        queries.license_notices(session, corpus).select("doc_id", "license"), expected
    )


def test_distinguishes_each_default_notice_from_similar_licenses(spark):
    notices = list(enumerate(default_notices()))
    rows = [
        (i, f"{generate_text(i, i)}\n# {n['text'].upper()}.\n{generate_text(-i, 40)}")
        for i, n in notices
    ]
    actual = licenses.scan_licenses(
        documents(spark, rows), licenses.default_templates(spark)
    )
    expected = [(i, notice["license"], 1.0, i) for i, notice in notices]
    assert_same_rows(actual.drop("end_word"), expected)


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:], strict=False))

    rng, rows, expected = random.Random(6), [], []
    templates = {
        f"L{n}": generate_text(("template", n), n).split()
        for n in (12, 18, 34, 35, 66, 200)
    }
    for doc_id in range(300):
        name, words = rng.choice(list(templates.items()))
        edited = list(words)
        for _ in range(rng.randint(1, len(words) // 8)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = ["xx"] * rng.randint(0, 1)
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(doc_id, doc_id), *edited, generate_text("end", 30)]
                ),
            )
        )
        containment = len(get_shingles(words) & get_shingles(edited)) / len(
            get_shingles(words)
        )
        expected += [(doc_id, name, containment)] * (containment >= 0.8)
    templates_df = table(
        spark,
        TEMPLATE_SCHEMA,
        [(name, " ".join(words)) for name, words in templates.items()],
    )
    actual = licenses.scan_licenses(documents(spark, rows), templates_df)
    assert 100 < len(expected) < 290
    assert_same_rows(actual.select("doc_id", "license", "containment"), expected)


def test_handles_edge_case_documents_and_templates(spark_at_scale):
    two_notice_text = (
        f"All rights reserved. {generate_text(1, 50_000)} all RIGHTS, reserved"
    )
    docs = add_conflicting_columns(
        documents(
            spark_at_scale,
            [
                *make_edge_case_documents(),
                (None, two_notice_text),
                (None, two_notice_text),
            ],
        )
    )
    rows = [
        ("R", "All rights reserved"),
        ("R", "all rights reserved"),
        (None, "spam and eggs"),
    ]
    templates_df = add_conflicting_columns(
        table(spark_at_scale, TEMPLATE_SCHEMA, [*rows, ("E", ""), ("N", None)])
    )
    expected = [(None, "R", 1.0, 0, 3), (None, "R", 1.0, 50_003, 50_006)]
    assert_same_rows(licenses.scan_licenses(docs, templates_df), expected)
    assert licenses.scan_licenses(docs, templates_df.limit(0)).isEmpty()


def test_banding_bounds_miss_probability_and_uses_more_rows_when_possible():
    bandings = {
        jaccard: choose_banding(jaccard, 1e-4, 128) for jaccard in (0.05, 0.3, 0.5, 0.9)
    }
    assert all(
        banding.miss_probability(jaccard) <= 1e-4
        for jaccard, banding in bandings.items()
    )
    assert [banding.n_rows for banding in bandings.values()] == [1, 1, 2, 4]
