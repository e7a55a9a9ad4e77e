"""Test each pipeline stage's output, and end-to-end runs on edge-case and empty corpora."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_corpus_rows,
    add_conflicting_columns,
)
from tests.llm.test_simhash import reference_simhash
from tillworks.llm.corpus import read_table
from tillworks.operators.lineage import store


def test_each_stage_drops_expected_documents(spark, corpora):
    corpus_dir = corpora["sample"]
    texts = dict(read_corpus_rows(corpus_dir, "documents", "doc_id", "text"))
    high_quality_texts = [
        texts[i]
        for i, label in read_corpus_rows(corpus_dir, "labels", "doc_id", "quality")
        if label
    ]
    clean_texts = [
        " ".join(text.split()[:30:-1])
        for text in high_quality_texts
        if len(text) > 3_000
    ][:8]
    benchmark_text = read_corpus_rows(corpus_dir, "benchmark", "text")[0][0]
    rows = [(i, f"{text}\nSeen {i} times.") for i, text in enumerate(clean_texts[:6])]
    # Synthetic text, deliberately corrupted for this test.
    rows.append((10, "*** ".join(clean_texts[6].split())))
    rows += [
        (11, "Seen 70 times."),
        (12, clean_texts[1]),
        (13, f"{clean_texts[7]} {benchmark_text}"),
    ]

    docs, dropped_ids = documents(spark, rows), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = store(stage(spark, add_conflicting_columns(docs), corpus_dir))
        assert output_df.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        dropped_ids.append(
            [
                row.doc_id
                for row in docs.join(output_df, "doc_id", "left_anti").collect()
            ]
        )
        docs = output_df
    assert dropped_ids == [[10], [11], [12], [13]]
    assert_same_rows(
        docs, documents(spark, [rows[0], *enumerate(clean_texts[1:6], start=1)])
    )
    tokens_df = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, add_conflicting_columns(docs), corpus_dir
    )
    assert_same_rows(
        tokens_df.select("doc_id", "lossless"), [(i, True) for i in range(6)]
    )


def test_deduplicates_near_duplicates_after_stripping_repeated_passages(
    either_spark, corpora
):
    def make_near_duplicate(text):
        candidates = (f"{text} {generate_text(i, 3)}" for i in range(1_000))
        fingerprint = reference_simhash(text)
        return next(
            c
            for c in candidates
            if (reference_simhash(c) ^ fingerprint).bit_count() in (2, 3)
        )

    unique_passages = [generate_text(("own", i), 120) for i in range(5)]
    quote = generate_text("quote", 120)
    texts = [
        f"{unique_passages[0]}\n{unique_passages[1]}",
        f"{quote}\n{unique_passages[2]}",
        f"{generate_text('lead', 45)}\n{quote}",
    ]
    texts += [
        make_near_duplicate(texts[0]),
        make_near_duplicate(texts[2]),
        f"{unique_passages[3]}\n{quote}\n{unique_passages[4]}",
    ]
    docs = documents(either_spark, enumerate(texts))
    expected = [
        (0, texts[0]),
        (1, texts[1]),
        (2, generate_text("lead", 45)),
        (5, f"{unique_passages[3]}\n{unique_passages[4]}"),
    ]

    stripped_df = store(
        corpus_pipeline.strip_boilerplate(either_spark, docs, corpora["empty"])
    )
    assert_same_rows(stripped_df, documents(either_spark, [*expected, (3, texts[3])]))
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        either_spark, stripped_df, corpora["empty"]
    )
    assert_same_rows(deduplicated_df, documents(either_spark, expected))


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_pipeline_runs_end_to_end(spark, corpora, name):
    token_rows = corpus_pipeline.run_pipeline(spark, corpora[name]).collect()
    assert bool(token_rows) == (name == "odd")
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in token_rows)
