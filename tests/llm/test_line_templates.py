"""Test line template mining and the removal of recurring lines."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_corpus_rows,
    add_conflicting_columns,
)
from tillworks.llm import queries
from tillworks.llm.line_templates import drop_recurring_lines, find_recurring_templates
from tillworks.operators import lineage

NAMES = ["ada", "bo", "cy", "cy", "dee", "eli"]


def make_forum_page(i):
    return [
        f"Posted by {NAMES[i]} in the general discussion on 2024-03-0{i}",
        generate_text(i, 30),
        "",
        f"Page\t{i} of  {i}0\r",
        f"The river {generate_text(('tail', i), 5)}",
        f"{i} {i + 1}.5",
        generate_text("shared passage", 60),
    ]


def test_templates_mask_numbers_and_names_but_not_prose(either_spark):
    docs = documents(
        either_spark, [(i, "\n".join(make_forum_page(i))) for i in range(6)]
    )
    templates = ["Posted by <*> in the general discussion on <*>", "Page <*> of <*>"]
    templates.append(generate_text("shared passage", 60))
    assert_same_rows(
        find_recurring_templates(docs), [(template, 6, 0) for template in templates]
    )

    expected = [
        (i, "\n".join(make_forum_page(i)[k] for k in (1, 2, 4, 5)), 3)
        for i in range(1, 6)
    ]
    cleaned = drop_recurring_lines(docs).select("doc_id", "text", "n_dropped_lines")
    assert_same_rows(cleaned, [(0, "\n".join(make_forum_page(0)), 0), *expected])


def test_templates_in_same_leaf_are_not_merged(spark):
    suffixes = ["signed in from the web {}", "was removed by an admin {}"]
    lines = [
        f"Log entry {suffix.format(name)}" for suffix in suffixes for name in NAMES
    ]
    texts = [f"{line}\n{i}" for i, line in enumerate(lines)]
    actual = find_recurring_templates(
        documents(spark, enumerate([*texts, "Log entry " + generate_text(1, 6)]))
    )
    expected = [(f"Log entry {suffix.format('<*>')}", 6) for suffix in suffixes]
    assert_same_rows(actual.drop("first_doc_id"), expected)


def test_templates_match_brute_force_token_counting(either_spark):
    rng, lines = random.Random(1), []
    for size in rng.choices(range(1, 15), k=400):
        tokens = [rng.choice(["on", "où"]), *generate_text(size, size - 1).split()]
        for pos in rng.choices(range(size), k=rng.randrange(5)):
            tokens[pos] = rng.choice(NAMES)
        lines.append(tokens)

    def get_token_keys(tokens):
        return [
            (len(tokens), *tokens[:2], pos, token) for pos, token in enumerate(tokens)
        ]

    support = Counter(key for tokens in lines for key in get_token_keys(tokens))
    doc_ids_by_template = defaultdict(list)
    for i, tokens in enumerate(lines):
        counts = [support[key] for key in get_token_keys(tokens)]
        min_support = sorted(counts)[min(3, len(tokens) * 30 // 100)]
        template_tokens = (
            "<*>" if n < min_support else token
            for token, n in zip(tokens, counts, strict=True)
        )
        doc_ids_by_template[" ".join(template_tokens)].append(i)
    separators = [" ", " ", "  ", "\t", "\x0b\x0c \r"]
    texts = [
        rng.choice(separators).join(["", *tokens, f"\n{i}"])
        for i, tokens in enumerate(lines)
    ]
    expected = [
        (template, len(ids), ids[0]) for template, ids in doc_ids_by_template.items()
    ]
    expected += [(str(i), 1, i) for i in range(len(texts))]
    docs = documents(either_spark, enumerate(texts))
    assert_same_rows(find_recurring_templates(docs, min_documents=1), expected)


def test_exact_duplicate_lines_do_not_materialize_per_token_rows(spark, monkeypatch):
    isolated_session = spark.newSession()
    row_counts = []
    original_pin = lineage.pin

    def pin_and_count(df):
        pinned_df = original_pin(df)
        if df.sparkSession is isolated_session:
            row_counts.append(pinned_df.count())
        return pinned_df

    monkeypatch.setattr(lineage, "pin", pin_and_count)
    passage = generate_text("long passage", 1_000)
    docs = documents(isolated_session, [(i, f"{passage}\n{i}") for i in range(2)])
    assert_same_rows(find_recurring_templates(docs), [(passage, 2, 0)])
    assert max(row_counts) < 10


def test_duplicate_documents_count_once_and_remain_identical(spark):
    rows = [(i, "copied often\ncopied often") for i in range(100, 200)]
    rows += [(i, f"the footer\n{generate_text(i % 5, 9)}") for i in range(6)] + [
        (None, "the footer")
    ]
    docs = documents(spark, rows)
    changed = (
        drop_recurring_lines(docs)
        .filter("n_dropped_lines > 0")
        .select("doc_id", "text")
    )
    assert_same_rows(
        changed, [*((i, generate_text(i, 9)) for i in range(1, 5)), (None, "")]
    )
    assert (
        drop_recurring_lines(docs, keep_first=False)
        .filter("text like '%footer%'")
        .isEmpty()
    )


def test_deduplicates_passages_over_fifty_words_in_two_or_more_documents(either_spark):
    def make_passage(*word_counts):
        return [
            generate_text((word_counts, i), n_words)
            for i, n_words in enumerate(word_counts)
        ]

    long_passages = [
        make_passage(51),
        make_passage(20, 20, 11),
        make_passage(3, 60, 2),
        make_passage(*[1] * 51),
    ]
    rows, expected = [], []
    for case, lines in enumerate(
        [*long_passages, make_passage(50), make_passage(25, 25)]
    ):
        for occurrence in range(2 + case % 3):
            i = len(rows)
            before = generate_text(("before", i), 9)
            after = generate_text(("after", i), 9)
            rows.append((i, "\n".join([before, *lines, after])))
            should_drop = occurrence > 0 and lines in long_passages
            expected.append(
                (i, f"{before}\n{after}", len(lines)) if should_drop else (*rows[i], 0)
            )
    rows += [
        (100, f"{generate_text('form', 60)} ada 1"),
        (101, f"{generate_text('form', 60)} bo 2"),
    ]
    expected += [(*rows[-2], 0), (101, "", 1)]
    cleaned = drop_recurring_lines(documents(either_spark, rows))
    assert_same_rows(cleaned.select("doc_id", "text", "n_dropped_lines"), expected)


def test_passage_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    shared_lines = [
        generate_text(n_words, n_words)
        for n_words in (0, 1, 4, 9, 16, 21, 25, 30, 50, 51)
    ]
    pages = [
        [*rng.choices(shared_lines, k=12), generate_text(("own", i), 2)]
        for i in range(40)
    ]
    first_doc_ids, expected = {}, []
    for i, lines in enumerate(pages):
        non_empty_indices, dropped_indices = [
            k for k, line in enumerate(lines) if line
        ], set()
        for start, end in combinations(range(len(non_empty_indices) + 1), 2):
            passage = "\n".join(lines[k] for k in non_empty_indices[start:end])
            if len(passage.split()) > 50 and first_doc_ids.setdefault(passage, i) < i:
                dropped_indices.update(non_empty_indices[start:end])
        expected.append(
            (
                i,
                "\n".join(
                    line for k, line in enumerate(lines) if k not in dropped_indices
                ),
            )
        )
    docs = documents(
        spark, 2 * [(i, "\n".join(lines)) for i, lines in enumerate(pages)]
    )
    cleaned = drop_recurring_lines(docs, min_documents=len(pages) + 1)
    assert_same_rows(cleaned.select("doc_id", "text"), 2 * expected)


def test_edge_case_rows_are_unchanged(spark_at_scale):
    docs = add_conflicting_columns(
        documents(spark_at_scale, make_edge_case_documents())
    )
    cleaned = drop_recurring_lines(
        docs.withColumn("n_dropped_lines", F.lit("stale")), 2
    )
    assert_same_rows(cleaned, docs.withColumn("n_dropped_lines", F.lit(0).cast("long")))


def test_deduplicates_recurring_lines_and_retains_nearly_all_others(session, corpus):
    def index_texts_by_line(texts):
        texts_by_line = defaultdict(set)
        for text in filter(None, texts):
            for line in filter(str.split, text.split("\n")):
                texts_by_line[line].add(text)
        return texts_by_line

    before = index_texts_by_line(
        text for (text,) in read_corpus_rows(corpus, "documents", "text")
    )
    cleaned = queries.texts_without_boilerplate(session, corpus).collect()
    after = index_texts_by_line(row.text for row in cleaned)
    assert set(after) <= set(before) and len(after) >= 0.99 * len(before)
    assert all(
        len(after[line]) <= 1 for line, texts in before.items() if len(texts) >= 5
    )
    assert all(len(after[line]) <= 1 for line in before if len(line.split()) > 50)
