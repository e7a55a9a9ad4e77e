"""The index loses no match of any pattern. Every credential here is made up for the tests."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_corpus_rows,
    add_conflicting_columns,
)
from tillworks.llm import queries
from tillworks.llm.secret_scan import DEFAULT_RULES, FORMAT_RULES, Rule, find_secrets
from tillworks.llm.trigram_index import (
    MATCH_ALL,
    SEGMENT_BYTES,
    build_index,
    search_index,
    build_trigram_query,
)

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    Rule("assign", f"(?i){ASSIGNMENT}", 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]+", 24),
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "bca", "[ab]", "[^a]", ".", "é", "[a-c]"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
    ),
    max_leaves=8,
)


def find_reference_spans(text, rules):
    matches = [
        (
            match.start(),
            rule_index,
            {"kind": rule.kind, "start": match.start(), "end": match.end()},
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_counts_and_digests_match_reference_scan(session, corpus):
    def format_spans(spans):
        return ",".join("{kind}:{start}:{end}".format(**span) for span in spans)

    def build_expected_row(doc_id, text):
        base_spans = find_reference_spans(text, REFERENCE_RULES)
        counts = (
            sum(span["kind"] == rule.kind for span in base_spans)
            for rule in REFERENCE_RULES
        )
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        return (
            doc_id,
            *counts,
            digest,
            format_spans(find_reference_spans(text, [*REFERENCE_RULES, *FORMAT_RULES])),
        )

    expected = [
        build_expected_row(*row)
        for row in read_corpus_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.secret_spans(session, corpus), expected)


def test_finds_overlapping_and_dense_matches(either_spark):
    rng = random.Random(7)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "ApiKey",
        "toKen",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    parts += [
        "😀",
        "İ",
        "abcde",
        "0123456789ab",
        "AKIA",
        "MADEUP00",
        "ghp_",
        "xoxb-",
        "://u:",
        "@",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        "token=token: abcdefg",
        "😀 secret=made.up " * 20_000,
        "-----BEGIN PRIVATE KEY-----",
    ]
    texts += ["." * (SEGMENT_BYTES - i) + "passwd=madeup" for i in range(8)]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1]), (0, texts[-2])]
    actual_df = find_secrets(add_conflicting_columns(documents(either_spark, rows)))
    rules = [*REFERENCE_RULES, *FORMAT_RULES]
    assert_same_rows(
        actual_df,
        [(doc_id, find_reference_spans(text, rules)) for doc_id, text in rows],
    )


def test_full_index_supports_new_rules_and_prunes_candidates(spark):
    rows = [
        (1, "PIN 1234"),
        (2, "a spin"),
        (3, generate_text(1, 100)),
        (4, "pi"),
        (5, None),
    ]
    docs = documents(spark, rows)
    index = build_index(docs)
    candidates = search_index(index, {"pin": build_trigram_query(r"PIN\s\d{4}")})
    assert_same_rows(candidates.select("doc.doc_id"), [(1,), (2,)])
    for rules in ([Rule("pin", r"PIN\s\d{4}")], [Rule("digits", r"\d+")]):
        expected = [
            (doc_id, find_reference_spans(text, rules)) for doc_id, text in rows
        ]
        assert_same_rows(find_secrets(docs, rules, index), expected)


def test_only_hex_rule_requires_full_scan():
    unindexed = [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    def is_satisfied(term):
        if isinstance(term, str):
            return term in text.lower()
        return (all if term.needs_all else any)(map(is_satisfied, term.terms))

    pattern = data.draw(PATTERNS)
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    assert is_satisfied(build_trigram_query(pattern))


def test_rejects_rule_matching_empty_string(spark):
    with pytest.raises(ValueError, match="empty text"):
        find_secrets(documents(spark, []), [Rule("any", "a*")])
