"""Find passwords, keys and tokens in documents.

Running every pattern over every text costs one pass per rule. Instead, a trigram index selects the
few candidate documents for each rule, and only those are scanned. A rule with no required trigrams,
such as a run of hex digits, still needs a full scan.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import document_key, text_or_empty
from tillworks.llm.screening import sparse_lookup
from tillworks.llm.text import let
from tillworks.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
    collect_trigrams,
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class Rule(NamedTuple):
    """A secret detection rule: matches of ``pattern`` whose ``group`` is at least ``min_length``.

    Non-overlapping matches are found left to right before the length filter is applied.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Rules for the published formats of common credentials.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    A span covers a full match, using zero-based code point offsets with an exclusive end. Spans are
    ordered by start, then by rule; spans from different rules may overlap. Null text has no spans.
    Pass an ``index`` of these documents from ``build_index`` to avoid rebuilding the postings.
    """
    _validate_rules(rules)
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_index(docs, collect_trigrams(indexed_queries.values()))
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with_candidates = sparse_lookup(texts, search_index(index, indexed_queries), "doc")

    def should_scan(rule: Rule) -> Column:
        return F.array_contains("candidate_for", rule.kind) | F.lit(
            rule.kind not in indexed_queries
        )

    matches_by_rule = F.array(
        *(F.when(should_scan(rule), _extract_matches(rule)) for rule in rules)
    )
    matches = with_candidates.select(
        "doc", F.posexplode(matches_by_rule).alias("rule", "matches")
    ).select("doc", "rule", F.inline("matches"))
    with_spans = sparse_lookup(
        texts.select("doc"), _compute_spans(matches, rules), "doc"
    )
    return with_spans.select(
        "doc.doc_id", F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")
    )


def _validate_rules(rules: Sequence[Rule]) -> None:
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, each of a kind of its own")
    for rule in rules:
        if re.match(rule.pattern, ""):
            raise ValueError(f"the pattern of {rule.kind} matches the empty text")


def _extract_matches(rule: Rule) -> Column:
    """Return each match's index (``nth``), ``length`` and ``step`` from the previous match end."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), group)

    def build_match_structs(parts: Column) -> Column:
        return F.transform(
            parts.matches,
            lambda match, i: F.struct(
                i.alias("nth"),
                F.length(match).alias("length"),
                (F.length(parts.gaps[i]) + F.length(match)).alias("step"),
                (F.length(parts.groups[i]) >= rule.min_length).alias("counts"),
            ),
        )

    def build_if_matched(matches: Column) -> Column:
        parts = F.struct(
            matches.alias("matches"),
            F.split("text", rule.pattern).alias("gaps"),
            (extract_group(rule.group) if rule.group else matches).alias("groups"),
        )
        return F.when(F.size(matches) > 0, let(parts, build_match_structs))

    return let(extract_group(0), build_if_matched)


def _compute_spans(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute span offsets as a running sum of ``step``, using a window to keep the cost linear."""
    end = F.sum("step").over(Window.partitionBy("doc", "rule").orderBy("nth"))
    kinds = F.lit([rule.kind for rule in rules])
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", "end")))
    spans = F.transform(
        sorted_spans, lambda span: F.struct(kinds[span.rule], span.start, span.end)
    )
    return (
        matches.distinct()
        .withColumn("end", end)
        .filter("counts")
        .withColumn("start", F.col("end") - F.col("length"))
        .groupBy("doc")
        .agg(spans.cast(SPANS_TYPE).alias("spans"))
    )
