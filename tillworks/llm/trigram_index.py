"""Build an inverted index of byte trigrams and translate regular expressions into index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Any text that matches
``pass(word|wd)`` contains the trigrams ``pas``, ``ass`` and ``ssw``, and either ``swd`` or all of
``swo``, ``wor`` and ``ord``. Text is lowercased for indexing and queries use only ASCII trigrams,
so one index supports patterns in any case.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import document_key, text_or_empty
from tillworks.llm.text import index_range, let

# Limits on expanding a pattern into literals: strings per subpattern and members per character
# class. Exceeding them makes the query less selective, but never excludes a match.
MAX_EXPANSIONS = 32
MAX_CLASS_MEMBERS = 8

# Text is split into segments of this many bytes to bound array sizes for very long documents.
SEGMENT_BYTES = 2048


class Query(NamedTuple):
    """A boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


# The query for a pattern with no required trigrams.
MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for ``pattern``.

    The pattern must use regex syntax common to Java and Python.
    """
    return _build_sequence_query(regex_syntax.parse(pattern))


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the postings: one row per distinct ``trigram`` and ``doc`` pair.

    A full index can be reused for any pattern and is worth writing to a table. For a one-off
    search, pass the queries' ``trigrams`` to build only their postings.
    """

    def split_segments(text: Column) -> Column:
        count = F.ceil((F.length(text) - 2) / SEGMENT_BYTES).cast("int")
        return F.transform(
            index_range(count),
            lambda i: F.substring(text, i * SEGMENT_BYTES + 1, SEGMENT_BYTES + 2),
        )

    postings = (
        docs.select(document_key(), "text")
        .select(
            "doc",
            F.explode(
                let(F.lower(text_or_empty()).cast("binary"), split_segments)
            ).alias("part"),
        )
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("part") - 2)))
        .select(F.substring("part", F.col("start"), 3).alias("trigram"), "doc")
    )
    if trigrams is not None:
        postings = postings.filter(
            F.col("trigram").cast("string").isin(sorted(trigrams))
        )
    return postings.distinct()


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc`` that satisfies a query, with those queries' names in ``candidate_for``.

    A trigram can occur in most documents, so its postings are never collected into a list. They
    are intersected by grouping by document instead. No query may be ``MATCH_ALL``.
    """

    def build_predicate(term: Query | str) -> Column:
        if isinstance(term, str):
            return F.array_contains("trigrams", term)
        return reduce(
            operator.and_ if term.needs_all else operator.or_,
            map(build_predicate, term.terms),
        )

    trigram = F.col("trigram").cast("string")
    matched_names = F.array(
        *(F.when(build_predicate(query), name) for name, query in queries.items())
    )
    return (
        index.filter(trigram.isin(sorted(collect_trigrams(queries.values()))))
        .groupBy("doc")
        .agg(F.collect_set(trigram).alias("trigrams"))
        .select(
            "doc",
            F.array_compact(matched_names.cast("array<string>")).alias("candidate_for"),
        )
        .filter(F.size("candidate_for") > 0)
    )


def collect_trigrams(queries: Iterable[Query]) -> set[str]:
    """Return the trigrams whose postings are needed to evaluate the queries."""
    return Query(True, tuple(queries)).trigrams()


def _build_sequence_query(items: Iterable) -> Query:
    """Build the query for a regex sequence, concatenating adjacent items that expand to literals."""
    terms, literals = [], {""}
    for opcode, value in items:
        expansions = _expand_item(opcode.name, value)
        if expansions is None:
            terms += [
                _build_literals_query(literals),
                _build_item_query(opcode.name, value),
            ]
            literals = {""}
        elif len(literals) * len(expansions) > MAX_EXPANSIONS:
            terms.append(_build_literals_query(literals))
            literals = expansions
        else:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
    return _all_of([*terms, _build_literals_query(literals)])


def _build_item_query(opcode: str, value: object) -> Query:
    match opcode, value:
        case "SUBPATTERN", (_, _, _, items):
            return _build_sequence_query(items)
        case "BRANCH", (_, branches):
            return _any_of(map(_build_sequence_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            _,
            items,
        ) if min_count:
            return _build_sequence_query(list(items) * min(min_count, 3))
    return MATCH_ALL


def _expand_item(opcode: str, value: object) -> set[str] | None:
    """Return the lowercased strings a regex item can match, or None if it is too broad to expand."""
    match opcode, value:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (first, last) if last < 128:
            return {chr(code).lower() for code in range(first, last + 1)}
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
        case "IN", members:
            return _expand_alternatives(
                [[member] for member in members], MAX_CLASS_MEMBERS
            )
        case "SUBPATTERN", (_, _, _, items):
            return _expand_alternatives([items], MAX_EXPANSIONS)
        case "BRANCH", (_, branches):
            return _expand_alternatives(branches, MAX_EXPANSIONS)
        case "MAX_REPEAT" | "MIN_REPEAT", (min_count, max_count, items) if (
            max_count <= MAX_CLASS_MEMBERS
        ):
            return _expand_alternatives(
                [list(items) * n for n in range(min_count, max_count + 1)],
                MAX_EXPANSIONS,
            )
    return None


def _expand_alternatives(sequences: Iterable[Iterable], limit: int) -> set[str] | None:
    all_literals = set()
    for items in sequences:
        literals = {""}
        for opcode, value in items:
            expansions = _expand_item(opcode.name, value)
            if expansions is None or len(literals) * len(expansions) > limit:
                return None
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        all_literals |= literals
    return all_literals if len(all_literals) <= limit else None


def _build_literals_query(literals: set[str]) -> Query:
    """Build an OR query over the literals. One that contains another is redundant and is skipped."""
    minimal_literals = (
        s for s in sorted(literals) if not any(other in s for other in literals - {s})
    )
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_literals
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return _combine(True, [term for term in terms if term != MATCH_ALL])


def _any_of(terms: Iterable[Query]) -> Query:
    terms = list(terms)
    return MATCH_ALL if MATCH_ALL in terms else _combine(False, terms)


def _combine(needs_all: bool, terms: list[Query | str]) -> Query:
    distinct = tuple(dict.fromkeys(terms))
    if len(distinct) == 1 and isinstance(distinct[0], Query):
        return distinct[0]
    return Query(needs_all, distinct)
