"""Test that queries with a SQL equivalent match its columns, types and rows."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tillworks.llm import queries
from tillworks.statements import statement


@pytest.mark.parametrize(
    "name", ["archived_pages", "benchmark_leaks", "quality_verdicts"]
)
def test_query_matches_reference_sql(session, corpus, name):
    assert_same_rows(
        getattr(queries, name)(session, corpus), run_sql(corpus, statement(name))
    )
