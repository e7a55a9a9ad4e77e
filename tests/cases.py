"""Parametrize end-to-end query tests by query and shop dataset."""

from itertools import product

import pytest


def on(queries: str | list[str], *shops: str) -> pytest.MarkDecorator:
    """Parametrize a test's ``result`` and ``data_dir`` fixtures over every (query, shop) pair."""
    query_names = [queries] if isinstance(queries, str) else queries
    return pytest.mark.parametrize(("query", "shop"), list(product(query_names, shops)))
