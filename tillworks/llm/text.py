"""Tokenization and shingling using built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 up to, but excluding, ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]+"), "")


def tokenize_lowercase(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def shingles(tokens: Column, width: int) -> Column:
    """Return all shingles of ``width`` consecutive tokens, in order, as space-joined strings.

    An array shorter than ``width`` yields a single shingle, and an empty array yields none.
    """

    def build_shingles(bound_tokens: Column) -> Column:
        count = F.greatest(
            F.size(bound_tokens) - (width - 1), F.least(F.size(bound_tokens), F.lit(1))
        )
        return F.transform(
            index_range(count),
            lambda start: F.concat_ws(
                " ", *(F.get(bound_tokens, start + i) for i in range(width))
            ),
        )

    return let(tokens, build_shingles)
