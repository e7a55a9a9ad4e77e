"""Parse and serialize CSV cells holding Python literals such as ``{'rate': 4, 'count': None}``.

Python literals differ from JSON in quotes, keywords, escapes, numbers, tuples and trailing commas.
Translating those lets Spark's built-in JSON functions handle parsing and serialization.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillworks.functions.nested import (
    STRICT_JSON,
    convert_leaves,
    let,
    parse_json_strict,
    with_string_leaves,
)
from tillworks.functions.numbers import nan_to_null, parse_whole
from tillworks.schemas import DOUBLE, LONG

# Python keywords and escape sequences mapped to their JSON equivalents. The escaped backslash is
# replaced first so that every remaining backslash starts an escape sequence.
KEYWORDS = {"None": "null", "True": "true", "False": "false"}
ESCAPES = {r"\\": r"\u005c", r"\a": r"\u0007", r"\v": r"\u000b", r"\x": r"\u00"}

# If a cell contains none of these and the JSON parser accepts it, it needs no translation.
SPECIAL_SUBSTRINGS = ("\\", "\n", "\r", *KEYWORDS, *KEYWORDS.values())

PUNCTUATION = ",:{}[]()"
BASES = {"0x": 16, "0o": 8, "0b": 2}

# Encode a tuple as an array that cannot parse as an array of structs and that only ")" can close.
PARENTHESES = {"(": '[[{"":[', ")": "]}]]"}

# Possessive quantifiers keep matching linear and non-recursive regardless of cell length.
QUOTED_STRING = r"""'(?:[^'\\\n\r]++|\\.)*+'|"(?:[^"\\\n\r]++|\\.)*+\""""
DIGITS = r"\d++(?:_\d++)*+"
DECIMAL = rf"(?:{DIGITS}\.?+(?:{DIGITS})?+|\.{DIGITS})(?:[eE][-+]?{DIGITS})?+"
NON_DECIMAL_INTEGER = r"0(?:[xX](?:_?\p{XDigit})++|[oO](?:_?[0-7])++|[bB](?:_?[01])++)"
ZERO_PADDED_INTEGER = r"0[0_]*+[1-9][\d_]*+(?![.eE])"
NUMBER = rf"(?:[-+]\s*+)?+(?:{NON_DECIMAL_INTEGER}|(?!{ZERO_PADDED_INTEGER}){DECIMAL})"
TOKEN = rf"[,:{{}}\[\]()]|[uU]?(?:{QUOTED_STRING})|{NUMBER}|{'|'.join(KEYWORDS)}"
TOKEN_SEQUENCE = rf"\A(?:{TOKEN}|[ \t\f\r\n]++)*+\z"
EXCEEDS_64_BITS = r"\A0(?:x0*+.{17}|o0*+.{22}|b0*+.{65})"
LITERAL_BACKSLASH = r"""\\(?!['"bfnrtuU0-7])"""
CODE_POINT_ESCAPE = r"\\(?:U(00(?:0\p{XDigit}|10)\p{XDigit}{4})|([0-7]{1,3}))"

JSON_OPTIONS = {
    **STRICT_JSON,
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
}


def from_literal(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``; null unless it is one complete literal with that structure."""
    string_schema = with_string_leaves(data_type)
    json_text = let(F.regexp_extract_all(cell, F.lit(TOKEN), 0), _tokens_to_json)
    parsed = F.coalesce(
        parse_json_strict(
            F.when(~_contains_any(cell, SPECIAL_SUBSTRINGS), cell),
            string_schema,
            JSON_OPTIONS,
        ),
        parse_json_strict(
            F.when(cell.rlike(TOKEN_SEQUENCE), json_text), string_schema, JSON_OPTIONS
        ),
    )
    converters = {LONG: parse_whole, DOUBLE: _to_double}
    return let(parsed, lambda value: convert_leaves(value, data_type, converters))


def to_literal(value: Column) -> Column:
    """Serialize a struct or array as a Python literal that ``from_literal`` can parse."""

    def convert_keywords(text: Column) -> Column:
        converted = text
        for python_keyword, json_keyword in KEYWORDS.items():
            converted = _replace_unquoted(converted, json_keyword, python_keyword)
        return F.when(_contains_any(text, KEYWORDS.values()), converted).otherwise(text)

    return let(F.to_json(value, {"ignoreNullFields": "false"}), convert_keywords)


def _tokens_to_json(tokens: Column) -> Column:
    """Convert Python literal tokens to a JSON string, using adjacent tokens for context."""

    def convert_token(token: Column, i: Column) -> Column:
        def matches_at(offset: int, *candidates: str) -> Column:
            return F.get(tokens, i + offset).isin(*candidates)

        is_trailing_comma = (
            (token == ",") & matches_at(1, *"}])") & ~matches_at(-1, *"{[(,")
        )
        opens_group = (token == "(") & matches_at(2, ")") & ~matches_at(1, *PUNCTUATION)
        closes_group = (
            (token == ")") & matches_at(-2, "(") & ~matches_at(-1, *PUNCTUATION)
        )
        converted = F.when(token.rlike(r"\d"), _json_number(token))
        for python_token, json_token in (KEYWORDS | PARENTHESES).items():
            converted = converted.when(token == python_token, json_token)
        return (
            F.when(is_trailing_comma | opens_group | closes_group, "")
            .when(token.isin(*",:{}[]"), token)
            .when(token.endswith("'") | token.endswith('"'), _json_string(token))
            .when(
                matches_at(1, ":") & ~token.isin(*PARENTHESES),
                F.format_string('"%s"', token),
            )
            .otherwise(converted)
        )

    n_without_open, n_without_close = (
        F.array_size(F.array_remove(tokens, paren)) for paren in PARENTHESES
    )
    return F.when(
        n_without_open == n_without_close,
        F.array_join(F.transform(tokens, convert_token), " "),
    )


def _json_string(token: Column) -> Column:
    quoted = F.ltrim(token, F.lit("uU"))
    return F.when(token.contains("\\"), _convert_escapes_to_json(quoted)).otherwise(
        quoted
    )


def _json_number(token: Column) -> Column:
    def to_decimal(digits: Column) -> Column:
        with_leading_digit = F.regexp_replace(
            F.concat(F.lit("0"), digits), r"\A0+(?=\d)", ""
        )
        converted = (
            F.when(
                digits.startswith(prefix), F.conv(F.substr(digits, F.lit(3)), base, 10)
            )
            for prefix, base in BASES.items()
        )
        normalized = F.coalesce(
            *converted, F.regexp_replace(with_leading_digit, r"\.(?!\d)", ".0")
        )
        return F.when(digits.rlike(EXCEEDS_64_BITS), "null").otherwise(normalized)

    magnitude = let(F.lower(F.regexp_replace(token, r"\A[-+]\s*|_", "")), to_decimal)
    return F.concat_ws("", F.when(token.startswith("-"), "-"), magnitude)


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, substrings))


def _to_double(text: Column) -> Column:
    """Cast to double with NaN as null. Unlike prices, cells keep infinities so backups round-trip."""
    return nan_to_null(text.try_cast("double"))


def _replace_unquoted(text: Column, word: str, replacement: str) -> Column:
    """Replace a word outside quoted strings. Each match is anchored to the previous one's end."""
    prefix_pattern = (
        rf"""\G((?:{QUOTED_STRING}|[^'"{word[0]}]++|(?!{word}){word[0]})*+)"""
    )
    return F.regexp_replace(text, prefix_pattern + word, "$1" + replacement)


def _convert_escapes_to_json(text: Column) -> Column:
    for python_escape, json_escape in ESCAPES.items():
        text = F.replace(text, F.lit(python_escape), F.lit(json_escape))
    text = F.regexp_replace(text, LITERAL_BACKSLASH, r"\\u005c")
    pieces = F.split(text, f"(?={CODE_POINT_ESCAPE})")
    return F.array_join(F.transform(pieces, _to_utf16_escape), "")


def _to_utf16_escape(piece: Column) -> Column:
    """Convert a leading octal or eight-digit Unicode escape to JSON's UTF-16 escapes."""
    pattern = rf"\A{CODE_POINT_ESCAPE}"
    code_point = F.coalesce(
        F.conv(F.regexp_extract(piece, pattern, 1), 16, 10),
        F.conv(F.regexp_extract(piece, pattern, 2), 8, 10),
    ).cast("int")
    offset = code_point - 0x10000
    surrogate_pair = F.format_string(
        r"\u%x\u%x", 0xD800 + F.shiftright(offset, 10), 0xDC00 + offset % 0x400
    )
    code_units = F.when(offset >= 0, surrogate_pair).when(
        offset < 0, F.format_string(r"\u%04x", code_point)
    )
    return F.concat_ws("", code_units, F.regexp_replace(piece, pattern, ""))
