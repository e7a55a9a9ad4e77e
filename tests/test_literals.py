"""Test parsing and serializing nested values as Python literals."""

import ast
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain
from tests.awkward import TEXTS
from tests.compare import collect_rows
from tests.landing import table
from tillworks.functions.literals import from_literal, to_literal
from tillworks.schemas import SOURCE_SCHEMAS

NAME_TYPE = SOURCE_SCHEMAS["users"]["name"].dataType
RATING_TYPE = SOURCE_SCHEMAS["products"]["rating"].dataType
CART_ITEMS_TYPE = SOURCE_SCHEMAS["carts"]["products"].dataType

TRICKY_TEXT = st.lists(
    st.sampled_from(
        ["'", '"', "\\", "None", "null", "x", "U", "u", "0", "{", "}", ": "]
    )
    | st.characters(exclude_categories=["Cs"])
).map("".join)


def decode(spark, literals, data_type):
    df = table(spark, "cell string", [(literal,) for literal in literals])
    return [
        value
        for (value,) in collect_rows(df.select(from_literal(F.col("cell"), data_type)))
    ]


def encode(spark, values, data_type):
    df = table(
        spark, f"value {data_type.simpleString()}", [(value,) for value in values]
    )
    return [
        literal for (literal,) in collect_rows(df.select(to_literal(F.col("value"))))
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(TRICKY_TEXT, min_size=60, max_size=60))
def test_arbitrary_text_round_trips(spark, texts):
    names = [{"firstname": text, "lastname": None} for text in TEXTS + texts]
    encoded = encode(spark, names, NAME_TYPE)
    assert [ast.literal_eval(literal) for literal in encoded] == names
    assert (
        decode(spark, [*map(repr, names), *map(ascii, names), *encoded], NAME_TYPE)
        == names * 3
    )


def test_parses_uncommon_escape_sequences(spark):
    literal = r"{'firstname': '\0\47\101\a\v\d', 'lastname': '\U00000027\\x41'}"
    (name,) = decode(spark, [literal], NAME_TYPE)
    assert name == {"firstname": "\0'A\a\v\\d", "lastname": "'\\x41"}


def test_trailing_commas_are_dropped_only_outside_quotes(spark):
    (name,) = decode(spark, ["{'firstname': 'a, }', 'lastname': ',]',}"], NAME_TYPE)
    assert name == {"firstname": "a, }", "lastname": ",]"}
    items = [{"productId": 1, "quantity": None}, None]
    assert decode(spark, ["[{'productId': 1, }, None, ]", "[,]"], CART_ITEMS_TYPE) == [
        items,
        None,
    ]


def test_handwritten_literal_parsing_matches_python(spark):
    def parse_with_python(literal):
        value = plain.parse_literal(literal, "rating")
        return (
            value
            if value is None
            else {name: value.get(name) for name in RATING_TYPE.names}
        )

    rates = [
        ".5",
        "4.",
        "+4",
        "- 4",
        "-.5e1",
        "4.E-1",
        "1_0.2_5",
        "00",
        "04.5",
        "0x1F",
        "0o17",
    ]
    rates += [
        "0b11",
        "(4)",
        "04",
        "1__0",
        "+-4",
        ".",
        "4..",
        "4 4",
        "1e",
        "NaN",
        "0x",
        "",
    ]
    notes = [
        "(1, 'a')",
        "(1,)",
        "()",
        "((), [()],)",
        "(())",
        "{1: 2, None: u'x'}",
        "0x" + "f" * 20,
    ]
    # Synthetic test inputs, intentionally malformed.
    notes += [
        "(1]",
        "[1)",
        "(,)",
        "[1(,)2]",
        "(1]}]]",
        "[1,,]",
        "'a\nb'",
        "true",
        "None None",
    ]
    literals = [f"{{'rate': {rate}, 'count': 3}}" for rate in rates]
    literals += [f"{{'note': {note}, 'rate': 4}}" for note in notes]
    literals += [
        f"{{'rate': 4,{whitespace}}}" for whitespace in ("", " ", "  ", "\t", "\r\n ")
    ]
    literals += [
        "{'rate': 4}" + suffix
        for suffix in ('],"complete":true} x', "],'a':[{}", ",", " ")
    ]
    literals += ["({'rate': 4},)"]
    actual = dict(zip(literals, decode(spark, literals, RATING_TYPE), strict=True))
    assert actual == {literal: parse_with_python(literal) for literal in literals}
    assert decode(spark, ["({'productId': 1},)", "[()]"], CART_ITEMS_TYPE) == [
        None,
        None,
    ]


def test_schema_mismatch_or_malformed_literal_returns_null(spark):
    # Synthetic test inputs, intentionally malformed.
    invalid_structs = [
        "{'firstname': 'A'",
        "{'firstname': 'A'}}",
        "{} {}",
        "{}, {}",
        "[{}]",
        "None",
        "",
    ]
    invalid_structs += [
        "{'firstname': null}",
        "{firstname: 'A'}",
        r"{'firstname': '\U00110000'}",
    ]
    assert decode(spark, invalid_structs, NAME_TYPE) == [None] * len(invalid_structs)
    invalid_arrays = [
        "{'productId': 1}",
        "[1]",
        "[True]",
        "[[]]",
        "[{'productId': 1}",
        "[] x",
    ]
    assert decode(spark, invalid_arrays, CART_ITEMS_TYPE) == [None] * len(
        invalid_arrays
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    (items,) = decode(
        spark,
        ["[{'productId': 'x', 'quantity': 2, 'gift': True}, None]"],
        CART_ITEMS_TYPE,
    )
    assert items == [{"productId": None, "quantity": 2.0}, None]


def test_null_empty_and_infinite_values_round_trip(spark):
    all_null_item = {"productId": None, "quantity": None}
    values = [
        None,
        [],
        [None],
        [all_null_item],
        [{"productId": 2**63 - 1, "quantity": -math.inf}],
    ]
    assert (
        decode(spark, encode(spark, values, CART_ITEMS_TYPE), CART_ITEMS_TYPE) == values
    )


def test_parses_long_literals_without_truncation(spark):
    items = [{"productId": i, "quantity": 1.0} for i in range(20_000)] + [None]
    assert decode(spark, [repr(items)], CART_ITEMS_TYPE) == [items]
    name = {"firstname": "\\'\xa0" * 50_000, "lastname": None}
    assert decode(spark, [repr(name)], NAME_TYPE) == [name]
