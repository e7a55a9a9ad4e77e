"""Linking, ordering, validating and serialising. All chat turns are made up for the tests."""

import json
import random
from itertools import pairwise
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.landing import table
from tests.llm.corpora import add_conflicting_columns
from tillworks.llm.corpus import SCHEMAS
from tillworks.llm.dependency_order import find_deferred_nodes
from tillworks.llm.json_schema import find_violations
from tillworks.llm.tool_calls import format_chats, link_calls
from tillworks.operators.lineage import store_measured

CALL_FIELDS = "tool string, arguments string, depends_on array<string>"

ORDER_SCHEMA = {
    "type": "object",
    "required": ["items", "to"],
    "additionalProperties": False,
    "properties": {
        "to": {"type": ["string", "null"], "minLength": 2, "maxLength": 3},
        "items": {
            "type": "array",
            "items": {
                "required": ["n"],
                "properties": {"n": {"type": "integer", "minimum": 1, "maximum": 9}},
                "additionalProperties": {"enum": ["red", 1, None]},
            },
        },
    },
}


def make_log_tables(spark, calls=(), results=()):
    tools = [
        ("any", "{}"),
        ("any", "{}"),
        ("order", json.dumps(ORDER_SCHEMA)),
        (None, None),
    ]
    tables = (
        table(spark, f"conv_id long, turn long, call_id string, {CALL_FIELDS}", calls),
        table(
            spark, "conv_id long, turn long, call_id string, content string", results
        ),
        table(spark, "tool string, schema string", tools),
    )
    return [add_conflicting_columns(df) for df in tables]


def test_format_chats_orders_messages_and_emits_canonical_json(spark):
    messages = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, None, None, None)]
    messages += [(1, 2, "assistant", "é" * 200_000), (None, 5, "user", "")]
    calls = [
        (
            1,
            1,
            "a",
            "any",
            '{ "z": [1.50, {"y": 2.0, "x": "\\u00e9"}], "b": null }',
            ["b"],
        ),
        (1, 1, "b", "any", "{oops", None),
    ]
    results = [(1, 9, "a", 'say "A"'), (1, 1, "b", None)]
    chat_df = format_chats(
        add_conflicting_columns(table(spark, SCHEMAS["conversations"], messages)),
        *make_log_tables(spark, calls, results),
    )
    arguments = {"b": None, "z": [1.5, {"x": "é", "y": 2}]}
    expected_messages = [
        {"role": "user", "content": "Hi"},
        {
            "role": "assistant",
            "tool_call": {"id": "b", "name": "any", "arguments": "{oops"},
        },
        {"role": "tool", "tool_call_id": "b", "content": None},
        {
            "role": "assistant",
            "tool_call": {"id": "a", "name": "any", "arguments": arguments},
        },
        {"role": "tool", "tool_call_id": "a", "content": 'say "A"'},
        {"role": "assistant", "content": "é" * 200_000},
        {"role": None, "content": None},
    ]
    texts = (
        json.dumps(m, sort_keys=True, separators=",:", ensure_ascii=False)
        for m in expected_messages
    )
    expected_rows = [
        (1, position, text) for position, text in enumerate(texts, start=1)
    ]
    expected_rows.append((None, 1, '{"content":"","role":"user"}'))
    assert_same_rows(chat_df.select("conv_id", "position", "json"), expected_rows)


def test_link_calls_reports_all_errors_without_losing_rows(spark_at_scale):
    calls = [
        *[(1, 1, "ok", "any", "{}", [])] * 2,
        (1, 2, "ok", "any", "[]", None),
        (None, 1, "ok", "nope", "{}", ["ok"]),
        (2, 1, None, None, None, None),
        (2, 2, "x", "order", '{"items": []}', ["ok", None]),
    ]
    results = [(1, 1, "ok", "first"), (1, 3, "ok", "late"), (None, 1, "ok", "loop")]
    results += [
        (2, 1, None, "nameless"),
        (2, 1, "ok", "orphan"),
        (2, None, "x", "done"),
    ]
    linked_df = link_calls(*make_log_tables(spark_at_scale, calls, results))
    null_call_errors = [
        "missing_id",
        "no_result",
        "unknown_tool",
        "malformed_arguments",
    ]
    assert_same_rows(
        linked_df.select("conv_id", "call_id", "content", "errors"),
        [
            (1, "ok", "first", []),
            (1, "ok", None, ["repeated_id", "no_result"]),
            (1, "ok", "late", ["repeated_id", "no_call"]),
            (None, "ok", "loop", ["unknown_tool", "dependency_cycle"]),
            (2, None, None, null_call_errors),
            (2, None, "nameless", ["missing_id", "no_call"]),
            (2, "ok", "orphan", ["no_call"]),
            (2, "x", "done", ["$.to: required", "unknown_dependency"]),
        ],
    )


def test_empty_logs_produce_no_messages(spark):
    chat_df = format_chats(
        table(spark, SCHEMAS["conversations"], []), *make_log_tables(spark)
    )
    assert (
        chat_df.columns == ["conv_id", "position", "role", "json", "errors"]
        and chat_df.isEmpty()
    )


def test_schema_violations_at_any_depth(spark):
    cases = {
        '{"items": [{"n": 1}, {"n": 9.0, "hue": "red", "x": null}], "to": null}': [],
        '{"items": [], "to": "😀😀😀"}': [],
        "[1]": ["$: type"],
        '{"items": {}, "to": 12, "cc": 1}': [
            "$.cc: not allowed",
            "$.items: type",
            "$.to: type",
        ],
        '{"items": [{"n": "5"}, {"n": 0.5}, {}], "to": "a"}': [
            "$.items[0].n: type",
            "$.items[1].n: minimum",
            "$.items[1].n: type",
            "$.items[2].n: required",
            "$.to: minLength",
        ],
        '{"items": [{"n": 1e1, "hue": "1"}], "to": "abcd"}': [
            "$.items[0].hue: enum",
            "$.items[0].n: maximum",
            "$.to: maxLength",
        ],
    }
    violations = find_violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(ORDER_SCHEMA)))
    )
    input_df = table(spark, "text string", [(text,) for text in cases])
    assert dict(collect_rows(input_df.select("text", violations))) == cases


def test_schema_keywords_reject_only_applicable_values(spark):
    cases = [
        ("const", {"a": 1, "b": 2}, [{"b": 2.0, "a": 1}], [{"a": 1}, None]),
        ("const", None, [None], [0, "null"]),
        ("exclusiveMinimum", 0, [0.1, "0", []], [0, -1]),
        ("exclusiveMaximum", 5, [4.9, None], [5, 6]),
        ("minItems", 1, [[None], {}, ""], [[]]),
        ("maxItems", 1, [[], [[1, 2]], "ab"], [[1, 2]]),
        (
            "uniqueItems",
            True,
            [[], [1, "1", True], "aa"],
            [[1, 1.0], [{"a": None}, {"a": None}]],
        ),
        ("uniqueItems", False, [[1, 1]], []),
        ("minProperties", 1, [{"a": None}, []], [{}]),
        ("maxProperties", 1, [{}, [1, 2]], [{"a": 1, "b": 2}]),
    ]
    expected = [
        (json.dumps({keyword: constraint}), json.dumps(value), errors)
        for keyword, constraint, valid_values, invalid_values in cases
        for values, errors in ((valid_values, []), (invalid_values, [f"$: {keyword}"]))
        for value in values
    ]
    input_df = table(
        spark, "schema string, value string", [case[:2] for case in expected]
    )
    violations = find_violations(F.parse_json("value"), F.parse_json("schema"))
    assert_same_rows(
        input_df.select("schema", "value", violations.alias("errors")), expected
    )


def test_order_is_topological_and_defers_nodes_only_when_required(spark):
    rng, edges = random.Random(8), [(i + 1, i) for i in range(10_000, 15_000)]
    for start in range(0, 500, 5):
        nodes = rng.sample(range(start, start + 5), 5)
        edges += [
            (a, b) for i, a in enumerate(nodes) for b in nodes[:i] if rng.random() < 0.5
        ]
    edges_with_cycle = [
        (900, 901),
        (901, 902),
        (902, 900),
        (902, 905),
        (899, 900),
        (906, 900),
    ]
    deferred_rows = find_deferred_nodes(
        table(spark, "node long, needs long", edges + edges_with_cycle)
    ).collect()
    sort_keys = {row.node: (row.anchor, row.lag, row.node) for row in deferred_rows}

    def get_sort_key(node):
        return sort_keys.get(node, (node, 0, node))

    assert all(
        get_sort_key(node) > get_sort_key(dependency)
        for node, dependency in [*edges, (906, 900)]
    )
    assert {row.node for row in deferred_rows if row.cyclic} == {899, 900, 901, 902}
    assert max(sort_keys) == 902


def test_long_deferred_chains_converge_in_few_iterations(spark):
    reversed_chain = range(120)
    late_dependency_chain = [*range(319, 199, -1), 320]
    shuffled_chain = [*random.Random(3).sample(range(400, 520), 120), 520]
    chains = (reversed_chain, late_dependency_chain, shuffled_chain)
    edges = [edge for chain in (*chains, [600, 601, 600]) for edge in pairwise(chain)]
    edges += [(node, node + 2) for node in reversed_chain[:-2]]
    with patch(
        "tillworks.llm.dependency_order.store_measured", wraps=store_measured
    ) as store_spy:
        deferred_rows = find_deferred_nodes(
            table(spark, "node long, needs long", edges)
        ).collect()
    assert {
        row.node: (row.anchor, row.lag) for row in deferred_rows if not row.cyclic
    } == {
        node: (chain[-1], lag)
        for chain in chains
        for lag, node in enumerate(chain[::-1])
        if lag
    }
    assert {row.node for row in deferred_rows if row.cyclic} == {600, 601}
    assert store_spy.call_count <= 22
