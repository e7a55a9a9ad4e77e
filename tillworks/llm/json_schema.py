"""Validate JSON values against JSON Schemas stored in another column.

Supports ``type``, ``enum`` and the keywords in ``KEYWORDS``, at any depth. Other keywords,
including ``$ref``, ``pattern``, ``anyOf`` and ``oneOf``, are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.text import let

# Maps Spark type name prefixes to JSON types; any other prefix is treated as a number.
TYPES = {"OB": "object", "AR": "array", "ST": "string", "BO": "boolean", "VO": "null"}

# Supported keywords and the Spark type each is parsed as.
KEYWORDS = {
    "const": "variant",
    "minimum": "double",
    "maximum": "double",
    "exclusiveMinimum": "double",
    "exclusiveMaximum": "double",
    "minLength": "long",
    "maxLength": "long",
    "minItems": "long",
    "maxItems": "long",
    "uniqueItems": "boolean",
    "minProperties": "long",
    "maxProperties": "long",
    "required": "array<string>",
    "properties": "map<string, variant>",
    "additionalProperties": "variant",
    "items": "variant",
}


def find_violations(value: Column, schema: Column) -> Column:
    """Return a value's schema violations, such as ``$.items[0].size: maximum``.

    Both arguments are variant columns. The value is traversed breadth-first, using the number of
    opening braces in the schema as an upper bound on its depth.
    """

    def validate_level(state: Column, _: Column) -> Column:
        nodes = F.flatten(F.transform(state.nodes, _get_child_nodes))
        return _make_state(
            nodes,
            F.concat(state.found, F.flatten(F.transform(state.nodes, _validate_node))),
        )

    levels = F.sequence(F.lit(0), F.regexp_count(F.to_json(schema), F.lit("[{]")))
    root = _make_node(F.lit("$"), value, _parse_rules(schema))
    initial_state = _make_state(F.array(root), F.array().cast("array<string>"))
    return F.aggregate(
        levels, initial_state, validate_level, lambda state: F.sort_array(state.found)
    )


def _make_state(nodes: Column, violations: Column) -> Column:
    return F.struct(nodes.alias("nodes"), violations.alias("found"))


def _make_node(path: Column, value: Column, rules: Column) -> Column:
    type_map = F.create_map(*(F.lit(part) for pair in TYPES.items() for part in pair))
    json_type = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 2)
    )
    fields = {
        "path": path,
        "value": value,
        "kind": F.coalesce(json_type, F.lit("number")),
    }
    return F.struct(
        *(field.alias(name) for name, field in fields.items()), rules.alias("rules")
    )


def _parse_rules(schema: Column) -> Column:
    """Parse a schema's keywords into a struct that can be reused for all elements of an array."""

    def get_keyword(name: str, data_type: str) -> Column:
        return F.try_variant_get(schema, f"$.{name}", data_type)

    types = F.coalesce(
        get_keyword("type", "array<string>"),
        F.split(get_keyword("type", "string"), ","),
    )
    return F.struct(
        (schema.try_cast("boolean") == F.lit(False)).alias("forbidden"),
        types.alias("types"),
        F.transform(
            get_keyword("enum", "array<variant>"), lambda c: F.to_json(c)
        ).alias("choices"),
        *(
            get_keyword(name, data_type).alias(name)
            for name, data_type in KEYWORDS.items()
        ),
    )


def _members(node: Column) -> Column:
    return F.try_variant_get(node.value, "$", "map<string, variant>")


def _get_array_elements(node: Column) -> Column:
    return F.try_variant_get(node.value, "$", "array<variant>")


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object member or array element, with the rules of its subschema."""

    def make_member_node(entry: Column) -> Column:
        property_schema = F.try_element_at(node.rules.properties, entry.key)
        rules = let(
            F.coalesce(property_schema, node.rules.additionalProperties), _parse_rules
        )
        return _make_node(F.concat_ws(".", node.path, entry.key), entry.value, rules)

    def make_element_nodes(rules: Column) -> Column:
        return F.transform(
            _get_array_elements(node),
            lambda value, i: _make_node(
                F.concat(node.path, F.lit("["), i, F.lit("]")), value, rules
            ),
        )

    return (
        F.when(
            node.kind == "object",
            F.transform(F.map_entries(_members(node)), make_member_node),
        )
        .when(
            node.kind == "array",
            let(_parse_rules(node.rules["items"]), make_element_nodes),
        )
        .otherwise(F.array())
    )


def _validate_node(node: Column) -> Column:
    """Return a node's violations as ``<path>: <keyword>``, without validating its children."""
    rules = node.rules
    number = F.when(node.kind == "number", node.value.try_cast("double"))
    length = F.when(node.kind == "string", F.length(node.value.cast("string")))
    actual_types = F.array(
        node.kind, F.when(number % 1 == 0, "integer").otherwise(node.kind)
    )
    n_items = F.array_size(_get_array_elements(node))
    n_members = F.array_size(F.map_keys(_members(node)))
    n_distinct = F.size(
        F.array_distinct(F.transform(_get_array_elements(node), lambda e: F.to_json(e)))
    )
    checks = {
        "not allowed": rules.forbidden,
        "type": ~F.arrays_overlap(rules.types, actual_types),
        "enum": ~F.array_contains(rules.choices, F.to_json(node.value)),
        "const": F.to_json(rules.const) != F.to_json(node.value),
        "minimum": rules.minimum > number,
        "maximum": rules.maximum < number,
        "exclusiveMinimum": rules.exclusiveMinimum >= number,
        "exclusiveMaximum": rules.exclusiveMaximum <= number,
        "minLength": rules.minLength > length,
        "maxLength": rules.maxLength < length,
        "minItems": rules.minItems > n_items,
        "maxItems": rules.maxItems < n_items,
        "uniqueItems": F.when(rules.uniqueItems, n_distinct < n_items),
        "minProperties": rules.minProperties > n_members,
        "maxProperties": rules.maxProperties < n_members,
    }
    violations = (
        F.when(failed, F.concat(node.path, F.lit(f": {name}")))
        for name, failed in checks.items()
    )
    missing_keys = F.array_except(rules.required, F.map_keys(_members(node)))
    required_violations = F.transform(
        missing_keys, lambda key: F.format_string("%s.%s: required", node.path, key)
    )
    return F.concat(
        F.array_compact(F.array(*violations)),
        F.coalesce(required_violations, F.array()),
    )
