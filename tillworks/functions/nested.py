"""Parse JSON strings into typed structs and arrays.

Leaf fields are read as strings and then converted individually, so a malformed value nulls only
that field rather than the enclosing record or page.
"""

import secrets
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tillworks.functions.numbers import parse_decimal, parse_whole
from tillworks.schemas import DOUBLE, LONG, STRING, record

Converters = Mapping[DataType, Callable[[Column], Column]]

FROM_TEXT: Converters = {LONG: parse_whole, DOUBLE: parse_decimal}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ENVELOPE_KEYS = [secrets.token_hex(8), secrets.token_hex(8)]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json_strict(
    text: Column, schema: DataType, options: Mapping[str, str] = STRICT_JSON
) -> Column:
    """Parse text containing exactly one JSON value matching ``schema``; otherwise return null.

    On its own, ``from_json`` ignores trailing text and accepts an object as a one-element array.
    Wrapping the input in an envelope prevents both. The envelope keys are randomized per process,
    so input that closes the envelope early cannot forge them, and any other key fails validation.
    """
    value_key, end_key = ENVELOPE_KEYS
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"held":{{"{value_key}":['), text, F.lit(f'],"{end_key}":[]}}}}')
        ),
        record(held=MapType(STRING, ArrayType(schema)), fault=STRING),
        {**options, "columnNameOfCorruptRecord": "fault"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull() & (
            F.map_keys(parsed["held"]) == F.lit(ENVELOPE_KEYS)
        )
        values = parsed["held"][value_key]
        return F.when(is_valid & (F.array_size(values) == 1), F.get(values, 0))

    return let(envelope, unwrap_envelope)


def with_string_leaves(data_type: DataType) -> DataType:
    """Return the same nested type with every leaf type replaced by string."""
    if isinstance(data_type, StructType):
        return record(
            **{field.name: with_string_leaves(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_leaves(data_type.elementType))
    return STRING


def convert_leaves(
    value: Column, data_type: DataType, converters: Converters
) -> Column:
    """Convert each leaf field using the converter for its type in ``data_type``, if any."""
    if isinstance(data_type, StructType):
        fields = (
            convert_leaves(value[field.name], field.dataType, converters).alias(
                field.name
            )
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return F.transform(
            value, lambda element: convert_leaves(element, element_type, converters)
        )
    return converters[data_type](value) if data_type in converters else value


def decode_field(text: Column, data_type: DataType) -> Column:
    """Parse the string value of a single JSON field as ``data_type``."""
    if not isinstance(data_type, StructType | ArrayType):
        return convert_leaves(text, data_type, FROM_TEXT)
    open_bracket = "{" if isinstance(data_type, StructType) else "["
    parsed = F.from_json(
        F.when(text.startswith(open_bracket), text), with_string_leaves(data_type)
    )
    return let(parsed, lambda value: convert_leaves(value, data_type, FROM_TEXT))


def iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the dotted path and data type of every non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType
