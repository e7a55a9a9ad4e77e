"""Parse landed responses from the shop's REST API into typed records.

A page is valid if its body is one complete JSON array of objects, regardless of HTTP status.
An invalid page yields no records, even if its body starts with complete ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from tillworks.functions.nested import decode_field, let, parse_json_strict
from tillworks.schemas import CLEAN_SCHEMAS, SOURCE_SCHEMAS, STRING, record

# All top-level fields of a record as strings, preserving source order and duplicate keys.
RAW_FIELDS_TYPE = MapType(STRING, STRING)

NEW_FIELDS = "new_fields"


def parse_page_objects(body: Column, element_type: DataType) -> Column:
    """Parse a page body into an array of ``element_type``, or null if the body is invalid."""
    return let(
        parse_json_strict(body, ArrayType(element_type)),
        lambda objects: F.when(
            F.forall(objects, lambda item: item.isNotNull()), objects
        ),
    )


def record_count(body: Column) -> Column:
    """Count the objects in a page body without keeping any fields; null if the body is invalid."""
    return F.array_size(parse_page_objects(body, record()))


def failure_reason(status: Column) -> Column:
    """Classify an invalid page's failure by its HTTP status."""
    return (
        F.when(status.isNull(), "no_response")
        .when(~status.between(200, 299), "http_error")
        .otherwise("unreadable")
    )


def deduplicate_map_entries(raw_fields: Column) -> Column:
    """Return the entries of a ``RAW_FIELDS_TYPE`` map, keeping the last value for each key."""
    return let(
        F.reverse(F.map_entries(raw_fields)),
        lambda entries: F.filter(
            entries,
            lambda entry, i: F.array_position(entries["key"], entry["key"]) == i + 1,
        ),
    )


def parse_page_records(
    body: Column, entity: str, *, new_fields: bool, passwords: bool
) -> Column:
    """Parse a page body once into typed records, or null if the body is invalid.

    Missing fields and type mismatches become null. With ``new_fields``, fields not declared in any
    schema are kept as strings in the ``NEW_FIELDS`` map.
    """
    fields = [
        field
        for field in SOURCE_SCHEMAS[entity]
        if passwords or field.name != "password"
    ]

    def decode_record(raw: Column) -> Column:
        return F.struct(
            *(decode_field(raw[f.name], f.dataType).alias(f.name) for f in fields)
        )

    def decode_with_new_fields(raw: Column) -> Column:
        # Cart fields are not carried onto cart lines, so they cannot collide with clean columns.
        clean_columns = () if entity == "carts" else CLEAN_SCHEMAS[entity].names
        declared_names = {
            name.lower() for name in (*SOURCE_SCHEMAS[entity].names, *clean_columns)
        }
        undeclared_fields = F.map_filter(
            raw, lambda key, _: ~F.lower(key).isin(*sorted(declared_names))
        )
        return decode_record(raw).withField(NEW_FIELDS, undeclared_fields)

    if not new_fields:
        return F.transform(
            parse_page_objects(body, record(**{f.name: STRING for f in fields})),
            decode_record,
        )
    return F.transform(
        parse_page_objects(body, RAW_FIELDS_TYPE),
        lambda raw: let(
            F.map_from_entries(deduplicate_map_entries(raw)), decode_with_new_fields
        ),
    )


def explode_records(pages: DataFrame, records: Column | str) -> DataFrame:
    """Explode pages to one row per record with ``page_id``, 1-based ``position`` and its fields."""
    return pages.select(
        "page_id", F.posexplode(records).alias("index", "record")
    ).select("page_id", (F.col("index") + 1).cast("long").alias("position"), "record.*")


def read_records(pages: DataFrame, entity: str) -> DataFrame:
    """Return the records from an entity's valid pages, for jobs that need no other page data."""
    records = parse_page_records(
        F.col("body"), entity, new_fields=False, passwords=True
    )
    return explode_records(pages.filter(F.col("endpoint") == entity), records)
