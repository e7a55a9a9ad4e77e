"""Declared schemas of the source records, the landed tables and the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def field_types(schema: StructType) -> dict[str, DataType]:
    """Map each top-level field name to its data type."""
    return {field.name: field.dataType for field in schema}


def with_text_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` with the named fields typed as strings."""
    return record(**{**field_types(schema), **dict.fromkeys(names, STRING)})


def nested_field_names(schema: StructType) -> list[str]:
    """Return the names of the struct and array fields."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, StructType | ArrayType)
    ]


def feed_order_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that define arrival order, or an empty list if it has none."""
    columns = set(df.columns)
    return next(
        (schema.names for schema in FEED_ORDER_SCHEMAS if set(schema.names) <= columns),
        [],
    )


ENTITIES = ("products", "carts", "users")

# Records as returned by the shop's REST API.
SOURCE_SCHEMAS = {
    "products": record(
        id=LONG,
        title=STRING,
        price=DOUBLE,
        description=STRING,
        category=STRING,
        image=STRING,
        rating=record(rate=DOUBLE, count=LONG),
    ),
    "carts": record(
        id=LONG,
        userId=LONG,
        date=STRING,
        products=ArrayType(record(productId=LONG, quantity=DOUBLE)),
        __v=LONG,
    ),
    "users": record(
        address=record(
            geolocation=record(lat=STRING, long=STRING),
            city=STRING,
            street=STRING,
            number=LONG,
            zipcode=STRING,
        ),
        id=LONG,
        email=STRING,
        username=STRING,
        password=STRING,
        name=record(firstname=STRING, lastname=STRING),
        phone=STRING,
        __v=LONG,
    ),
}

# Raw CSV snapshot rows. Fields that may be malformed remain strings until they are decoded.
SNAPSHOT_SCHEMAS = {
    "products": with_text_fields(SOURCE_SCHEMAS["products"], "price", "rating"),
    "carts": with_text_fields(SOURCE_SCHEMAS["carts"], "products"),
    "users": with_text_fields(SOURCE_SCHEMAS["users"], "address", "name"),
}

# Landing zone tables. ``seq``, ``page_id`` and ``fetched_at`` are added at ingestion.
LANDING_SCHEMAS = {
    "api_pages": record(
        page_id=LONG, endpoint=STRING, fetched_at=TIMESTAMP, status=INT, body=STRING
    ),
    "raw_products": record(seq=LONG, **field_types(SOURCE_SCHEMAS["products"])),
    "raw_carts": record(
        seq=LONG, **field_types(SOURCE_SCHEMAS["carts"]), fetched_at=TIMESTAMP
    ),
    "raw_users": record(seq=LONG, **field_types(SOURCE_SCHEMAS["users"])),
    "product_updates": record(
        seq=LONG, **field_types(SOURCE_SCHEMAS["products"]), fetched_at=TIMESTAMP
    ),
    "cart_updates": record(
        seq=LONG, **field_types(SOURCE_SCHEMAS["carts"]), fetched_at=TIMESTAMP
    ),
    "user_updates": record(
        seq=LONG, **field_types(SOURCE_SCHEMAS["users"]), fetched_at=TIMESTAMP
    ),
    "snapshot_products": record(seq=LONG, **field_types(SNAPSHOT_SCHEMAS["products"])),
    "snapshot_carts": record(seq=LONG, **field_types(SNAPSHOT_SCHEMAS["carts"])),
    "snapshot_users": record(seq=LONG, **field_types(SNAPSHOT_SCHEMAS["users"])),
}

# Sort keys that order records within a feed, most significant first. Records parsed from API pages
# use ``page_id`` and ``position``; all others use ``seq``.
PAGE_ORDER_SCHEMA = record(page_id=LONG, position=LONG)
FEED_ORDER_SCHEMAS = (PAGE_ORDER_SCHEMA, record(seq=LONG))

# Warehouse star schema. The grain of ``carts`` is one row per cart line.
CLEAN_SCHEMAS = {
    "products": record(
        id=LONG,
        title=STRING,
        price=DOUBLE,
        description=STRING,
        category=STRING,
        image=STRING,
        rating_rate=DOUBLE,
        rating_count=LONG,
        price_tier=STRING,
        high_rated=BOOLEAN,
        loaded_at=TIMESTAMP,
    ),
    "carts": record(
        cart_id=LONG,
        user_id=LONG,
        date=TIMESTAMP,
        product_id=LONG,
        quantity=LONG,
        loaded_at=TIMESTAMP,
    ),
    "users": record(
        id=LONG,
        email=STRING,
        username=STRING,
        phone=STRING,
        full_name=STRING,
        city=STRING,
        zipcode=STRING,
        loaded_at=TIMESTAMP,
    ),
}
