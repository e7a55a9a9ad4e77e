"""Parse, validate and flatten the string cells of raw snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillworks.functions.dates import parse_instant
from tillworks.functions.text import empty_to_null
from tillworks.schemas import (
    SOURCE_SCHEMAS,
    STRING,
    feed_order_columns,
    nested_field_names,
)
from tillworks.sources.snapshots import decode_cells

# Snapshot columns that must be parsed from strings into other types.
CHECKED_COLUMNS = {
    "products": ("price", "rating"),
    "carts": ("date", "products"),
    "users": ("name", "address"),
}

UNREADABLE = "unreadable"


def decode_snapshot(df: DataFrame, entity: str) -> DataFrame:
    """Parse a snapshot into typed columns and drop passwords.

    Malformed cells become null, and their raw text is kept in the ``unreadable`` map, keyed by
    column name. Null and empty cells are treated as missing rather than malformed.
    """
    checked_columns = CHECKED_COLUMNS[entity]
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    normalized = df.withColumns({name: empty_to_null(name) for name in string_columns})
    decoded = decode_cells(
        normalized.withColumn("cells", F.struct(*checked_columns)),
        SOURCE_SCHEMAS[entity],
    )

    def get_malformed_text(name: str) -> Column:
        value = parse_instant(F.col(name)) if name == "date" else F.col(name)
        return F.when(value.isNull(), F.col("cells")[name])

    error_map = F.map_from_arrays(
        F.lit(list(checked_columns)), F.array(*map(get_malformed_text, checked_columns))
    )
    malformed = F.map_filter(error_map, lambda _, text: text.isNotNull())
    return decoded.withColumn(UNREADABLE, malformed).drop("cells", "password")


def unreadable_cells(decoded: DataFrame) -> DataFrame:
    """Return the record, column name and raw text of each malformed cell in a decoded snapshot."""
    errors = F.explode_outer(UNREADABLE).alias("column_name", "text")
    return decoded.select(*feed_order_columns(decoded), "id", errors).dropna(
        subset="column_name"
    )


def count_malformed_cells(decoded: DataFrame, entity: str) -> DataFrame:
    """Count non-empty and malformed cells per checked column, and locate the first malformed one.

    ``first_seq`` is that record's ``seq``, or its page id if the snapshot was built from pages.
    """

    def summarize_column(name: str) -> Column:
        is_malformed = F.map_contains_key(UNREADABLE, name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_malformed | F.col(name).isNotNull()).alias("n_checked"),
            F.count_if(is_malformed).alias("n_malformed"),
            F.min(F.when(is_malformed, F.col(feed_order_columns(decoded)[0]))).alias(
                "first_seq"
            ),
        )

    summaries = F.array(*map(summarize_column, CHECKED_COLUMNS[entity]))
    return decoded.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def flatten_nested_cells(decoded: DataFrame, entity: str) -> DataFrame:
    """Flatten nested columns into one row per leaf value and one row per malformed cell.

    ``path`` uses dot notation with 1-based array indices, e.g. ``products.2.quantity``.
    """
    entry_arrays = []
    for name in nested_field_names(SOURCE_SCHEMAS[entity]):
        error_entry = _build_field_entry(
            F.lit(name), F.lit(None), F.lit(None), readable=False
        )
        leaves = _flatten_leaves(
            F.col(name), SOURCE_SCHEMAS[entity][name].dataType, F.lit(name)
        )
        entry_arrays.append(
            F.when(F.map_contains_key(UNREADABLE, name), error_entry).otherwise(leaves)
        )
    fields = decoded.select(
        *feed_order_columns(decoded), F.inline(F.concat(*entry_arrays))
    )
    return fields.filter(
        "text_value IS NOT NULL OR number_value IS NOT NULL OR NOT readable"
    )


def _flatten_leaves(value: Column, data_type: DataType, path: Column) -> Column:
    def extend_path(segment: Column) -> Column:
        return F.concat_ws(".", path, segment.cast("string"))

    if isinstance(data_type, StructType):
        return F.concat(
            *(
                _flatten_leaves(value[f.name], f.dataType, extend_path(F.lit(f.name)))
                for f in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        return F.flatten(
            F.transform(
                value,
                lambda item, i: _flatten_leaves(
                    item, data_type.elementType, extend_path(i + 1)
                ),
            )
        )
    if data_type == STRING:
        return _build_field_entry(path, value, F.lit(None), readable=True)
    return _build_field_entry(path, F.lit(None), value, readable=True)


def _build_field_entry(
    path: Column, text: Column, number: Column, readable: bool
) -> Column:
    return F.array(
        F.struct(
            path.alias("path"),
            text.cast("string").alias("text_value"),
            number.cast("double").alias("number_value"),
            F.lit(readable).alias("readable"),
        )
    )
