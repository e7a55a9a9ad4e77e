"""Schema evolution: propagate new source fields to files and tables as extra columns.

Values are stored as strings (JSON for objects and arrays), so mixed-type fields lose no data.
Between a read and a write they are packed into the ``NEW_FIELDS`` map, so their names cannot
interfere with cleaning.
"""

from collections.abc import Collection, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.schemas import CLEAN_SCHEMAS
from tillworks.sources.pages import RAW_FIELDS_TYPE, NEW_FIELDS

# Carts are rebuilt as cart lines, so their undeclared fields are only kept in the snapshot.
EXTENSIBLE_ENTITIES = ("products", "users")


def unpack_new_fields(df: DataFrame, keys: Iterable[str] | None = None) -> DataFrame:
    """Expand ``NEW_FIELDS``, if present, into one column per key, with no limit on key count.

    If ``keys`` is not provided, they are discovered with an extra scan of the data.
    """
    if NEW_FIELDS not in df.columns:
        return df
    if keys is None:
        distinct_keys = df.select(F.explode(F.map_keys(NEW_FIELDS))).distinct()
        keys = [key for (key,) in distinct_keys.collect()]
    declared_columns = df.drop(NEW_FIELDS).columns
    fields = F.col(NEW_FIELDS)
    names = column_names(keys, declared_columns)
    return df.select(
        *declared_columns,
        *(
            fields[key].alias(name, metadata={"key": key})
            for key, name in names.items()
        ),
    )


def pack_new_fields(df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Move the string columns in ``extra_columns``, if any, into the ``NEW_FIELDS`` map."""
    if not extra_columns:
        return df
    declared_columns = [name for name in df.columns if name not in set(extra_columns)]
    return df.select(
        *declared_columns,
        columns_to_map(extra_columns, extra_columns).alias(NEW_FIELDS),
    )


def columns_to_map(keys: Sequence[str], columns: Sequence[str]) -> Column:
    """Build a map from ``keys`` to the values of string ``columns``, escaping the column names."""
    values = F.array(*(F.col(f"`{name.replace('`', '``')}`") for name in columns))
    return F.map_from_arrays(F.lit(list(keys)), values).cast(RAW_FIELDS_TYPE)


def column_names(
    keys: Iterable[str], existing_columns: Collection[str] = ()
) -> dict[str, str]:
    """Map each key to a column name, adding a numeric suffix on case-insensitive collisions."""
    keys = sorted(keys)
    reserved = {key.lower() for key in keys}
    names = {}
    used = {"", *(name.lower() for name in existing_columns)}
    for key in keys:
        name = key
        if name.lower() in used:
            candidates = (f"{key}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used | reserved
            )
        used.add(name.lower())
        names[key] = name
    return names


def unpivot_new_columns(df: DataFrame, declared_columns: Collection[str]) -> DataFrame:
    """Unpivot undeclared columns into (``id``, ``column_name``, ``value``) rows, dropping nulls."""
    extra_columns = [
        column for column in df.schema if column.name not in declared_columns
    ]
    keys = [column.metadata.get("key", column.name) for column in extra_columns]
    fields = F.explode(columns_to_map(keys, [column.name for column in extra_columns]))
    return df.select("id", fields.alias("column_name", "value")).dropna(subset="value")


def count_new_column_values(table: DataFrame, entity: str) -> DataFrame:
    """Count non-null values per new column of a stored table, omitting all-null columns."""
    return (
        unpivot_new_columns(table, CLEAN_SCHEMAS[entity].names)
        .groupBy("column_name")
        .agg(F.count("*").alias("n_filled"))
        .withColumn("n_rows", table.agg(F.count("*")).scalar())
    )
