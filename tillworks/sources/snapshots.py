"""Read and write the raw CSV snapshots and clean CSV exports passed between the three stages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillworks.functions.literals import from_literal, to_literal
from tillworks.functions.numbers import nan_to_null, parse_decimal
from tillworks.schemas import (
    CLEAN_SCHEMAS,
    DOUBLE,
    FEED_ORDER_SCHEMAS,
    SNAPSHOT_SCHEMAS,
    STRING,
    feed_order_columns,
    field_types,
    nested_field_names,
    with_text_fields,
)
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.file_order import with_file_order


def snapshot_path(folder: str, entity: str) -> str:
    """Return the path of an entity's raw snapshot."""
    return f"{folder}/raw_{entity}.csv"


def export_path(folder: str, entity: str) -> str:
    """Return the path of an entity's clean export."""
    return f"{folder}/clean_{entity}.csv"


def encode_cells(df: DataFrame) -> DataFrame:
    """Serialize nested columns as literal strings and replace NaN with null for CSV output."""
    nested_cols = {
        name: to_literal(F.col(name)) for name in nested_field_names(df.schema)
    }
    double_cols = {
        name: nan_to_null(F.col(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns({**nested_cols, **double_cols})


def write_snapshot(df: DataFrame, folder: str, entity: str) -> int:
    """Overwrite an entity's snapshot with all columns of ``df`` and return the row count."""
    return write_csv(encode_cells(df), snapshot_path(folder, entity))


def read_snapshot(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Read a snapshot with its feed order columns, leaving prices and nested values as strings.

    If the files have no feed order columns, ``seq`` is generated by file path and then by line.
    """
    df = read_csv(
        spark,
        snapshot_path(folder, entity),
        SNAPSHOT_SCHEMAS[entity],
        *FEED_ORDER_SCHEMAS,
    )
    return df if feed_order_columns(df) else with_file_order(df, "seq")


def restore_snapshot(
    spark: SparkSession, folder: str, entity: str, schema: StructType
) -> DataFrame:
    """Read the records written by ``write_snapshot`` back into their original ``schema``."""
    csv_schema = with_text_fields(schema, *nested_field_names(schema))
    df = read_csv(spark, snapshot_path(folder, entity), csv_schema)
    return decode_cells(df, schema).select(*schema.names)


def decode_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a price or nested value as ``data_type``, returning null if it is malformed."""
    return parse_decimal(cell) if data_type == DOUBLE else from_literal(cell, data_type)


def decode_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse price and nested columns into their ``schema`` types, skipping those already typed."""
    current_types = field_types(df.schema)
    return df.withColumns(
        {
            field.name: decode_cell(F.col(field.name), field.dataType)
            for field in schema
            if current_types.get(field.name) == STRING and field.dataType != STRING
        }
    )


def write_export(df: DataFrame, folder: str, entity: str) -> int:
    """Overwrite an entity's clean export and return the row count."""
    return write_csv(df, export_path(folder, entity))


def read_export(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Read a clean export with the warehouse's types and column order, dropping ``password``."""
    clean_schema = CLEAN_SCHEMAS[entity]
    df = read_csv(spark, export_path(folder, entity), clean_schema)
    extra_fields = [
        field
        for field in df.schema
        if field.name not in ("password", *clean_schema.names)
    ]
    return df.to(StructType([*clean_schema, *extra_fields]))
