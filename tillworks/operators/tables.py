"""Helpers for combining DataFrames, conforming them to a schema and creating small tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all tables, prepending ``label_col`` with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row, without a join."""
    unioned = union_all(aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).where(F.lit(False))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Missing ones become null; extra ones raise."""
    extra_cols = sorted(set(df.columns) - set(schema.names))
    if extra_cols:
        raise ValueError(f"the stored table has no column {', '.join(extra_cols)}")
    return df.to(schema)


def create_metrics_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job metrics, using Arrow so no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
