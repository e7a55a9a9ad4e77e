"""Derive the feed order of records in text files that have no ordering column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin
from tillworks.operators.ranking import with_running_totals


def with_file_order(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Prepend a 1-based row number column to a file scan, ordered by file path and then by line.

    Sorts only one summary row per file split, avoiding a global sort of the data.
    """
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = pin(
        scan_df.withColumns(
            {"_split": split_key, "_line": F.monotonically_increasing_id()}
        )
    )
    splits_df = indexed_df.groupBy("_split").agg(
        F.max("_line").alias("_last"), F.count("*").alias("_size")
    )
    offsets_df = with_running_totals(splits_df, ["_split"], _end=F.col("_size"))
    row_number = F.col("_end") - F.col("_last") + F.col("_line")
    return lookup(indexed_df, offsets_df, "_split").select(
        row_number.alias(column_name), *scan_df.columns
    )
