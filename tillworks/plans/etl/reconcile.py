"""Row-level reconciliation of two loads, e.g. to validate a warehouse migration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.hashing import fingerprint
from tillworks.functions.numbers import total
from tillworks.operators.tables import union_with_label
from tillworks.schemas import CLEAN_SCHEMAS


def reconcile(
    left: Mapping[str, DataFrame], right: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the matched, left-only and right-only rows of each clean table.

    Duplicates are counted, so an extra copy of a row is a mismatch. All declared columns except
    ``loaded_at`` are cast to their declared types and compared. Only row hashes are shuffled.
    """
    counts = {
        name: _compare_tables(left[name], right[name], schema)
        for name, schema in CLEAN_SCHEMAS.items()
    }
    return union_with_label(counts, "table_name")


def _compare_tables(left: DataFrame, right: DataFrame, schema: StructType) -> DataFrame:
    comparison_schema = StructType(
        [field for field in schema if field.name != "loaded_at"]
    )
    columns = [
        F.col(field.name).try_cast(field.dataType).alias(field.name)
        for field in comparison_schema
    ]
    n_left, n_right = F.col("left"), F.col("right")
    n_matched = F.least(n_left, n_right)
    return (
        union_with_label(
            {"left": left.select(*columns), "right": right.select(*columns)}, "side"
        )
        .groupBy(fingerprint(comparison_schema).alias("row"))
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(side)
                for side in ("left", "right")
            )
        )
        .agg(
            total(n_matched).alias("in_both"),
            total(n_left - n_matched).alias("only_left"),
            total(n_right - n_matched).alias("only_right"),
        )
    )
