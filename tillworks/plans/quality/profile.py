"""Profile missing, blank and distinct values in every leaf field of a nested table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillworks.functions.nested import iter_leaf_fields
from tillworks.functions.numbers import nan_to_null, total
from tillworks.functions.text import is_blank
from tillworks.operators.tables import create_metrics_table, union_all
from tillworks.schemas import DOUBLE, LONG, STRING, record


def profile_fields(records: DataFrame) -> DataFrame:
    """Return one row per leaf ``field``, by dotted path. Array fields are counted per element.

    All fields are unpivoted to (field, value) rows for one aggregation. Grouping by value spreads
    high-cardinality fields across tasks, while low-cardinality ones are reduced before the shuffle.
    """
    array_cols = [
        field.name for field in records.schema if isinstance(field.dataType, ArrayType)
    ]
    exploded_dfs = [records.select(F.explode(name).alias(name)) for name in array_cols]
    dfs = [records.drop(*array_cols), *exploded_dfs]
    values = union_all(map(_unpivot_fields, dfs))
    value_counts = values.groupBy(*values.columns).count()

    zero_count_rows = [
        (path, 0) for df in dfs for path, _ in iter_leaf_fields(df.schema)
    ]
    all_fields = create_metrics_table(
        records.sparkSession, zero_count_rows, record(field=STRING, count=LONG)
    )
    has_value = (
        F.col("text").isNotNull()
        | F.col("whole").isNotNull()
        | F.col("real").isNotNull()
    )
    is_blank_text = F.col("text").isNotNull() & is_blank("text")
    return (
        union_all([value_counts, all_fields])
        .groupBy("field")
        .agg(
            total("count").alias("n_values"),
            total(F.when(~has_value, F.col("count"))).alias("n_missing"),
            total(F.when(is_blank_text, F.col("count"))).alias("n_blank"),
            F.count_if(has_value).alias("n_distinct"),
        )
    )


def _unpivot_fields(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.inline(F.array(*(_value(*leaf) for leaf in iter_leaf_fields(rows.schema))))
    )


def _value(path: str, data_type: DataType) -> Column:
    """Wrap a leaf value in a struct's string, long or double field, so numbers stay numeric."""
    typed_values = dict.fromkeys(("text", "whole", "real"), F.lit(None))
    typed_values[{LONG: "whole", DOUBLE: "real"}.get(data_type, "text")] = F.col(path)
    return F.struct(
        F.lit(path).alias("field"),
        typed_values["text"].cast(STRING).alias("text"),
        typed_values["whole"].cast(LONG).alias("whole"),
        nan_to_null(typed_values["real"].cast(DOUBLE)).alias("real"),
    )
