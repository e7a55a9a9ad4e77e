"""Type 2 slowly changing dimension (SCD) validity periods from timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.ranking import with_position


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and period during which ``tracked_cols`` are unchanged.

    Each period has a 1-based ``version`` and spans ``valid_from`` up to ``valid_to``; the latest is
    flagged ``is_current``. The input must be unique on key and time. Null times sort first.

    Adjacent rows are joined on global row position instead of using a window per key, so a key
    with a third of all rows is still processed by many tasks.
    """
    order_by = [key, F.asc_nulls_first(time_col)]
    state = F.struct(*tracked_cols)

    def with_offset_value(
        indexed: DataFrame, offset: int, value: Column, name: str
    ) -> DataFrame:
        shifted = indexed.select(key, F.col("position") - offset, value)
        return indexed.join(
            shifted.toDF(key, "position", name), [key, "position"], "left"
        )

    history = with_position(df.select(key, time_col, *tracked_cols), order_by)
    changes = with_offset_value(history, -1, state, "before").filter(
        ~state.eqNullSafe(F.col("before"))
    )
    versions = with_position(changes.select(key, time_col, *tracked_cols), order_by)
    first_positions = versions.groupBy(key).agg(
        F.min("position").alias("first_position")
    )
    periods = with_offset_value(versions, 1, F.col(time_col), "valid_to")
    return lookup(periods, first_positions, key, keyed_like=versions).select(
        key,
        (F.col("position") - F.col("first_position") + 1).alias("version"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
