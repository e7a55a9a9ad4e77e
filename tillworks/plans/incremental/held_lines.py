"""Handle late-arriving dimensions by holding cart lines until their product and user exist.

The feeds are fetched at different times, so a cart can reference a product or user that is not in
the warehouse yet. Report joins would drop such a line, so it is staged in ``held_cart_lines`` and
moved to ``resolved_cart_lines`` once the referenced records arrive.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.bloom import filter_by_bloom, exclude_by_bloom
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store
from tillworks.operators.tables import union_all
from tillworks.plans.cleaning.rules import cart_lines
from tillworks.sources.warehouse import FolderWarehouse

RESOLVED = "resolved_cart_lines"
HELD = "held_cart_lines"

LINE_COLUMNS = (
    "seq",
    "line_no",
    "cart_id",
    "user_id",
    "date",
    "product_id",
    "quantity",
)

# Maps each entity a line references to the singular form used in column names.
REFERENCE_TYPES = {"products": "product", "users": "user"}


def load_or_hold_lines(
    feeds: Mapping[str, DataFrame], warehouse: FolderWarehouse
) -> dict[str, int]:
    """Overwrite both tables from the raw feeds. A null foreign key does not count as missing.

    Bloom filters limit the joins to lines that may reference a missing id. The rest are written
    without a shuffle.
    """
    lines = cart_lines(feeds["carts"], "seq", F.col("fetched_at").alias("ready_at"))
    missing_ids = {
        ref: _find_missing_ids(lines, f"{ref}_id", feeds[entity])
        for entity, ref in REFERENCE_TYPES.items()
    }
    resolved, candidate_dfs = lines, []
    for ref, ids in missing_ids.items():
        candidate_dfs.append(filter_by_bloom(resolved, ids, f"{ref}_id"))
        resolved = exclude_by_bloom(resolved, ids, f"{ref}_id")
    candidates = store(union_all(candidate_dfs))
    for ref, ids in missing_ids.items():
        flag_col = f"awaits_{ref}"
        flagged = lookup(candidates, ids.withColumn(flag_col, F.lit(True)), f"{ref}_id")
        candidates = flagged.fillna(False, flag_col)
    ready, held = _split_ready_and_held(candidates)
    direct = union_all(df.select(*LINE_COLUMNS) for df in (resolved, ready))
    direct = direct.withColumn("released_at", F.lit(None).cast("timestamp"))
    return warehouse.replace_all({RESOLVED: direct, HELD: held})


def release(
    updates: Mapping[str, DataFrame], warehouse: FolderWarehouse
) -> dict[str, int]:
    """Release the held lines whose remaining references are resolved by these updates.

    Only held lines are read, and both tables are updated atomically, so a line is always in exactly
    one. ``released_at`` is the latest first-fetch time among the cart and its missing records.
    """
    lines = warehouse.read(HELD)
    for entity, ref in REFERENCE_TYPES.items():
        key, flag_col = f"{ref}_id", f"awaits_{ref}"
        arrivals = (
            updates[entity].groupBy("id").agg(F.min("fetched_at")).toDF(key, "at")
        )
        arrived_at = F.when(F.col(flag_col), F.col("at"))
        column_updates = {
            "ready_at": F.greatest("ready_at", arrived_at),
            flag_col: F.col(flag_col) & arrived_at.isNull(),
        }
        lines = lookup(lines, arrivals, key).withColumns(column_updates).drop("at")
    released, held = _split_ready_and_held(lines)
    return warehouse.replace_all({RESOLVED: released, HELD: held}, appended=[RESOLVED])


def read_line_statuses(warehouse: FolderWarehouse) -> DataFrame:
    """Read all lines with a ``direct``, ``released`` or ``held`` status and missing references."""
    resolved, held = warehouse.read_tables([RESOLVED, HELD]).values()
    no_product = F.col("awaits_product")
    no_user = F.col("awaits_user")
    status = F.when(no_product | no_user, "held").when(
        F.col("released_at").isNull(), "direct"
    )
    missing_refs = (
        F.when(no_product & no_user, "both")
        .when(no_product, "product")
        .when(no_user, "user")
    )
    return union_all([resolved, held]).select(
        *LINE_COLUMNS,
        status.otherwise("released").alias("status"),
        "released_at",
        missing_refs.alias("waiting_for"),
    )


def _find_missing_ids(lines: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Return the distinct ``key`` values in ``lines`` with no matching id in ``dimension``.

    Uses an aggregation because Spark may push an anti join below ``distinct``, which would
    shuffle every line's id and send all rows of a hot key to one task.
    """
    referenced_ids = lines.select(key, F.lit(False).alias("known"))
    existing_ids = dimension.select(F.col("id").alias(key), F.lit(True).alias("known"))
    ids = (
        union_all([referenced_ids, existing_ids])
        .dropna()
        .groupBy(key)
        .agg(F.max("known").alias("known"))
    )
    return store(ids.filter(~F.col("known")).select(key))


def _split_ready_and_held(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those with all references resolved and those still held."""
    lines = store(lines)
    is_held = F.col("awaits_product") | F.col("awaits_user")
    ready = lines.filter(~is_held).select(
        *LINE_COLUMNS, F.col("ready_at").alias("released_at")
    )
    return ready, lines.filter(is_held)
