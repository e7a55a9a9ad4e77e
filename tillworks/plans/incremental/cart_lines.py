"""Lines of each cart's latest version, partitioned by month and updated from cart edits.

An emptied cart leaves one tombstone row in a dedicated partition. Without it, a late-arriving
stale version would restore the cart's lines.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label
from tillworks.functions.numbers import total
from tillworks.operators.dedup import last_per_key
from tillworks.operators.joins import broadcast_if_small, pin_and_check_broadcast
from tillworks.operators.lineage import pin
from tillworks.operators.tables import union_with_label, union_all
from tillworks.plans.cleaning.rules import cart_lines
from tillworks.plans.incremental.quarantine import quarantine_invalid_updates
from tillworks.sources.folder_table import FolderTable
from tillworks.sources.warehouse import FolderWarehouse

log = logging.getLogger(__name__)

EMPTIED = "emptied"


def lines_table(warehouse: FolderWarehouse) -> FolderTable:
    """Return the ``cart_lines`` table, partitioned by the UTC month of each line's date."""
    partition = F.when(F.col("line_no").isNull(), EMPTIED).otherwise(
        month_label("date")
    )
    return warehouse.table("cart_lines", partition)


def change_log(warehouse: FolderWarehouse, version: int) -> FolderTable:
    """Return the log of rows ``removed`` and ``added`` in a given version of ``cart_lines``."""
    return warehouse.table(f"cart_line_changes/{version:09d}")


def read_current_lines(warehouse: FolderWarehouse) -> DataFrame:
    """Read the stored lines with their line number and cart version, excluding tombstones."""
    lines = lines_table(warehouse).read().dropna(subset="line_no")
    return lines.withColumn("version", F.col("revision.version")).drop("revision")


def load_cart_lines(carts: DataFrame, warehouse: FolderWarehouse) -> None:
    """Overwrite the table with the lines of the latest record for each non-null cart id.

    The table's ``progress`` is the version of this load. Every later version has a change log.
    """
    table = lines_table(warehouse)
    latest_carts = _get_latest_carts(carts.dropna(subset="id"), is_edit=False)
    lines = cart_lines(latest_carts, "revision", keep_empty=True)
    table.replace(lines, progress=table.state().version + 1)


def merge_cart_edits(edits: DataFrame, warehouse: FolderWarehouse) -> list[str]:
    """Replace all lines of each cart that has a newer version and return the months rewritten.

    Other monthly partitions are untouched. Stale and duplicate edits are ignored.
    """
    table = lines_table(warehouse)
    incoming = _get_latest_carts(
        quarantine_invalid_updates(edits, warehouse, "cart_updates"), is_edit=True
    )
    log_table = change_log(warehouse, table.state().version + 1)
    if not log_table.replace(_compute_changes(table, incoming)):
        return []

    removed = log_table.read().filter(F.col("change") == "removed").select("cart_id")
    added = log_table.read().filter(F.col("change") == "added").drop("change")
    affected_partitions = table.partitions_of(log_table.read())
    unchanged = table.read(affected_partitions).join(
        broadcast_if_small(removed), "cart_id", "left_anti"
    )
    table.replace(union_all([unchanged, added]), affected_partitions)
    months = sorted(set(affected_partitions) - {EMPTIED})
    log.info("rewrote the cart lines of %s", months)
    return months


def summarize_month_changes(
    before: DataFrame, after: DataFrame, rewritten_months: Collection[str]
) -> DataFrame:
    """Summarize a merge by month: line counts before and after, final units and a rewrite flag."""
    is_after = F.col("state") == "after"
    return (
        union_with_label({"before": before, "after": after}, "state")
        .groupBy(month_label("date").alias("month"))
        .agg(
            F.count_if(~is_after).alias("lines_before"),
            F.count_if(is_after).alias("lines_after"),
            total(F.when(is_after, F.col("quantity"))).alias("units_after"),
        )
        .withColumn("rewritten", F.col("month").isin(*rewritten_months))
    )


def _compute_changes(table: FolderTable, incoming: DataFrame) -> DataFrame:
    """Return the stored rows superseded by the incoming carts, and the rows to add."""
    incoming, can_broadcast = pin_and_check_broadcast(incoming, ["id", "revision"])
    incoming_revisions = incoming.select(
        F.col("id").alias("cart_id"), F.col("revision").alias("offer")
    )
    if can_broadcast:
        matched = pin(table.read().join(F.broadcast(incoming_revisions), "cart_id"))
    else:
        # Find the affected months from one row per cart, so only their lines are shuffled.
        first_lines = table.read().filter(F.coalesce("line_no", F.lit(1)) == 1)
        months = table.partitions_of(
            first_lines.join(incoming_revisions, "cart_id", "left_semi")
        )
        matched = pin(table.read(months).join(incoming_revisions, "cart_id"))
    is_newer = F.col("offer") > F.col("revision")
    stale_ids = matched.filter(~is_newer).select(F.col("cart_id").alias("id"))
    changes = {
        "removed": matched.filter(is_newer).drop("offer"),
        "added": cart_lines(
            incoming.join(stale_ids, "id", "left_anti"), "revision", keep_empty=True
        ),
    }
    return union_with_label(changes, "change")


def _get_latest_carts(carts: DataFrame, is_edit: bool) -> DataFrame:
    """Return the latest row per id by ``revision``: version, fetch time, ``is_edit``, then seq."""
    revision = F.struct(
        F.col("__v").alias("version"),
        "fetched_at",
        F.lit(is_edit).alias("is_edit"),
        "seq",
    )
    versioned_carts = carts.select(
        "id", "userId", "date", "products", revision.alias("revision")
    )
    return last_per_key(versioned_carts, ["id"], ["revision"])
