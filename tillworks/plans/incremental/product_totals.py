"""Unit totals per product, maintained incrementally from the cart-line change log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.tables import union_all
from tillworks.plans.incremental.cart_lines import change_log, lines_table
from tillworks.sources.warehouse import FolderWarehouse

TOTALS_TABLE = "product_totals"


def update_product_totals(warehouse: FolderWarehouse) -> None:
    """Update the totals to the current version of the cart lines.

    Each row shows the last update: ``units_before``, ``units_removed``, ``units_added`` and
    ``units_after``. The totals record the last processed version, so each merge is counted exactly
    once, even if a job failed between the merge and this call. Totals are fully recomputed only
    on the first run and after a full reload of the lines.
    """
    totals = warehouse.table(TOTALS_TABLE)
    lines = lines_table(warehouse)
    processed_version = totals.state().progress
    lines_state = lines.state()
    if processed_version == lines_state.version:
        return
    if processed_version < lines_state.progress:
        change_dfs = [lines.read().withColumn("change", F.lit("before"))]
    else:
        previous_totals = totals.read().select(
            "product_id",
            F.col("units_after").alias("quantity"),
            F.lit("before").alias("change"),
        )
        pending_versions = range(processed_version + 1, lines_state.version + 1)
        change_dfs = [
            previous_totals,
            *(change_log(warehouse, version).read() for version in pending_versions),
        ]

    def sum_units(change_type: str) -> Column:
        return total(F.when(F.col("change") == change_type, F.col("quantity"))).alias(
            f"units_{change_type}"
        )

    units_after = F.col("units_before") - F.col("units_removed") + F.col("units_added")
    aggregated = (
        union_all(change_dfs)
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(sum_units("before"), sum_units("removed"), sum_units("added"))
    )
    totals.replace(
        aggregated.withColumn("units_after", units_after), progress=lines_state.version
    )
