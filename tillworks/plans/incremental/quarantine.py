"""Quarantine for updates that cannot be merged because their id is null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.warehouse import FolderWarehouse


def quarantine_invalid_updates(
    updates: DataFrame, warehouse: FolderWarehouse, feed_name: str
) -> DataFrame:
    """Append updates with a null id to ``quarantined_<feed_name>`` and return the rest.

    Quarantined rows are deduplicated by ``seq`` across batches and stored without passwords.
    """
    quarantine = warehouse.table(f"quarantined_{feed_name}")
    rejected = (
        updates.filter(F.col("id").isNull()).drop("password").dropDuplicates(["seq"])
    )
    if quarantine.exists():
        rejected = rejected.join(quarantine.read(), "seq", "left_anti")
    quarantine.append(rejected)
    return updates.filter(F.col("id").isNotNull())
