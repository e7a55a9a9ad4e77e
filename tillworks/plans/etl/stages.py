"""The refresh as three standalone stages: extract to raw CSV, transform to clean CSV, and load."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.lineage import pin, pin_with_metrics
from tillworks.operators.tables import union_with_label
from tillworks.plans.cleaning.rules import clean_all
from tillworks.plans.etl.cells import (
    UNREADABLE,
    decode_snapshot,
    count_malformed_cells,
    unreadable_cells,
)
from tillworks.plans.etl.ingest import QUARANTINED_PAGES, ingest_pages
from tillworks.plans.etl.new_columns import pack_new_fields, unpack_new_fields
from tillworks.plans.etl.refresh import load_tables
from tillworks.schemas import ENTITIES, SNAPSHOT_SCHEMAS, feed_order_columns
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import write_csv
from tillworks.sources.locations import open_warehouse, read_pages
from tillworks.sources.snapshots import (
    read_export,
    read_snapshot,
    write_export,
    write_snapshot,
)

log = logging.getLogger(__name__)

UNREADABLE_CELLS = "unreadable_cells.csv"


class StrictTransformResult(NamedTuple):
    """Whether the strict transform wrote its exports, and its validation results per column."""

    published: bool
    findings: DataFrame


def run_extract(
    spark: SparkSession,
    source_dir: str,
    snapshot_dir: str,
    keep_new_columns: bool = False,
) -> dict[str, int]:
    """Overwrite the three raw snapshots from the landed pages and return their row counts.

    Records are not cleaned or merged, and each keeps its ``page_id`` and ``position``. Invalid
    pages go to ``quarantined_pages.csv`` in the same folder. With ``keep_new_columns``, fields
    outside the schema become extra columns.
    """
    ingested = ingest_pages(
        read_pages(spark, source_dir), new_fields=keep_new_columns, passwords=True
    )
    write_csv(ingested.unusable, f"{snapshot_dir}/{QUARANTINED_PAGES}.csv")
    feeds = {
        entity: unpack_new_fields(records) for entity, records in ingested.feeds.items()
    }
    return write_snapshots(spark, feeds, snapshot_dir)


def run_transform(
    spark: SparkSession,
    snapshot_dir: str,
    export_dir: str,
    loaded_at: datetime | None = None,
) -> dict[str, int]:
    """Clean the snapshots, overwrite the three exports and return their row counts.

    Unparseable values are treated as null and listed in ``unreadable_cells.csv``. Extra product
    and user columns pass through unchanged.
    """
    snapshots = read_snapshots(spark, snapshot_dir)
    return _clean_and_export(
        spark, snapshots, _decode_snapshots(spark, snapshots), export_dir, loaded_at
    )


def run_strict_transform(
    spark: SparkSession, snapshots: Mapping[str, DataFrame], export_dir: str
) -> StrictTransformResult:
    """Validate all snapshots and overwrite the exports only if no value is malformed."""
    decoded = _decode_snapshots(spark, snapshots)
    findings, metrics = pin_with_metrics(
        union_with_label(
            {
                entity: count_malformed_cells(df, entity)
                for entity, df in decoded.items()
            },
            "entity",
        ),
        n_malformed=F.sum("n_malformed"),
    )
    published = metrics["n_malformed"] == 0
    if published:
        _clean_and_export(spark, snapshots, decoded, export_dir, None)
    else:
        log.warning(
            "exports left as they were: %d malformed values", metrics["n_malformed"]
        )
    return StrictTransformResult(
        published, findings.withColumn("published", F.lit(published))
    )


def run_load(
    spark: SparkSession,
    export_dir: str,
    warehouse_location: str,
    entities: Sequence[str] = ENTITIES,
) -> dict[str, int]:
    """Overwrite warehouse tables with their typed exports and return their row counts."""
    exports = read_exports(spark, export_dir, entities)
    return load_tables(exports, open_warehouse(spark, warehouse_location))


def write_snapshots(
    spark: SparkSession, feeds: Mapping[str, DataFrame], snapshot_dir: str
) -> dict[str, int]:
    """Overwrite each entity's raw snapshot and return the row counts."""
    row_counts = run_concurrently(
        spark, lambda entity: write_snapshot(feeds[entity], snapshot_dir, entity), feeds
    )
    log.info("wrote raw snapshots: %s", row_counts)
    return row_counts


def read_snapshots(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Read the three raw snapshots, keyed by entity."""
    return run_concurrently(
        spark, partial(read_snapshot, spark, snapshot_dir), ENTITIES
    )


def write_exports(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> dict[str, int]:
    """Overwrite each entity's clean export and return the row counts."""
    row_counts = run_concurrently(
        spark, lambda entity: write_export(tables[entity], export_dir, entity), tables
    )
    log.info("wrote clean exports: %s", row_counts)
    return row_counts


def read_exports(
    spark: SparkSession, export_dir: str, entities: Sequence[str] = ENTITIES
) -> dict[str, DataFrame]:
    """Read the clean exports as typed DataFrames, keyed by entity."""
    return run_concurrently(spark, partial(read_export, spark, export_dir), entities)


def _extra_columns(snapshot: DataFrame, entity: str) -> list[str]:
    declared = {*SNAPSHOT_SCHEMAS[entity].names, *feed_order_columns(snapshot)}
    return [name for name in snapshot.columns if name not in declared]


def _decode_snapshots(
    spark: SparkSession, snapshots: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Decode and materialize the snapshots so validation and export share one expensive pass."""

    def decode(entity: str) -> DataFrame:
        df = snapshots[entity]
        return pin(
            decode_snapshot(pack_new_fields(df, _extra_columns(df, entity)), entity)
        )

    return run_concurrently(spark, decode, snapshots)


def _clean_and_export(
    spark: SparkSession,
    snapshots: Mapping[str, DataFrame],
    decoded: Mapping[str, DataFrame],
    export_dir: str,
    loaded_at: datetime | None,
) -> dict[str, int]:
    parse_errors = union_with_label(
        {entity: unreadable_cells(df) for entity, df in decoded.items()}, "entity"
    )
    log.info(
        "%d unreadable values",
        write_csv(parse_errors, f"{export_dir}/{UNREADABLE_CELLS}"),
    )
    records = {entity: df.drop(UNREADABLE) for entity, df in decoded.items()}
    tables = {
        entity: unpack_new_fields(df, _extra_columns(snapshots[entity], entity))
        for entity, df in clean_all(records, loaded_at).items()
    }
    return write_exports(spark, tables, export_dir)
