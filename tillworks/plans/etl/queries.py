"""ETL jobs that read a landing directory, write to new locations and return the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import total
from tillworks.operators.tables import union_with_label, union_all
from tillworks.plans.cleaning.rules import clean_all, clean_carts
from tillworks.plans.etl import handoff, ingest, stages
from tillworks.plans.etl.cells import flatten_nested_cells, decode_snapshot
from tillworks.plans.etl.new_columns import (
    EXTENSIBLE_ENTITIES,
    count_new_column_values,
    unpivot_new_columns,
)
from tillworks.plans.etl.reconcile import reconcile
from tillworks.plans.etl.restart import EXPORTS, SNAPSHOTS, run_staged_refresh
from tillworks.schemas import (
    CLEAN_SCHEMAS,
    ENTITIES,
    LANDING_SCHEMAS,
    PAGE_ORDER_SCHEMA,
    SOURCE_SCHEMAS,
)
from tillworks.session import new_scratch_path, run_concurrently
from tillworks.sources.landing import read_entities, read_landed, read_updates
from tillworks.sources.locations import read_pages
from tillworks.sources.snapshots import decode_cells, restore_snapshot
from tillworks.sources.warehouse import FolderWarehouse, TableExistsError

# The free-text field of each entity best suited to verifying a CSV round trip.
TEXT_FIELD = {"products": "description", "carts": "date", "users": "email"}


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, uncleaned product records from all valid pages, with their feed order."""
    return ingest.flatten_products(_ingest_entity(spark, data_dir, "products"))


def ingest_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, uncleaned cart entries from all valid pages. Empty carts keep one row."""
    return ingest.flatten_carts(_ingest_entity(spark, data_dir, "carts"))


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, uncleaned user records from all valid pages, without passwords."""
    return ingest.flatten_users(_ingest_entity(spark, data_dir, "users"))


def extract_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot pages as CSV and return each record's position, a text value and a nested value."""
    snapshot_dir = new_scratch_path(spark, "snapshots")
    stages.run_extract(spark, data_dir, snapshot_dir)
    nested_value = {
        "products": F.col("rating.count"),
        "carts": F.array_size("products").cast("long"),
        "users": F.col("address.number"),
    }
    snapshots = {
        entity: decode_cells(df, SOURCE_SCHEMAS[entity]).select(
            "page_id",
            "position",
            "id",
            F.col(TEXT_FIELD[entity]).alias("text_value"),
            nested_value[entity].alias("nested_value"),
        )
        for entity, df in stages.read_snapshots(spark, snapshot_dir).items()
    }
    return union_with_label(snapshots, "entity")


def staged_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a staged refresh that keeps undeclared fields and return their values at each stage."""
    warehouse = FolderWarehouse.new(spark)
    run_dir = new_scratch_path(spark, "staged-run")
    run_staged_refresh(spark, data_dir, run_dir, warehouse.root, keep_new_columns=True)
    outputs = {
        "snapshot": stages.read_snapshots(spark, f"{run_dir}/{SNAPSHOTS}"),
        "export": stages.read_exports(
            spark, f"{run_dir}/{EXPORTS}", EXTENSIBLE_ENTITIES
        ),
        "warehouse": warehouse.read_tables(EXTENSIBLE_ENTITIES),
    }

    def unpivot_output(stage: str, entity: str) -> DataFrame:
        raw_columns = [*PAGE_ORDER_SCHEMA.names, *SOURCE_SCHEMAS[entity].names]
        declared_columns = (
            raw_columns if stage == "snapshot" else CLEAN_SCHEMAS[entity].names
        )
        unpivoted = unpivot_new_columns(outputs[stage][entity], declared_columns)
        return unpivoted.select(
            F.lit(stage).alias("stage"), F.lit(entity).alias("entity"), "*"
        )

    return union_all(
        unpivot_output(stage, entity) for stage in outputs for entity in outputs[stage]
    )


def csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the updates as CSV, overwrite them with the raw feeds, and audit the result."""
    schemas = {f"raw_{entity}": LANDING_SCHEMAS[f"raw_{entity}"] for entity in ENTITIES}
    schemas |= {f"clean_{entity}": CLEAN_SCHEMAS[entity] for entity in ENTITIES}
    output_dir = new_scratch_path(spark, "handoff")
    paths = {name: f"{output_dir}/{name}.csv" for name in schemas}
    for feeds in (read_updates(spark, data_dir), read_entities(spark, data_dir, "raw")):
        handoff.deliver_csv(spark, feeds, paths)
    audits = run_concurrently(
        spark,
        lambda name: handoff.audit_delivery(spark, paths[name], schemas[name]),
        schemas,
    )
    return union_with_label(audits, "location")


def raw_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the raw feeds as CSV and return each restored record's text and nested values."""
    feeds = read_entities(spark, data_dir, "raw")
    snapshot_dir = new_scratch_path(spark, "snapshots")
    stages.write_snapshots(spark, feeds, snapshot_dir)
    product_ids = F.array_join(F.col("products.productId").cast("array<string>"), ",")
    nested_values = {
        "products": (F.lit(None).cast("string"), F.col("rating.rate")),
        "carts": (product_ids, F.array_size("products")),
        "users": (F.col("address.street"), F.col("address.number")),
    }
    restored = {
        entity: restore_snapshot(
            spark, snapshot_dir, entity, feeds[entity].schema
        ).select(
            "seq",
            "id",
            F.col(TEXT_FIELD[entity]).alias("text_value"),
            text.alias("nested_text"),
            number.cast("double").alias("nested_number"),
        )
        for entity, (text, number) in nested_values.items()
    }
    return union_with_label(restored, "entity")


def raw_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the raw feeds as CSV and return the ``seq`` and id of each stored record."""
    snapshot_dir = new_scratch_path(spark, "snapshots")
    stages.write_snapshots(spark, read_entities(spark, data_dir, "raw"), snapshot_dir)
    return union_with_label(
        stages.read_snapshots(spark, snapshot_dir), "entity"
    ).select("entity", "seq", "id")


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean tables, read them back, and count matched and unmatched rows."""
    tables = clean_all(read_entities(spark, data_dir, "raw"))
    export_dir = new_scratch_path(spark, "exports")
    stages.write_exports(spark, tables, export_dir)
    return reconcile(tables, stages.read_exports(spark, export_dir))


def decode_nested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots into tables with typed nested columns and return their leaf values."""
    snapshots = read_entities(spark, data_dir, "snapshot")
    warehouse = FolderWarehouse.new(spark)

    def load_and_flatten(entity: str) -> DataFrame:
        warehouse.load(f"typed_{entity}", decode_snapshot(snapshots[entity], entity))
        return flatten_nested_cells(warehouse.read(f"typed_{entity}"), entity)

    return union_with_label(
        run_concurrently(spark, load_and_flatten, snapshots), "entity"
    )


def strict_transform_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed values per snapshot column and whether the exports could be published."""
    snapshots = read_entities(spark, data_dir, "snapshot")
    return stages.run_strict_transform(
        spark, snapshots, new_scratch_path(spark, "exports")
    ).findings


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the cart lines table in the warehouse and return its contents."""
    warehouse = FolderWarehouse.new(spark)
    warehouse.load("carts", clean_carts(read_landed(spark, data_dir, "raw_carts")))
    return warehouse.read("carts").drop("loaded_at")


def load_table_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load carts and updates into one table in each write mode, summarizing it after each step."""
    carts = clean_carts(read_landed(spark, data_dir, "raw_carts"))
    updates = clean_carts(read_landed(spark, data_dir, "cart_updates"))
    loads = [
        (carts, "fail"),
        (updates, "replace"),
        (carts, "append"),
        (updates, "fail"),
        (carts, "replace"),
    ]
    warehouse = FolderWarehouse.new(spark)
    reports = []
    for step, (lines, mode) in enumerate(loads, start=1):
        try:
            warehouse.load("carts", lines, mode)
            outcome = "loaded"
        except TableExistsError:
            outcome = "refused"
        reports.append(
            warehouse.read("carts").agg(
                F.lit(step).alias("step"),
                F.lit(mode).alias("mode"),
                F.lit(outcome).alias("outcome"),
                F.count("*").alias("n_rows"),
                total("quantity").alias("units"),
            )
        )
    return union_all(reports)


def _ingest_entity(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    result = ingest.ingest_pages(read_pages(spark, data_dir), [entity])
    FolderWarehouse.new(spark).load(ingest.QUARANTINED_PAGES, result.unusable)
    return result.feeds[entity]
