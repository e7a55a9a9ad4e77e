"""Streaming ingestion into the warehouse's base tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label
from tillworks.functions.hashing import fingerprint
from tillworks.operators.dedup import first_per_key
from tillworks.operators.joins import broadcast_if_small
from tillworks.operators.lineage import pin
from tillworks.operators.merge import merge_changes
from tillworks.plans.cleaning import rules
from tillworks.plans.etl.ingest import QUARANTINED_PAGES, ingest_pages
from tillworks.schemas import CLEAN_SCHEMAS, ENTITIES, SOURCE_SCHEMAS
from tillworks.session import run_concurrently
from tillworks.streaming.runner import StreamRun

DISTINCT_LINES_TABLE = "distinct_cart_lines"


def keep_warehouse_current(run: StreamRun) -> None:
    """Load each landed page exactly once into ``products``, ``carts``, ``users`` or quarantine.

    Cart lines and users are appended. Products are upserted with their ``page_id`` and ``position``
    so that an earlier page takes precedence even if it arrives late. Only buckets with new records
    are rewritten. Each table tracks its last committed batch ID.
    """
    warehouse = run.warehouse
    for entity in ENTITIES:
        run.output(entity, CLEAN_SCHEMAS[entity], job="refresh")
    products_table = run.bucketed("products", "id")

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        (feeds, counts, invalid_pages), loaded_at = ingest_pages(pages), datetime.now(
            UTC
        )

        def write_table(name: str) -> None:
            table = warehouse.table(name)
            if table.holds(batch_id):
                return
            if name == QUARANTINED_PAGES:
                table.append(invalid_pages, progress=batch_id)
            elif name != "products":
                table.append(
                    rules.CLEANERS[name](feeds[name], loaded_at), progress=batch_id
                )
            elif counts[name]:
                updates = rules.normalize_products(
                    rules.with_loaded_at(feeds[name], loaded_at)
                )
                buckets = products_table.partitions_of(updates)
                merged = merge_changes(
                    products_table.read(buckets), updates, ["id"], rules.first_per_id
                )
                products_table.replace(merged, buckets, batch_id)

        run_concurrently(warehouse.spark, write_table, (*ENTITIES, QUARANTINED_PAGES))

    run.consume("refresh", run.stream("api_pages"), process_batch)


def load_distinct_carts(run: StreamRun) -> None:
    """Deduplicate cart records and append their lines to ``distinct_cart_lines``.

    Stored lines include their record's fingerprint and serve as deduplication state that never
    expires. Duplicates have the same date, so only the batch's month partitions are scanned.
    """
    carts = run.stream("raw_carts").withColumn(
        "record", fingerprint(SOURCE_SCHEMAS["carts"])
    )
    table = run.output(
        DISTINCT_LINES_TABLE, _records_to_lines(carts).schema, month_label("date")
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        lines = pin(_records_to_lines(first_per_key(records, ["record"], ["seq"])))
        existing_keys = _lines_to_records(table.read(table.partitions_of(lines)))
        duplicate_keys = existing_keys.join(
            broadcast_if_small(_lines_to_records(lines)), "record", "left_semi"
        )
        table.append(
            lines.join(duplicate_keys, "record", "left_anti"), progress=batch_id
        )

    run.consume(DISTINCT_LINES_TABLE, carts, process_batch)


def _records_to_lines(records: DataFrame) -> DataFrame:
    return rules.cart_lines(records, F.col("__v").alias("version"), "record")


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") == 1).select("record")
