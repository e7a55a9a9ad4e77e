"""Checks on REST API responses: failed fetches, duplicate pages and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.hashing import digest
from tillworks.functions.numbers import total
from tillworks.schemas import ENTITIES, SOURCE_SCHEMAS
from tillworks.sources.pages import (
    RAW_FIELDS_TYPE,
    failure_reason,
    deduplicate_map_entries,
    parse_page_objects,
    record_count,
)

# Parsed as text, 5 and "5" are indistinguishable, so every JSON string gets a marker prefix first.
JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.?)*+"?)'
STRING_MARKER = "s"


def summarize_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Count pages and records per endpoint, UTC day and outcome.

    A valid page is ``empty``, a ``repeat`` of an earlier body, or ``ok``. A failed page is
    ``no_response``, ``http_error`` or ``unreadable``. Duplicate bodies are pre-aggregated by day,
    so the window that finds a body's first occurrence sees at most one row per day.
    """
    pages_with_size = pages.withColumn("size", record_count(F.col("body")))
    size = F.col("size")
    page_counts = pages_with_size.groupBy(
        "endpoint",
        utc_day("fetched_at").alias("day"),
        "size",
        F.when(size.isNull(), failure_reason(F.col("status")))
        .when(size == 0, "empty")
        .otherwise("repeat")
        .alias("kind"),
        F.when(size > 0, digest("body")).alias("content"),
    ).agg(F.count("*").alias("n_copies"), F.min("page_id").alias("first_page"))

    first_page_id = F.min("first_page").over(Window.partitionBy("endpoint", "content"))
    n_original = (
        F.when((size > 0) & (F.col("first_page") == first_page_id), 1)
        .otherwise(0)
        .cast("long")
    )
    outcome_counts = F.stack(
        F.lit(2),
        F.lit("ok"),
        "n_original",
        "kind",
        F.col("n_copies") - F.col("n_original"),
    )
    return (
        page_counts.withColumn("n_original", n_original)
        .select("endpoint", "day", "size", outcome_counts.alias("outcome", "pages"))
        .filter(F.col("pages") > 0)
        .groupBy("endpoint", "day", "outcome")
        .agg(
            total("pages").alias("n_pages"),
            total(F.col("pages") * size).alias("n_records"),
        )
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Report each feed's top-level keys and JSON types, when seen, and whether declared."""
    marked_body = F.regexp_replace("body", JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    entries = (
        pages.filter(F.col("endpoint").isin(*ENTITIES))
        .select(
            "endpoint",
            "fetched_at",
            F.explode(parse_page_objects(marked_body, RAW_FIELDS_TYPE)).alias("sent"),
        )
        .select(
            "endpoint", "fetched_at", F.inline(deduplicate_map_entries(F.col("sent")))
        )
    )
    observed_fields = entries.groupBy(
        "endpoint",
        F.substr("key", F.lit(len(STRING_MARKER) + 1)).alias("field"),
        _infer_json_type(F.col("value")).alias("json_type"),
    ).agg(
        F.count("*").alias("n_records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    declared_fields = [
        f"{entity}/{name}"
        for entity in ENTITIES
        for name in SOURCE_SCHEMAS[entity].names
    ]
    return observed_fields.withColumn(
        "declared", F.concat_ws("/", "endpoint", "field").isin(declared_fields)
    )


def _infer_json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
