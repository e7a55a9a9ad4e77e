"""Queries that stream all landed data into a new warehouse and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from tillworks.schemas import PAGE_ORDER_SCHEMA
from tillworks.sources.warehouse import FolderWarehouse
from tillworks.streaming import loads, reports, revisions, sessions
from tillworks.streaming.runner import StreamRun


def stream_dedup_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines after deduplicating redelivered cart records."""
    lines = _run_available_now(loads.load_distinct_carts, spark, data_dir).read(
        loads.DISTINCT_LINES_TABLE
    )
    return lines.select(
        "cart_id", "version", "line_no", "user_id", "date", "product_id", "quantity"
    )


def stream_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of units ordered per catalog product."""
    return _run_available_now(reports.keep_order_quantities, spark, data_dir).read(
        reports.ORDER_QUANTITIES_TABLE
    )


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running line counts, units and revenue per order hour and category."""
    return _run_available_now(reports.keep_hourly_orders, spark, data_dir).read(
        reports.HOURLY_ORDERS_TABLE
    )


def stream_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and average prices per category after applying product updates."""
    return _run_available_now(reports.keep_catalog_summary, spark, data_dir).read(
        reports.CATALOG_SUMMARY_TABLE
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's carts grouped into sessions with gaps of at most 30 minutes."""
    return _run_available_now(sessions.keep_user_sessions, spark, data_dir).read(
        sessions.SESSIONS_TABLE
    )


def stream_cart_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts joined to the updates that revised them within a day."""
    return _run_available_now(revisions.keep_cart_revisions, spark, data_dir).read(
        revisions.REVISIONS_TABLE
    )


def _run_available_now(
    job: Callable[[StreamRun], None], spark: SparkSession, data_dir: str
) -> FolderWarehouse:
    warehouse = FolderWarehouse.new(spark)
    job(StreamRun(data_dir, warehouse))
    return warehouse
