"""Streaming jobs match the batch result despite late data, multiple runs and crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tests.compare import assert_same_rows, expected, collect_rows
from tests.landing import at, cart, write_landing_tables, read_landing_rows, product
from tillworks.sources.warehouse import TableExistsError
from tillworks.streaming import loads, reports, revisions, sessions
from tillworks.streaming.runner import StreamRun

# Maps each statement to its job, output table and streaming source tables.
JOBS = {
    "stream_dedup_carts": (
        loads.load_distinct_carts,
        loads.DISTINCT_LINES_TABLE,
        ["raw_carts"],
    ),
    "stream_order_quantities": (
        reports.keep_order_quantities,
        reports.ORDER_QUANTITIES_TABLE,
        ["raw_carts"],
    ),
    "stream_hourly_orders": (
        reports.keep_hourly_orders,
        reports.HOURLY_ORDERS_TABLE,
        ["raw_carts"],
    ),
    "stream_catalog_summary": (
        reports.keep_catalog_summary,
        reports.CATALOG_SUMMARY_TABLE,
        ["product_updates"],
    ),
    "stream_user_sessions": (
        sessions.keep_user_sessions,
        sessions.SESSIONS_TABLE,
        ["raw_carts"],
    ),
    "stream_cart_revisions": (
        revisions.keep_cart_revisions,
        revisions.REVISIONS_TABLE,
        ["raw_carts", "cart_updates"],
    ),
}


class CrashingRun(StreamRun):
    """Fails after a micro-batch is written but before Spark commits it to the checkpoint."""

    def consume(self, job, stream_df, write_batch):
        def write_then_fail(batch_df, batch):
            write_batch(batch_df, batch)
            raise RuntimeError("power cut")

        super().consume(job, stream_df, write_then_fail)


def run_with_crash_and_restart(job, data_dir, source_tables, landing_dir, warehouse):
    """Land the second half of the rows, crash the job, then land the first half and restart."""
    tables = {name: read_landing_rows(data_dir, name) for name in source_tables}
    write_landing_tables(
        landing_dir, raw_products=read_landing_rows(data_dir, "raw_products")
    )
    write_landing_tables(
        landing_dir, **{name: rows[len(rows) // 2 :] for name, rows in tables.items()}
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(CrashingRun(str(landing_dir), warehouse))
    write_landing_tables(
        landing_dir, **{name: rows[: len(rows) // 2] for name, rows in tables.items()}
    )
    job(StreamRun(str(landing_dir), warehouse, files_per_batch=1))


@pytest.mark.parametrize("statement", JOBS)
def test_stream_matches_batch_result_after_crash_and_restart(
    shops, tmp_path, warehouse, statement
):
    job, output_table, source_tables = JOBS[statement]
    run_with_crash_and_restart(
        job, shops["awkward"], source_tables, tmp_path, warehouse
    )
    expected_rows = expected(shops["awkward"], statement)
    assert_same_rows(
        warehouse.read(output_table).select(expected_rows.column_names), expected_rows
    )


def test_stream_rejects_tables_loaded_by_another_job(spark, shops, warehouse):
    warehouse.load("carts", spark.range(1))
    with pytest.raises(TableExistsError, match="carts"):
        loads.keep_warehouse_current(StreamRun(shops["awkward"], warehouse))


def test_late_cart_merges_sessions_across_month_boundary(tmp_path, warehouse):
    def ingest(*times):
        write_landing_tables(
            tmp_path,
            raw_carts=[cart(0, 1, (5, 1.0), date=f"2024-{time}:00Z") for time in times],
        )
        sessions.keep_user_sessions(StreamRun(str(tmp_path), warehouse))
        return collect_rows(
            warehouse.read(sessions.SESSIONS_TABLE)
            .orderBy("session_start")
            .select("n_rows")
        )

    assert ingest("03-31T23:15", "04-01T00:15", "04-01T00:46") == [(1,), (1,), (1,)]
    assert ingest("03-31T23:45") == [(3,), (1,)]


@pytest.mark.parametrize(
    ("statement", "rewritten"),
    [
        ("stream_order_quantities", reports.ORDER_QUANTITIES_TABLE),
        ("stream_catalog_summary", "products"),
    ],
)
def test_single_product_batch_rewrites_one_bucket(
    tmp_path, warehouse, statement, rewritten
):
    job, output_table, _ = JOBS[statement]

    def ingest(seq, *product_ids, n_buckets=4):
        updates = [
            product(seq + i, i, category=f"new {seq}", price=1.0 + seq)
            for i in product_ids
        ]
        carts = [cart(seq, seq, *((i, 1.0) for i in product_ids))]
        write_landing_tables(
            tmp_path, raw_carts=carts, cart_updates=[], product_updates=updates
        )
        job(StreamRun(str(tmp_path), warehouse, n_buckets=n_buckets))
        assert_same_rows(
            warehouse.read(output_table), expected(str(tmp_path), statement)
        )
        return set(warehouse.read(rewritten).inputFiles())

    write_landing_tables(tmp_path, raw_products=[product(i, i) for i in range(40)])
    before = ingest(100, *range(30))
    after = ingest(200, 7)
    assert len(before) == len(after) == 4 and len(before & after) == 3
    assert len(ingest(300, 7, 35, n_buckets=2)) == 2


def test_late_update_joins_cart_without_scanning_other_weeks(tmp_path, warehouse):
    def ingest(carts=(), updates=()):
        write_landing_tables(tmp_path, raw_carts=carts, cart_updates=updates)
        revisions.keep_cart_revisions(StreamRun(str(tmp_path), warehouse))
        return collect_rows(warehouse.read(revisions.REVISIONS_TABLE))

    fetch_times = [at(days=5, hours=23), at(days=200)]
    assert (
        ingest(
            [
                cart(i, i, (5, 2.0), fetched_at=time)
                for i, time in enumerate(fetch_times)
            ]
        )
        == []
    )
    # Corrupt the later week's files so that the test fails if that partition is read.
    for path in Path(max(warehouse.table(revisions.SUMMARIES_TABLE).current())).glob(
        "part-*"
    ):
        path.write_text("made up for the test")
    update = cart(9, 0, (5, 3.0), version=1, fetched_at=at(days=6, hours=23))
    assert (
        ingest(updates=[update])
        == ingest(updates=[update])
        == [(0, 9, 0, 86_400, 2, 3)]
    )
