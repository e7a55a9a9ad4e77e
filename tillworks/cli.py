"""Load a shop's feeds into a warehouse and report on them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.menu import REPORTS, discover_queries, run_report
from tillworks.plans.dashboard.refresh import refresh_dashboard
from tillworks.plans.etl import stages
from tillworks.plans.etl.reconcile import reconcile
from tillworks.plans.etl.refresh import run_refresh
from tillworks.plans.etl.restart import STEPS, run_staged_refresh
from tillworks.plans.incremental.updates import apply_updates
from tillworks.plans.quality.validation import validate
from tillworks.schemas import ENTITIES
from tillworks.session import build_session
from tillworks.sources.folder_table import FolderTable
from tillworks.sources.landing import read_entities
from tillworks.sources.locations import open_warehouse
from tillworks.sources.service import fetch_pages, land_pages
from tillworks.sources.warehouse import FolderWarehouse
from tillworks.streaming import loads, reports, revisions, sessions
from tillworks.streaming.runner import StreamRun

STREAMS = {
    "refresh": loads.keep_warehouse_current,
    "distinct-carts": loads.load_distinct_carts,
    "order-quantities": reports.keep_order_quantities,
    "hourly-orders": reports.keep_hourly_orders,
    "catalog-summary": reports.keep_catalog_summary,
    "user-sessions": sessions.keep_user_sessions,
    "cart-revisions": revisions.keep_cart_revisions,
}

# argparse settings by parameter name. Each command's options come from its function signature.
OPTIONS = {
    "service": {"help": "base URL of the shop's REST service"},
    "source": {"help": "landing folder, folder of saved JSON files, or service URL"},
    "landing": {"help": "folder of landed Parquet tables"},
    "warehouse": {"help": "folder, catalog:<database> or JDBC URL"},
    "other": {"help": "the warehouse to compare with"},
    "warehouse_dir": {"help": "folder of the warehouse"},
    "snapshots": {"help": "folder of the raw CSV snapshots"},
    "exports": {"help": "folder of the clean CSV exports"},
    "run_dir": {"help": "folder of this run; give the same one again to resume"},
    "stop_after": {"choices": STEPS, "help": "pause after this step"},
    "keep_new_columns": {
        "action": "store_true",
        "help": "store undeclared fields as columns",
    },
    "strict": {
        "action": "store_true",
        "help": "write nothing if any value is malformed",
    },
    "entity": {"choices": ENTITIES},
    "job": {"choices": list(STREAMS)},
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "name": {"help": "a name printed by the command 'names'"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day to predict; today by default",
    },
    "output": {"help": "folder to store the result in"},
    "table": {"help": "path of a table in a warehouse folder"},
}


def fetch(spark: SparkSession, service: str, landing: str) -> None:
    """Fetch all pages of the three feeds and append the responses to a landing folder."""
    land_pages(fetch_pages(spark, service), landing)


def refresh(
    spark: SparkSession, source: str, warehouse: str, keep_new_columns: bool = False
) -> dict:
    """Read the three feeds, clean them and overwrite the warehouse tables."""
    return run_refresh(spark, source, warehouse, keep_new_columns)


def extract(
    spark: SparkSession, source: str, snapshots: str, keep_new_columns: bool = False
) -> dict:
    """First stage: extract API responses into raw CSV snapshots."""
    return stages.run_extract(spark, source, snapshots, keep_new_columns)


def transform(
    spark: SparkSession, snapshots: str, exports: str, strict: bool = False
) -> dict:
    """Second stage: clean the raw snapshots and write CSV exports."""
    if not strict:
        return stages.run_transform(spark, snapshots, exports)
    result = stages.run_strict_transform(
        spark, stages.read_snapshots(spark, snapshots), exports
    )
    result.findings.show()
    if not result.published:
        raise SystemExit(
            "the snapshots hold malformed values; the exports were not replaced"
        )
    return {"published": True}


def load(spark: SparkSession, exports: str, warehouse: str) -> dict:
    """Third stage: overwrite the warehouse tables with the clean exports."""
    return stages.run_load(spark, exports, warehouse)


def staged(
    spark: SparkSession,
    source: str,
    run_dir: str,
    warehouse: str,
    stop_after: str | None = None,
    keep_new_columns: bool = False,
) -> dict:
    """Run or resume all three ETL stages."""
    return run_staged_refresh(
        spark, source, run_dir, warehouse, stop_after, keep_new_columns
    )


def dashboard(spark: SparkSession, warehouse: str) -> dict:
    """Materialize the data for every dashboard widget in the warehouse."""
    return refresh_dashboard(open_warehouse(spark, warehouse))


def compare(spark: SparkSession, warehouse: str, other: str) -> dict:
    """Reconcile two warehouses, counting matched and unmatched rows per table."""
    left, right = (
        open_warehouse(spark, location).read_tables() for location in (warehouse, other)
    )
    return {
        row.pop("table_name"): row
        for row in reconcile(left, right).toArrow().to_pylist()
    }


def check(spark: SparkSession, landing: str, output: str) -> dict:
    """Validate the raw feeds, storing each record as accepted or quarantined."""
    row_counts = {}
    for entity, raw_df in read_entities(spark, landing, "raw").items():
        result = validate(raw_df, entity, output)
        row_counts[entity] = {
            status: df.count() for status, df in result._asdict().items()
        }
    return row_counts


def merge(spark: SparkSession, entity: str, landing: str, warehouse_dir: str) -> None:
    """Merge an entity's landed updates into its table, running an initial load if it is missing."""
    apply_updates(entity, landing, FolderWarehouse(spark, warehouse_dir))


def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    warehouse_dir: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job over unprocessed files in the landing folder."""
    STREAMS[job](
        StreamRun(landing, FolderWarehouse(spark, warehouse_dir), interval=interval)
    )


def report(
    spark: SparkSession,
    name: str,
    warehouse: str,
    output: str | None = None,
    cutoff: date | None = None,
) -> dict | None:
    """Compute a report from the warehouse tables."""
    if name not in REPORTS:
        raise SystemExit(f"there is no report named {name}")
    cutoff = cutoff or datetime.now(UTC).date()
    return _write_or_show(
        run_report(name, open_warehouse(spark, warehouse), cutoff), output
    )


def query(
    spark: SparkSession, name: str, landing: str, output: str | None = None
) -> dict | None:
    """Run a query directly against a landing folder."""
    if name not in discover_queries():
        raise SystemExit(f"there is no query named {name}")
    return _write_or_show(discover_queries()[name](spark, landing), output)


def folders(spark: SparkSession, table: str) -> dict:
    """List a table's current and superseded data folders."""
    root, _, name = table.rstrip("/").rpartition("/")
    folder_table = FolderWarehouse(spark, root or ".").table(name)
    return {"current": folder_table.current(), "superseded": folder_table.superseded()}


def names() -> dict:
    """List the available reports and queries."""
    return {
        "reports": {
            name: _get_docstring_summary(func) for name, func in REPORTS.items()
        },
        "queries": {
            name: _get_docstring_summary(func)
            for name, func in discover_queries().items()
        },
    }


COMMANDS = (
    fetch,
    refresh,
    extract,
    transform,
    load,
    staged,
    dashboard,
    compare,
    check,
    merge,
    stream,
    report,
    query,
    folders,
    names,
)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function in ``COMMANDS``. Parameters with no default are required."""
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=_get_docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(flag, required=required, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result, if any, as JSON."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        args["spark"] = spark or build_session()
    result = command(**args)
    if result is not None:
        print(json.dumps(result, indent=2))


def _write_or_show(df: DataFrame, output: str | None) -> dict | None:
    """Write the DataFrame to ``output``, or print its first rows if no output is given."""
    if output is None:
        df.show(truncate=40)
        return None
    table = FolderTable(df.sparkSession, output)
    return {"rows": table.replace(df), "folders": table.current()}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
