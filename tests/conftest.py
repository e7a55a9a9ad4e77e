"""Shared fixtures for Spark sessions, landing directories and end-to-end query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.landing import write_landing_tables
from tillworks.menu import discover_queries
from tillworks.schemas import LANDING_SCHEMAS
from tillworks.session import build_session
from tillworks.sources.warehouse import FolderWarehouse

# Mimic large-table query plans by disabling auto-broadcast joins and shuffle partition coalescing.
# The non-UTC time zone verifies that results do not depend on the session time zone.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# Skip the optimizing JIT compiler: its overhead outweighs the gain across thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


def pytest_collection_modifyitems(items):
    """Order tests that use ``result`` last, so their background queries overlap other tests."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Create a session with a fixed 24 shuffle partitions for checking partition skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def shops(tmp_path_factory):
    """Map each shop dataset name to its landing directory."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(samples_dir / "sf0.001"),
        "medium": str(samples_dir / "sf0.01"),
        "awkward": write_landing_tables(
            tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
        ),
        "empty": write_landing_tables(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in LANDING_SCHEMAS}
        ),
    }


@pytest.fixture
def data_dir(shops, shop):
    return shops[shop]


@pytest.fixture
def result(pending_results, query, shop):
    """Wait for the result of ``query`` on ``shop`` and return it as an Arrow table."""
    return pending_results[query, shop].result()


@pytest.fixture(scope="session", autouse=True)
def pending_results(request, spark, spark_at_scale, shops):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    queries = discover_queries()

    def run_query(query, shop):
        return queries[query](
            spark_at_scale if shop == "awkward" else spark, shops[shop]
        ).toArrow()

    callspecs = [
        item.callspec for item in request.session.items if "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (spec.params["query"], spec.params["shop"]) for spec in callspecs
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
