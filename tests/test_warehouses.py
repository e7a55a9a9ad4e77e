"""The loader behaves consistently across folder, session catalog and JDBC warehouses."""

import uuid
from contextlib import suppress
from itertools import count

import pytest
from tests.landing import table
from tillworks.schemas import CLEAN_SCHEMAS
from tillworks.sources.folder_table import FolderTable
from tillworks.sources.storage import Location


def test_read_tables_is_isolated_from_concurrent_load(spark, warehouse, monkeypatch):
    def read_then_load(folder_table):
        df = original_read(folder_table)
        warehouse.replace_all(dict.fromkeys(CLEAN_SCHEMAS, spark.range(3)))
        return df

    original_read = FolderTable.read
    warehouse.replace_all(dict.fromkeys(CLEAN_SCHEMAS, spark.range(1)))
    with monkeypatch.context() as patch:
        patch.setattr(FolderTable, "read", read_then_load)
        assert [df.count() for df in warehouse.read_tables().values()] == [1, 1, 1]
    assert [df.count() for df in warehouse.read_tables().values()] == [3, 3, 3]


@pytest.mark.parametrize("notes_written", [0, 1])
def test_replace_all_is_atomic_on_commit_failure(
    spark, warehouse, monkeypatch, notes_written
):
    def failing_create_json(location, content):
        if next(attempts) >= notes_written:
            raise OSError("disk full")
        original_create_json(location, content)

    attempts = count()
    original_create_json = Location.create_json
    warehouse.replace_all(dict.fromkeys(CLEAN_SCHEMAS, spark.range(1)))
    monkeypatch.setattr(Location, "create_json", failing_create_json)
    with suppress(OSError):
        warehouse.replace_all(dict.fromkeys(CLEAN_SCHEMAS, spark.range(3)))
    assert len({df.count() for df in warehouse.read_tables().values()}) == 1


def test_single_and_multi_table_loads_can_be_interleaved(spark, warehouse):
    warehouse.load("first", spark.range(1))
    warehouse.replace_all({"first": spark.range(2), "second": spark.range(2)})
    warehouse.load("first", spark.range(1), "append")
    warehouse.replace_all({"second": spark.range(5), "third": spark.range(0)})
    tables = warehouse.read_tables(["first", "second", "third"])
    assert [df.count() for df in tables.values()] == [3, 5, 0]
