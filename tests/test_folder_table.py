"""Test that FolderTable writes are atomic and never modify existing files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.landing import table
from tillworks.sources.folder_table import FolderTable
from tillworks.sources.storage import Location


def make_monthly_df(spark, *rows):
    return table(spark, "month string, n long", rows)


def test_self_overwrite_preserves_previous_snapshot(spark, tmp_path):
    folder_table = FolderTable(spark, str(tmp_path))
    folder_table.replace(make_monthly_df(spark, ("a", 1)))
    previous_df = folder_table.read()
    previous_folders = folder_table.current()
    assert folder_table.replace(previous_df.withColumn("n", F.col("n") + 1)) == 1
    assert_same_rows(folder_table.read(), [("a", 2)])
    assert_same_rows(previous_df, [("a", 1)])
    assert folder_table.superseded() == previous_folders


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    folder_table = FolderTable(spark, str(tmp_path))
    failing_df = spark.range(8, numPartitions=4).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("disk full"))
        .alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        folder_table.replace(failing_df)
    with pytest.raises(FileNotFoundError):
        folder_table.read()
    folder_table.replace(spark.range(1), progress=0)
    with pytest.raises(Exception, match="disk full"):
        folder_table.append(failing_df, progress=1)
    assert_same_rows(folder_table.read(), [(0,)])
    assert folder_table.holds(0) and not folder_table.holds(1)


def test_partition_overwrite_replaces_or_clears_only_target_partitions(spark, tmp_path):
    folder_table = FolderTable(spark, str(tmp_path), F.col("month"))
    folder_table.replace(make_monthly_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    unaffected_files = folder_table.read(["a"]).inputFiles()
    folder_table.replace(make_monthly_df(spark, ("b", 20), ("d", 4)), ["b", "c", "d"])
    assert_same_rows(folder_table.read(), [("a", 1), ("b", 20), ("d", 4)])
    assert folder_table.read(["a"]).inputFiles() == unaffected_files
    assert folder_table.superseded() == []
    with pytest.raises(ValueError, match="partitions"):
        FolderTable(spark, str(tmp_path)).append(make_monthly_df(spark, ("a", 5)))


def test_finds_latest_log_entry_for_any_log_length(spark, tmp_path):
    log_dir = Location(spark, str(tmp_path / "notes"))
    assert log_dir.latest_note() == (0, None)
    for version in range(1, 20):
        log_dir.add_note(version, [version])
        assert log_dir.latest_note() == (version, [version])


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    log_entry = Location(spark, str(tmp_path / "notes" / "1.json"))
    log_entry.create_json({"by": "first é"})
    with pytest.raises(FileExistsError):
        log_entry.create_json({"by": "second"})
    assert log_entry.read_json() == {"by": "first é"}
    assert Path(log_entry.path).is_file()
