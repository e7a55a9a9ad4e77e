"""A versioned Parquet table that a job can overwrite, fully or by partition, while reading it.

Spark's ``overwrite`` deletes the old files first, so a failed job loses the table and a merge
cannot read the table it replaces. Instead, each write goes to a new subdirectory and is committed
on success by a small manifest listing the current directories. Only one writer is supported at a
time.
"""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.lineage import observe
from tillworks.operators.tables import conform_to_schema, empty_table
from tillworks.sources.storage import Location

PARTITION_COLUMN = "part"
UNPARTITIONED = ""


@dataclass(frozen=True)
class TableState:
    """A table's data directories by partition value, and the id of the last batch they contain."""

    version: int = 0
    progress: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)
    schema: dict[str, Any] | None = None


@dataclass
class FolderTable:
    """A table at ``path``, optionally partitioned by a low-cardinality value such as the month.

    ``rebalance`` shuffles partitioned writes so small partitions get one file and skewed ones get
    several. ``loaded`` is this table's state from the last multi-table load.
    """

    spark: SparkSession
    path: str
    partition: Column | None = None
    rebalance: bool = True
    loaded: TableState = field(default_factory=TableState)

    def state(self) -> TableState:
        """Return the current state, with version 0 if the table has never been written."""
        manifest_state = TableState(**self._notes().latest_note()[1] or {})
        return max(manifest_state, self.loaded, key=lambda state: state.version)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.state().version > 0

    def holds(self, batch_id: int) -> bool:
        """Return whether the given input batch has already been committed."""
        return self.state().progress >= batch_id

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the table or given partitions, isolated from later writes."""
        state = self.state()
        if state.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(state.schema)
        paths = self._paths(state, partitions)
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(TableState(version=1, schema=schema.toNullable().jsonValue()))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: int | None = None,
    ) -> int:
        """Overwrite the table or the given partitions and return the number of rows written."""
        state, n_rows = self.prepare(df, partitions, progress)
        self._publish(state)
        return n_rows

    def append(self, df: DataFrame, progress: int | None = None) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""
        if schema := self.state().schema:
            df = conform_to_schema(df, StructType.fromJson(schema))
        return self.replace(df, (), progress)

    def prepare(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: int | None = None,
    ) -> tuple[TableState, int]:
        """Stage the files for a ``replace`` and return the uncommitted state and the row count."""
        state = self.state()
        overwritten = state.folders if partitions is None else partitions
        active_dirs = {
            value: names
            for value, names in state.folders.items()
            if value not in overwritten
        }
        if active_dirs and (self.partition is None) != (UNPARTITIONED in active_dirs):
            raise ValueError(
                f"{self.path} was not opened with the partitions that it has"
            )
        new_dirs, n_rows = self._write_files(
            df, f"v{state.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        )
        if n_rows or not active_dirs:
            active_dirs |= {
                value: [*active_dirs.get(value, []), name]
                for value, name in new_dirs.items()
            }
        progress = state.progress if progress is None else progress
        schema = df.schema.toNullable().jsonValue()
        return TableState(state.version + 1, progress, active_dirs, schema), n_rows

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values of ``df``, or None if the table is unpartitioned."""
        if self.partition is None:
            return None
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def current(self) -> list[str]:
        """List the current data directories, for tools that read the files directly."""
        return self._paths(self.state(), None)

    def superseded(self) -> list[str]:
        """List unreferenced directories from earlier or failed writes, for retention cleanup."""
        state = self.state()
        active_dirs = {
            name.split("/")[0] for names in state.folders.values() for name in names
        }
        return [
            f"{self.path}/{name}"
            for name in Location(self.spark, self.path).names("v[0-9]*-*")
            if name not in active_dirs and int(name[1:].split("-")[0]) <= state.version
        ]

    def _paths(
        self, state: TableState, partitions: Collection[str] | None
    ) -> list[str]:
        values = state.folders if partitions is None else sorted(set(partitions))
        return [
            f"{self.path}/{name}"
            for value in values
            for name in state.folders.get(value, [])
        ]

    def _write_files(self, df: DataFrame, dir_name: str) -> tuple[dict[str, str], int]:
        """Write to a new directory; return relative paths by partition value and the row count."""
        if self.partition is not None:
            df = df.withColumn(PARTITION_COLUMN, self.partition)
            df = df.hint("rebalance", PARTITION_COLUMN) if self.rebalance else df
        df, observation = observe(df, n_rows=F.count("*"))
        output_dir = Location(self.spark, f"{self.path}/{dir_name}")
        df.write.parquet(
            output_dir.path,
            partitionBy=None if self.partition is None else PARTITION_COLUMN,
        )
        partition_dirs = {
            part.split("=")[1]: f"{dir_name}/{part}"
            for part in output_dir.names(f"{PARTITION_COLUMN}=*")
        }
        return (
            {UNPARTITIONED: dir_name} if self.partition is None else partition_dirs
        ), observation.get["n_rows"]

    def _notes(self) -> Location:
        return Location(self.spark, f"{self.path}/_current")

    def _publish(self, state: TableState) -> None:
        manifest_number, latest_manifest = self._notes().latest_note()
        if latest_manifest and latest_manifest["version"] >= state.version:
            raise FileExistsError(f"another job has written {self.path} meanwhile")
        self._notes().add_note(manifest_number + 1, asdict(state))
