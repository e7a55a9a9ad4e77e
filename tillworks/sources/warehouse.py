"""Storage for the clean tables: a shared loader with directory and catalog backends."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.lineage import observe
from tillworks.operators.tables import conform_to_schema
from tillworks.schemas import CLEAN_SCHEMAS, ENTITIES
from tillworks.session import new_scratch_path, run_concurrently
from tillworks.sources.folder_table import FolderTable, TableState
from tillworks.sources.storage import Location

log = logging.getLogger(__name__)

LOAD_MODES = ("replace", "append", "fail")


class TableExistsError(RuntimeError):
    """Raised when a load in ``fail`` mode targets an existing table."""


class Warehouse(ABC):
    """Named tables that can be created, loaded and read."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite or create the tables, atomically if supported, and return their row counts."""

    @abstractmethod
    def _create(self, name: str, schema: StructType) -> None:
        """Create a table that is known not to exist."""

    @abstractmethod
    def _append(self, name: str, df: DataFrame) -> int:
        """Append rows whose columns exactly match those of the existing table."""

    def create_tables(self) -> None:
        """Create ``products``, ``carts`` and ``users`` if they do not exist."""
        for name, schema in CLEAN_SCHEMAS.items():
            if not self.exists(name):
                self._create(name, schema)

    def read_tables(self, names: Iterable[str] = ENTITIES) -> dict[str, DataFrame]:
        """Return tables keyed by name, read from a consistent snapshot if supported."""
        return {name: self.read(name) for name in names}

    def load(self, name: str, df: DataFrame, mode: str = "replace") -> int:
        """Write ``df`` to a table, creating it if needed, and return the number of rows written.

        If the table exists, ``replace`` overwrites its rows, ``append`` adds to them, matching
        columns by name, and ``fail`` raises ``TableExistsError`` and changes nothing.
        """
        if mode not in LOAD_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}"
            )
        if mode == "replace" or not self.exists(name):
            n_rows = self.replace_all({name: df})[name]
        elif mode == "append":
            n_rows = self._append(name, conform_to_schema(df, self.read(name).schema))
        else:
            raise TableExistsError(f"table {name} already exists")
        log.info("loaded %d rows into %s", n_rows, name)
        return n_rows


class FolderWarehouse(Warehouse):
    """Parquet tables in a directory on shared storage.

    A multi-table load is published in a single commit, so it becomes visible to readers atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    @classmethod
    def new(cls, spark: SparkSession) -> "FolderWarehouse":
        """Return an empty warehouse at an unused path in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, partition: Column | None = None) -> FolderTable:
        """Return the underlying ``FolderTable``, for jobs that update it incrementally."""
        return self._table(name, self._loads().latest_note()[1], partition)

    def exists(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_tables(self, names: Iterable[str] = ENTITIES) -> dict[str, DataFrame]:
        _, commit = self._loads().latest_note()
        return {name: self._table(name, commit).read() for name in names}

    def replace_all(
        self, tables: Mapping[str, DataFrame], appended: Collection[str] = ()
    ) -> dict[str, int]:
        """Write the tables atomically, appending to those in ``appended`` and overwriting the rest."""
        to_replace = {name: () if name in appended else None for name in tables}
        if len(tables) == 1:
            return {
                name: self.table(name).replace(tables[name], to_replace[name])
                for name in tables
            }
        staged = run_concurrently(
            self.spark,
            lambda name: self.table(name).prepare(tables[name], to_replace[name]),
            tables,
        )
        version, commit = self._loads().latest_note()
        states = {name: asdict(state) for name, (state, _) in staged.items()}
        self._loads().add_note(version + 1, (commit or {}) | states)
        return {name: n_rows for name, (_, n_rows) in staged.items()}

    def _loads(self) -> Location:
        return Location(self.spark, f"{self.root}/_loads")

    def _table(
        self, name: str, commit: dict | None, partition: Column | None = None
    ) -> FolderTable:
        loaded_state = TableState(**(commit or {}).get(name, {}))
        return FolderTable(
            self.spark, f"{self.root}/{name}", partition, loaded=loaded_state
        )

    def _create(self, name: str, schema: StructType) -> None:
        self.table(name).create(schema)

    def _append(self, name: str, df: DataFrame) -> int:
        return self.table(name).append(df)


class CatalogWarehouse(Warehouse):
    """Tables in one database of the session's catalog, in its default table format."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        return run_concurrently(
            self.spark, lambda name: self._save(name, tables[name], "overwrite"), tables
        )

    def _create(self, name: str, schema: StructType) -> None:
        self.spark.catalog.createTable(f"{self.database}.{name}", schema=schema)

    def _append(self, name: str, df: DataFrame) -> int:
        return self._save(name, df, "append")

    def _save(self, name: str, df: DataFrame, save_mode: str) -> int:
        df, observation = observe(df, n_rows=F.count("*"))
        df.write.saveAsTable(f"{self.database}.{name}", mode=save_mode)
        return observation.get["n_rows"]
