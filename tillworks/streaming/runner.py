"""Run a streaming query over landed files and pass its micro-batches to a job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.folder_table import FolderTable
from tillworks.sources.landing import read_landed, stream_landed
from tillworks.sources.storage import Location
from tillworks.sources.warehouse import FolderWarehouse, TableExistsError


@dataclass(frozen=True)
class StreamRun:
    """Source, sink and trigger settings for a streaming job.

    Without a trigger ``interval``, such as ``"1 minute"``, the job processes all available data
    and stops. Tables with one row per product are hash-partitioned into ``n_buckets``, and each
    batch rewrites only the affected buckets. Increase ``n_buckets`` for a larger catalog.
    """

    data_dir: str
    warehouse: FolderWarehouse
    files_per_batch: int = 1_000
    interval: str | None = None
    n_buckets: int = 16

    def stream(self, table: str) -> DataFrame:
        """Read a landed table as a stream, using its declared schema."""
        return stream_landed(
            self.warehouse.spark, self.data_dir, table, self.files_per_batch
        )

    def fixed(self, table: str) -> DataFrame:
        """Read the current contents of a landed table as a static DataFrame."""
        return read_landed(self.warehouse.spark, self.data_dir, table)

    def output(
        self,
        name: str,
        schema: StructType,
        partition: Column | None = None,
        job: str | None = None,
    ) -> FolderTable:
        """Get or create a table that a job populates from scratch. ``job`` defaults to ``name``.

        A populated table with no checkpoint for the job is rejected to avoid double counting.
        """
        table = self.warehouse.table(name, partition)
        job = job or name
        if (
            table.current()
            and not Location(table.spark, self._checkpoint(job)).exists()
        ):
            raise TableExistsError(
                f"table {name} has been loaded, but not by the stream {job}"
            )
        table.create(schema)
        return table

    def bucket(self, key: str) -> Column:
        """Return the label of the bucket that a row's key hashes to."""
        return F.format_string(
            f"%dof{self.n_buckets}", F.pmod(F.xxhash64(key), self.n_buckets)
        )

    def bucketed(self, name: str, key: str) -> FolderTable:
        """Return an existing table, first repartitioning it into ``n_buckets`` if needed."""
        table = self.warehouse.table(name, self.bucket(key))
        if not all(
            label.endswith(f"of{self.n_buckets}") for label in table.state().folders
        ):
            table.replace(table.read())
        return table

    def consume(
        self,
        job: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``process_batch`` with each uncommitted micro-batch and its batch ID.

        The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch)
        query = writer.trigger(**trigger).start(
            checkpointLocation=self._checkpoint(job)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _checkpoint(self, job: str) -> str:
        return f"{self.warehouse.root}/_streams/{job}"
