"""Base class for streaming jobs, covering checkpointing, triggers and table locations."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pollbook.folders import HadoopDirectory
from pollbook.jobs.workspace import Workspace
from pollbook.session import default_settings, intermediate_tables, is_local
from pollbook.sinks.commits import AppendOnlyTable
from pollbook.sinks.quarantine import split_rejects
from pollbook.sinks.upserts import UpsertTable
from pollbook.sources.tables import stream_input

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# A query copies the session config on startup, so two jobs must not modify it concurrently.
_START_LOCK = Lock()


def _get_state_store_settings(
    spark: SparkSession, checkpoint_path: str
) -> dict[str, str]:
    # Keys are never evicted, so use RocksDB to let state grow beyond the heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }
    if HadoopDirectory(spark, checkpoint_path).is_mounted():
        # Renames are already atomic on a mounted filesystem, and the default manager spawns several processes per rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    if is_local(spark):
        # State partitions are never coalesced at runtime, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def batch_name(batch_id: int) -> str:
    """Return the label used to write a micro-batch to an append-only table."""
    return f"batch-{batch_id}"


class StreamingJob(ABC):
    """Base class for streaming jobs. Tables are stored next to the checkpoint because they depend on its batch IDs."""

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]
    # Tables shared with the batch jobs that this stream updates in place.
    continues: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(self, workspace: Workspace):
        self.space = workspace

    @abstractmethod
    def transform(self, **inputs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the input tables, which are passed as keyword arguments."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the main output table as of the latest micro-batch."""

    def start(
        self, every: timedelta | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without the ``every`` trigger interval, process available files and stop.

        Each micro-batch reads all new files, or at most ``max_files`` per input. Late captures are never dropped
        by a watermark.
        """
        spark = self.space.spark
        input_streams = {
            table_name: stream_input(spark, self.space.inputs, table_name, max_files)
            for table_name in self.inputs
        }
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self.transform(**input_streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint_path = self._path("checkpoint")
        with _START_LOCK, default_settings(
            spark, _get_state_store_settings(spark, checkpoint_path) | self._settings()
        ):
            return writer.foreachBatch(self._run_batch).start(
                checkpointLocation=checkpoint_path
            )

    def _settings(self) -> dict[str, str]:
        """Return the session settings required by ``transform``."""
        return {}

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_tables(self.space.spark):
            self.write_batch(batch_df, batch_id)

    def _path(self, table_name: str) -> str:
        return self.space.path(f"streams/{self.name}/{table_name}")

    def _journal(self, table_name: str, schema: StructType) -> AppendOnlyTable:
        return AppendOnlyTable(self.space.spark, self._path(table_name), schema)

    def _upsert_table(
        self,
        table_name: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        *partition_by: str,
    ) -> UpsertTable:
        return UpsertTable(
            self.space.spark,
            self._path(table_name),
            schema,
            merge_fn,
            partition_by=partition_by,
        )

    def _accept(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        return split_rejects(
            parsed_df, self._path("screened"), batch_name(batch_id)
        ).accepted
