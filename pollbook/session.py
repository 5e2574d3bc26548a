"""Spark session setup and shared storage for intermediate tables that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streams reuse more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_MIN_BYTES_PER_CORE = 32 << 20

# Target number of hash table entries per task, at roughly 100 bytes each.
ENTRIES_PER_TASK = 500_000

# Paths written by `materialize` within the innermost `intermediate_tables` block.
_scoped_temp_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def build_session(app_name: str = "pollbook") -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pollbook-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, grouped by application ID for easy cleanup."""
    return f"{get_shared_root(spark)}/pollbook/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Returns their results in order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating lineage without relying on executor storage."""
    path = new_temp_path(rows.sparkSession, prefix)
    rows.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    _scoped_temp_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by ``materialize`` within the block.

    Any output that must outlive the block has to be written elsewhere. Tables created before the block, or by
    threads other than its own ``run_concurrently`` steps, are not deleted.
    """
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def prepare_for_join(aggregated_df: DataFrame, prefix: str) -> DataFrame:
    """Prepare an aggregate for a join with a much larger or skewed table.

    Spark estimates an aggregate to be about as large as its input, so it would shuffle the entire other side,
    and it cannot apply skew join optimization directly on top of an aggregate. The aggregate is therefore
    materialized unless its estimate is already within the broadcast threshold. Spark then sees its actual size:
    it broadcasts a small one, and uses a shuffle join that can split skewed partitions for a large one.
    """
    if (
        _estimate_size_bytes(aggregated_df)
        <= aggregated_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return aggregated_df
    return materialize(aggregated_df, prefix)


def estimate_num_partitions(spark: SparkSession, num_entries: int) -> int:
    """Return the partition count needed to fit ``num_entries`` groups in memory, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, ceil(num_entries / ENTRIES_PER_TASK)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input evenly across all cores before expensive per-row processing.

    A few compressed files can contain many rows to process. Large inputs already have enough splits and are
    not shuffled, nor are streaming inputs or those with at least one file per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or _estimate_size_bytes(rows) >= num_cores * _MIN_BYTES_PER_CORE
    ):
        return rows
    return rows if len(rows.inputFiles()) >= num_cores else rows.repartition(num_cores)
