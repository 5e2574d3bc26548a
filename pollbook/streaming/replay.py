"""Replay stored tables through a streaming job in arrival order, to backfill its tables or test it."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from pollbook.folders import HadoopDirectory
from pollbook.jobs.workspace import Workspace, read_current_table
from pollbook.session import new_temp_path, run_concurrently
from pollbook.sources.tables import get_input_name, read_input
from pollbook.streaming.stream import StreamingJob


def _compute_batch_boundaries(dfs: list[DataFrame], deliveries: int) -> list[int]:
    """Return the arrival times, in microseconds, that split the rows into batches of roughly equal size."""
    arrival_dfs = [df.select(unix_micros("landed_at").alias("landed")) for df in dfs]
    percentiles = [i / deliveries for i in range(1, deliveries + 1)]
    quantiles = (
        reduce(DataFrame.union, arrival_dfs)
        .agg(percentile_approx("landed", percentiles, 100))
        .first()[0]
    )
    return (quantiles or [])[:-1]


def replay(
    spark: SparkSession, job_cls: type[StreamingJob], data_dir: str, deliveries: int = 3
) -> StreamingJob:
    """Run a streaming job over the tables in ``data_dir`` in a new workspace and return the job.

    Rows are split by ``landed_at`` into ``deliveries`` batches, with equal timestamps in the same batch. The query
    stops after each batch and resumes from its checkpoint for the next.
    """
    root = HadoopDirectory(spark, new_temp_path(spark, f"replay-{job_cls.name}"))
    tables = {
        get_input_name(table): read_input(spark, data_dir, table)
        for table in job_cls.inputs
    }
    boundaries = _compute_batch_boundaries(list(tables.values()), deliveries)
    batch_index_col = sum(
        ((unix_micros("landed_at") > boundary).cast("int") for boundary in boundaries),
        lit(0),
    )

    def stage_input(table: str) -> None:
        writer = tables[table].withColumn("delivery", batch_index_col).write
        writer.partitionBy("delivery").parquet(f"{root.path}/held/{table}")
        root.make(f"arrived/{table}")

    def copy_table(table: str) -> None:
        read_current_table(spark, data_dir, table).write.parquet(
            f"{root.path}/arrived/{get_input_name(table)}"
        )

    run_concurrently(
        spark,
        *(partial(stage_input, table) for table in tables),
        *(partial(copy_table, name) for name in job_cls.continues),
    )
    job = job_cls(Workspace(spark, f"{root.path}/arrived", root.path))
    for batch_index in range(deliveries):
        for table in tables:
            if root.has(staged_path := f"held/{table}/delivery={batch_index}"):
                root.move(staged_path, f"arrived/{table}/{batch_index}")
        job.start().awaitTermination()
    return job
