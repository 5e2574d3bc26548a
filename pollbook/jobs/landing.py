"""Ingest a landing directory into the capture tables that downstream jobs read."""

from itertools import chain

from pyspark.sql.functions import coalesce, col, when

from pollbook.jobs.workspace import Workspace
from pollbook.sources.captures import SOURCES_BY_TABLE, split_captures
from pollbook.sources.landing import read_landing
from pollbook.sources.tables import get_input_name


def unpack_landing(space: Workspace) -> None:
    """Append the input JSON Lines records to the output capture tables, and quarantine invalid records.

    The output directory can then be used as input for downstream jobs. They all deduplicate captures, so it is
    safe to reprocess the same records after an interrupted run.
    """
    unknown_source_reason = when(
        ~col("source").isin(*chain(*SOURCES_BY_TABLE.values())), "unknown_source"
    )
    records = read_landing(space.spark, space.inputs).withColumn(
        "reject_reason", coalesce("reject_reason", unknown_source_reason)
    )
    for table, captures in split_captures(space.accept(records, "landing")).items():
        captures.write.mode("append").parquet(space.path(get_input_name(table)))
