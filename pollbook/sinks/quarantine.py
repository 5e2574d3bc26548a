"""Quarantine rejected records with their reject reason so that the rest of the batch can be processed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from pollbook.schemas import STRING, columns
from pollbook.sinks.commits import AppendOnlyTable


class QuarantineResult(NamedTuple):
    """The accepted and rejected rows of a batch, read back from storage."""

    accepted: DataFrame
    rejected: DataFrame


def split_rejects(
    validated_df: DataFrame, path: str, run: str = "run"
) -> QuarantineResult:
    """Write rows with a ``reject_reason`` to ``verdict=quarantine`` and the others to ``verdict=accepted``.

    Both folders come from one pass, so costly parsing runs once however often its result is used. Repeating
    a ``run`` replaces its rows, so nothing is added twice.
    """
    verdict = when(col("reject_reason").isNull(), "accepted").otherwise("quarantine")
    classified_df = validated_df.withColumn("verdict", verdict)
    written_df = AppendOnlyTable(
        validated_df.sparkSession, path, classified_df.schema, ["verdict"]
    ).append(classified_df, run)
    return QuarantineResult(
        accepted=written_df.where(col("verdict") == "accepted").drop(
            "verdict", "reject_reason"
        ),
        rejected=written_df.where(col("verdict") == "quarantine").drop("verdict"),
    )


def read_rejects(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows quarantined by all ``split_rejects`` runs, with the ``schema`` columns and ``reject_reason``."""
    table_schema = StructType([*schema, *columns(reject_reason=STRING, verdict=STRING)])
    return (
        AppendOnlyTable(spark, path, table_schema, ["verdict"])
        .read()
        .where(col("verdict") == "quarantine")
        .drop("verdict")
    )
