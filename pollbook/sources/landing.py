"""The landing zone: raw responses stored as JSON Lines, partitioned by source and UTC arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StructType

from pollbook import schemas
from pollbook.functions.clock import to_utc_date
from pollbook.functions.labels import first_matching_label

# Spark's default timestamp format truncates to milliseconds.
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
_LANDING_SCHEMA = StructType(
    [
        *schemas.LANDED_CAPTURES,
        *schemas.columns(landed_date=schemas.DATE, unreadable_line=schemas.STRING),
    ]
)


def land_captures(captures_df: DataFrame, path: str) -> None:
    """Append captures with the ``union_captures`` output schema to a landing directory."""
    df = captures_df.select(
        *schemas.LANDED_CAPTURES.names, to_utc_date("landed_at").alias("landed_date")
    )
    writer = df.write.mode("append").partitionBy("source", "landed_date")
    writer.json(path, timestampFormat=_MICROSECOND_FORMAT)


def read_landing(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read a landing directory, including duplicates. Corrupt records are preserved in ``unreadable_line``."""
    reader = (spark.readStream if stream else spark.read).schema(_LANDING_SCHEMA)
    df = reader.json(
        path, columnNameOfCorruptRecord="unreadable_line", allowSingleQuotes=False
    )
    reject_reason = first_matching_label(
        unreadable_line=isnotnull("unreadable_line"),
        not_a_capture=isnull("capture_id") | isnull("captured_at"),
    )
    # An empty source is written to the default partition, which Spark reads back as null.
    return df.fillna({"source": ""}).withColumn("reject_reason", reject_reason)
