"""Readers for stored tables. Schemas are always declared rather than inferred from the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pollbook import schemas
from pollbook.folders import HadoopDirectory


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def read_table(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files or directories, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths).select(schema.names)
        if paths
        else empty_table(spark, schema)
    )


def get_input_name(table: str) -> str:
    """Return the file or directory name of an input table."""
    return f"{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table defined in ``schemas.INPUT_SCHEMAS`` from a data directory."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{get_input_name(table)}"
    )


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the input table exists in the data directory."""
    return HadoopDirectory(spark, data_dir).has(get_input_name(table))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir}/{get_input_name(table)}")


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a JDBC table in parallel, range-partitioned on the integer column ``partition_column``."""
    unpartitioned_df = spark.read.jdbc(url, table)
    dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
    quoted_column = dialect.quoteIdentifier(partition_column)
    bounds_query = f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(url, bounds_query).first()
    if lower_bound == upper_bound:
        return unpartitioned_df
    return spark.read.jdbc(
        url, table, partition_column, lower_bound, upper_bound, num_partitions
    )
