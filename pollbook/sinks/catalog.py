"""Typed tables with column defaults in the session's catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(location)}"
    )


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    defaults: Mapping[str, str | int],
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty Parquet table if it does not exist. An existing table and its data are left unchanged."""
    column_defs = []
    for field in schema:
        default_clause = (
            f" DEFAULT {_quote_literal(defaults[field.name])}"
            if field.name in defaults
            else ""
        )
        column_defs.append(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}{default_clause}"
        )
    partition_clause = (
        f" PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({', '.join(column_defs)}) USING parquet{partition_clause}"
    )


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name. Missing columns get the table's defaults, or null."""
    column_list = ", ".join(map(_quote_identifier, df.columns))
    df.sparkSession.sql(
        f"INSERT INTO {_quote_identifier(table)} ({column_list}) SELECT * FROM {{rows}}",
        rows=df,
    )
