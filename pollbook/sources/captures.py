"""Shared helpers for captures (raw responses) from any service."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    split,
    substring_index,
    when,
)

from pollbook import schemas
from pollbook.functions.labels import first_matching_label
from pollbook.functions.payload import is_json_object
from pollbook.session import repartition_if_small
from pollbook.sources.tables import read_input

LISTING_SOURCE = "listing"
SOURCES_BY_TABLE = {
    "listing_captures": (LISTING_SOURCE,),
    "repo_captures": ("detail", "readme", "completion"),
    "library_captures": ("owned", "recent"),
    "fleet_captures": ("instances", "power_on"),
}


def is_http_ok() -> Column:
    """Return whether a response was received with a non-error HTTP status. The result is never null."""
    return coalesce(col("http_status") < 400, lit(False))


def filter_by_endpoint(captures_df: DataFrame, endpoint: str) -> DataFrame:
    """Filter captures to one endpoint, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(captures_df.where(col("endpoint") == endpoint))


def deduplicate_captures(captures_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. In batch mode, duplicates are removed map-side before the shuffle."""
    return captures_df.dropDuplicates(["capture_id", "captured_at"])


def finalize_parse(parsed_df: DataFrame, **reject_conditions: Column) -> DataFrame:
    """Set ``reject_reason`` to the name of the first matching reject condition, then deduplicate.

    Only rejected rows retain their body. Deduplication runs after parsing to avoid shuffling raw bodies.
    """
    df = parsed_df.withColumn(
        "reject_reason", first_matching_label(**reject_conditions)
    ).drop("payload")
    return deduplicate_captures(
        df.withColumn("body", when(col("reject_reason").isNotNull(), col("body")))
    )


def request_key(table: str) -> Column:
    """Return a string expression that identifies the requested resource for the given capture table."""
    return {
        "listing_captures": concat("spoken_language", lit("/"), "list_language"),
        "repo_captures": col("repository_name"),
        "library_captures": col("owner_id").cast("string"),
        "fleet_captures": col("account_id").cast("string"),
    }[table]


def union_captures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union capture tables, keyed by name, into the landed capture schema plus a ``table_name`` column."""

    def normalize_schema(name: str, df: DataFrame) -> DataFrame:
        request_cols = {
            "table_name": lit(name),
            "source": (
                col("endpoint") if "endpoint" in df.columns else lit(LISTING_SOURCE)
            ),
            "request_key": request_key(name),
        }
        if "instance_uuid" not in df.columns:
            request_cols["instance_uuid"] = lit(None).cast("string")
        return df.withColumns(request_cols).select(
            "table_name", *schemas.LANDED_CAPTURES.names
        )

    return reduce(
        DataFrame.unionByName,
        (normalize_schema(name, df) for name, df in tables.items()),
    )


def split_captures(landed_df: DataFrame) -> dict[str, DataFrame]:
    """Split landed captures into their capture tables by source. This is the inverse of ``union_captures``."""
    key = col("request_key")
    request_cols = {
        "endpoint": col("source"),
        "spoken_language": substring_index(key, "/", 1),
        "list_language": get(split(key, "/", 2), 1),
        "repository_name": key,
        "owner_id": key.try_cast("long"),
        "account_id": key.try_cast("long"),
    }
    return {
        table: landed_df.where(col("source").isin(*sources))
        .withColumns(request_cols)
        .select(schemas.INPUT_SCHEMAS[table].names)
        for table, sources in SOURCES_BY_TABLE.items()
    }


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union all capture tables in a data directory."""
    return union_captures(
        {table: read_input(spark, data_dir, table) for table in schemas.CAPTURE_TABLES}
    )


def validate_captures(captures_df: DataFrame) -> DataFrame:
    """Apply service-agnostic validation checks to the output of ``union_captures`` and deduplicate it."""
    reject_reason = first_matching_label(
        no_response=isnull("http_status") | isnull("body"),
        http_error=~is_http_ok(),
        empty_body=col("body") == "",
        not_json=(col("table_name") != "listing_captures") & ~is_json_object(),
    )
    return captures_df.withColumn("reject_reason", reject_reason).dropDuplicates(
        ["table_name", "capture_id"]
    )
