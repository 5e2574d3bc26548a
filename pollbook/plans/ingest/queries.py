"""Parse raw responses into typed rows. Rejected responses are quarantined with a reject reason."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from pollbook.functions.text import name_key
from pollbook.jobs.workspace import read_current_table
from pollbook.operators import health
from pollbook.plans.common import create_workspace
from pollbook.session import default_settings, materialize, new_temp_path
from pollbook.sinks.quarantine import split_rejects
from pollbook.sources import captures, fleet, libraries, listings, repositories


def _read_accepted(
    spark: SparkSession,
    folder: str,
    table: str,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    workspace = create_workspace(spark, folder, "ingest")
    return workspace.accept(parse(workspace.read(table)), table)


def extract_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per repository on each valid ranking page."""
    with default_settings(spark, listings.ARROW_BATCH_SETTINGS):
        return listings.extract_listing(
            _read_accepted(spark, folder, "listing_captures", listings.parse_pages)
        )


def flatten_owned_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per game in each valid library response."""
    return libraries.flatten_owned_games(
        _read_accepted(spark, folder, "library_captures", libraries.parse_owned_games)
    )


def flatten_recent_games(
    spark: SparkSession, folder: str, path: str = "response.games"
) -> DataFrame:
    """Return one row per field of each recently played game, without assuming a fixed schema."""
    return libraries.flatten_recent_games(
        read_current_table(spark, folder, "library_captures"), path
    )


def flatten_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per instance in each valid instance list."""
    return fleet.flatten_instances(
        _read_accepted(spark, folder, "fleet_captures", fleet.parse_instance_lists)
    )


def extract_details(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed columns from each valid repository detail response."""
    details = _read_accepted(spark, folder, "repo_captures", repositories.parse_details)
    return details.select("capture_id", "repository_name", *repositories.DETAIL_COLUMNS)


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full text and character count of each valid readme response."""
    documents = _read_accepted(
        spark, folder, "repo_captures", repositories.parse_documents
    )
    length = F.length("readme").cast("long")
    return documents.select(
        "capture_id", "repository_name", "readme", length.alias("n_chars")
    )


def extract_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the summary from each valid LLM completion."""
    completions = _read_accepted(
        spark, folder, "repo_captures", repositories.parse_completions
    )
    return completions.select("capture_id", "repository_name", "ai_summary")


def check_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a success flag for each fleet API response, with the error message for failures."""
    validated_df = fleet.check_envelopes(
        read_current_table(spark, folder, "fleet_captures")
    )
    return validated_df.select(
        "capture_id", "account_id", "endpoint", "passed", "error_message"
    )


def quarantine_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and quarantined responses separately, and return the status of each response."""
    validated_df = captures.validate_captures(captures.read_captures(spark, folder))
    accepted_df, quarantined_df = split_rejects(
        validated_df, new_temp_path(spark, "screened-captures")
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "table_name",
        "capture_id",
        isnotnull("reject_reason").alias("quarantined"),
        col("reject_reason").alias("reason"),
        F.length("body").cast("long").alias("body_chars"),
    )


def _parse_all_captures(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return each parser's output by source, with a ``request_key`` in which names are lowercased."""
    parsers = {
        "listing": ("listing_captures", listings.parse_pages),
        "owned": ("library_captures", libraries.parse_owned_games),
        "instances": ("fleet_captures", fleet.parse_instance_lists),
        **{
            endpoint: ("repo_captures", parse)
            for endpoint, parse in repositories.PARSERS.items()
        },
    }

    def read_with_request_key(table: str) -> DataFrame:
        key = name_key() if table == "repo_captures" else captures.request_key(table)
        return read_current_table(spark, folder, table).withColumn("request_key", key)

    return {
        source: parse(read_with_request_key(table))
        for source, (table, parse) in parsers.items()
    }


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize reject reasons by parser and day to help detect upstream format changes."""
    # Materialize so that the pages are parsed while the Arrow batch settings are in effect.
    with default_settings(spark, listings.ARROW_BATCH_SETTINGS):
        return materialize(
            health.reject_summary(_parse_all_captures(spark, folder)), "reject-summary"
        )


def failing_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Find lists, repositories, owners and accounts whose latest responses are invalid, and when failures began."""
    with default_settings(spark, listings.ARROW_BATCH_SETTINGS):
        return health.failing_polls(_parse_all_captures(spark, folder))
