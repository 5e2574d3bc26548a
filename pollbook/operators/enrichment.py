"""Select the repositories to refresh, and merge fetched details, documents and summaries into them."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    create_map,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pollbook.functions.clock import epoch_seconds_lit, to_utc
from pollbook.functions.labels import first_matching_label
from pollbook.functions.text import name_key
from pollbook.operators.history import PartitionedHistory, collapse_consecutive_runs
from pollbook.operators.latest import last_row_per_key
from pollbook.sources.repositories import DETAIL_COLUMNS

MAX_DETAIL_AGE = timedelta(days=20)


def refresh_candidates(
    entities: DataFrame, as_of: datetime, max_age: timedelta = MAX_DETAIL_AGE
) -> DataFrame:
    """Return the entities to refresh, with a ``reason``. Only those trending on the ``as_of`` date can be stale."""
    as_of_utc = to_utc(as_of)
    exceeds_max_age = col("last_flush_time") < epoch_seconds_lit(as_of_utc - max_age)
    reasons = {
        "no_summary": isnull("ai_summary"),
        "never_refreshed": isnull("last_flush_time"),
        "stale": exceeds_max_age & (col("last_in_trending") == as_of_utc.date()),
    }
    return entities.where(reduce(or_, reasons.values())).withColumn(
        "reason", first_matching_label(**reasons)
    )


def plan_detail_requests(candidates: DataFrame, base_url: str) -> DataFrame:
    """Build one detail request and one readme request per candidate for the fetcher."""
    detail_url = concat(lit(base_url), "repository_name")
    urls_by_endpoint = create_map(
        lit("detail"), detail_url, lit("readme"), concat(detail_url, lit("/readme"))
    )
    return candidates.select(
        "repository_name", explode(urls_by_endpoint).alias("endpoint", "url")
    )


def get_latest_responses(captures: DataFrame) -> DataFrame:
    """Return the latest capture per endpoint and repository, including failures, without reading response bodies."""
    metadata_df = captures.select(
        "endpoint", name_key(), "captured_at", "capture_id", "http_status"
    )
    return last_row_per_key(metadata_df, ["endpoint", "name_key"])


def filter_to_latest(parsed_df: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Filter parsed captures to those in ``latest_responses`` and add ``name_key``."""
    return parsed_df.join(latest_responses, "capture_id", "left_semi").select(
        "*", name_key()
    )


def attach_documents(
    details: DataFrame, documents: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    """Join the latest details to the latest readme. A repository missing either one is not refreshed."""
    readmes = filter_to_latest(documents, latest_responses).select("name_key", "readme")
    return (
        filter_to_latest(details, latest_responses)
        .select("name_key", *DETAIL_COLUMNS)
        .join(readmes, "name_key")
    )


def lookup_entities(keys_df: DataFrame, entities: DataFrame) -> DataFrame:
    """Left join to ``entities`` to add ``is_stored``, ``stored_readme``, ``stored_about`` and ``stored_summary``."""
    stored_df = entities.select(
        name_key(),
        lit(True).alias("is_stored"),
        col("readme").alias("stored_readme"),
        col("about").alias("stored_about"),
        col("ai_summary").alias("stored_summary"),
    )
    return keys_df.join(stored_df, "name_key", "left").fillna({"is_stored": False})


def needs_summary(refreshed_df: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the refreshed repositories with no summary. Existing summaries are kept even if the text changed."""
    summary = col("stored_summary")
    reason = first_matching_label(
        not_stored=~col("is_stored"),
        null_summary=summary.isNull(),
        empty_summary=summary == "",
    )
    readme_changed = ~equal_null("readme", "stored_readme")
    return (
        lookup_entities(refreshed_df, entities)
        .select(
            "name_key",
            reason.alias("reason"),
            "about",
            "stored_about",
            readme_changed.alias("readme_changed"),
        )
        .where(isnotnull("reason"))
    )


def update_entities(
    entities: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the values from matching rows in ``changes``, including nulls. Never inserts rows.

    Joining on the ``name_key()`` expression lets successive updates reuse the partitioning of the wide entity rows.
    """
    change = col("_change")
    updates_df = changes.select("name_key", struct(*columns).alias("_change"))
    updated_columns = {
        name: when(change.isNotNull(), change[name]).otherwise(col(name))
        for name in columns
    }
    joined_df = entities.join(updates_df, name_key() == col("name_key"), "left")
    return joined_df.withColumns(updated_columns).select(entities.columns)


def apply_details(
    entities: DataFrame, refreshed_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Overwrite the details and readme of the refreshed entities, and set ``last_flush_time`` to ``as_of``."""
    changes = refreshed_df.withColumn("last_flush_time", epoch_seconds_lit(as_of))
    return update_entities(
        entities, changes, [*DETAIL_COLUMNS, "readme", "last_flush_time"]
    )


def apply_summaries(entities: DataFrame, summaries: DataFrame) -> DataFrame:
    """Set ``ai_summary`` for the entities with a matching row in ``summaries``."""
    return update_entities(entities, summaries, ["ai_summary"])


def mark_deleted(
    entities: DataFrame, deleted_keys: DataFrame, as_of: datetime
) -> DataFrame:
    """Soft-delete the entities in ``deleted_keys``. The rows are retained, and ``delete_time`` is never cleared."""
    return update_entities(
        entities,
        deleted_keys.withColumn("delete_time", epoch_seconds_lit(as_of)),
        ["delete_time"],
    )


def detail_change_history(details: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of license, description and homepage, which in-place updates would overwrite."""
    tracked_columns = ["license", "about", "about_link"]
    responses = details.select(
        name_key(),
        "captured_at",
        bitwise_not("capture_id").alias("_newest_first"),
        *tracked_columns,
    )
    history = PartitionedHistory.of(
        responses, ["name_key"], ["captured_at"], first_by="_newest_first"
    )
    return collapse_consecutive_runs(history, tracked_columns).select(
        "name_key",
        col("run_number").cast("int").alias("version_number"),
        *tracked_columns,
        col("first_seen").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        col("readings").alias("captures"),
    )
