"""Load ranking pages, then refresh the repositories they list."""

from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from pollbook.functions.clock import to_utc
from pollbook.functions.text import is_blank, name_key
from pollbook.jobs.summaries import summarize
from pollbook.jobs.workspace import Workspace
from pollbook.operators import enrichment
from pollbook.operators.latest import CAPTURE_ORDER
from pollbook.operators.rankings import build_rankings_from_pages, upsert_entities
from pollbook.operators.summaries import ChatModel
from pollbook.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, columns
from pollbook.session import default_settings, materialize, run_concurrently
from pollbook.sinks.commits import check_label
from pollbook.sources import repositories
from pollbook.sources.listings import ARROW_BATCH_SETTINGS, extract_listing, parse_pages

_APPLIED_CAPTURES_SCHEMA = columns(
    name_key=STRING, captured_at=TIMESTAMP, capture_id=LONG, is_refresh=BOOLEAN
)


def ranked_version_label(run_id: str) -> str:
    """Return the label of the entities version written by a run's ranking stage."""
    return check_label(run_id) + ".ranked"


def enriched_version_label(run_id: str) -> str:
    """Return the label of the entities version written by a run's enrichment stage."""
    return check_label(run_id) + ".enriched"


def parse_valid_pages(space: Workspace, captures: DataFrame, run: str) -> DataFrame:
    """Parse captured ranking pages in small Arrow batches, quarantine rejects and return the valid pages."""
    with default_settings(space.spark, ARROW_BATCH_SETTINGS):
        return space.accept(parse_pages(captures), "listing", run)


def load_rankings(space: Workspace, run_id: str) -> DataFrame:
    """Overwrite the ranking slices covered by the captured pages, upsert the entities and return the rankings.

    Each slice's ranking comes from its latest page, but every valid page contributes to the statistics. Both
    writes are idempotent, so a run that fails between them can safely be restarted.
    """
    label = ranked_version_label(run_id)
    captures = space.read("listing_captures")
    rankings = space.rankings
    pages, _ = run_concurrently(
        space.spark,
        lambda: parse_valid_pages(space, captures, run_id),
        lambda: rankings.create_if_absent(space.initial("rankings")),
    )
    run_concurrently(
        space.spark,
        lambda: rankings.replace_slices(
            materialize(build_rankings_from_pages(pages), "slices")
        ),
        lambda: space.write_entities(
            upsert_entities(space.current_entities(), extract_listing(pages)), label
        ),
    )
    return rankings.read()


def parse_valid_responses(
    space: Workspace, captures: DataFrame, *endpoints: str, run: str | None = None
) -> list[DataFrame]:
    """Parse each endpoint's captured responses, quarantine failures and return the valid responses."""

    def parse_endpoint(endpoint: str) -> DataFrame:
        return space.accept(repositories.PARSERS[endpoint](captures), endpoint, run)

    return run_concurrently(
        space.spark, *(partial(parse_endpoint, endpoint) for endpoint in endpoints)
    )


def applied_answers(space: Workspace, run_id: str | None = None) -> DataFrame:
    """Return the detail captures that one or all committed runs used to refresh or soft-delete a repository."""
    labels = [
        label
        for label in space.entities.labels()
        if not run_id or label == enriched_version_label(run_id)
    ]
    return space.journal("applied_answers", _APPLIED_CAPTURES_SCHEMA).read_runs(labels)


def refresh_entities(
    space: Workspace,
    captures: DataFrame,
    as_of: datetime,
    run_id: str,
    max_age: timedelta,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``captures`` and return the updated entities and the latest responses of the unchanged candidates.

    The applied responses are recorded, but only count as applied once the caller commits the entities under the
    run's label.
    """
    entities = space.current_entities()
    candidates = enrichment.refresh_candidates(entities, as_of, max_age)
    candidate_keys = candidates.select(
        name_key(), is_blank("ai_summary").alias("lacks_summary")
    )
    is_detail = col("endpoint") == "detail"
    capture_order = struct(*CAPTURE_ORDER)
    last_applied = (
        applied_answers(space)
        .groupBy("name_key")
        .agg(F.max(capture_order).alias("used"))
    )
    latest = (
        enrichment.get_latest_responses(captures)
        .join(candidate_keys, "name_key")
        .join(last_applied, "name_key", "left")
    )
    is_unapplied = (col("captured_at") >= col("used.captured_at")) & (
        capture_order != col("used")
    )
    responses, (details, documents, completions) = run_concurrently(
        space.spark,
        lambda: materialize(
            latest.where(~is_detail | isnull("used") | is_unapplied), "answers"
        ),
        lambda: parse_valid_responses(
            space, captures, "detail", "readme", "completion", run=run_id
        ),
    )

    refreshed = enrichment.attach_documents(details, documents, responses)
    is_gone = col("http_status").isin(*repositories.GONE_STATUSES)
    applied = (
        responses.where(is_detail)
        .join(refreshed, "name_key", "left_semi")
        .withColumn("is_refresh", lit(True))
    )
    applied = applied.unionByName(
        responses.where(is_detail & is_gone).withColumn("is_refresh", lit(False))
    )
    applied = space.journal("applied_answers", _APPLIED_CAPTURES_SCHEMA).append(
        applied, enriched_version_label(run_id)
    )

    summaries = enrichment.filter_to_latest(
        completions, responses.where("lacks_summary")
    )
    entities = enrichment.apply_details(entities, refreshed, as_of)
    entities = enrichment.apply_summaries(
        entities, summaries.join(applied.where("is_refresh"), "name_key", "semi")
    )
    entities = enrichment.mark_deleted(entities, applied.where("NOT is_refresh"), as_of)
    return entities, responses.join(applied, "name_key", "left_anti")


def _enrich_entities(
    space: Workspace,
    captures: DataFrame,
    as_of: datetime,
    run_id: str,
    max_age: timedelta,
) -> DataFrame:
    if enriched_version_label(run_id) in space.entities.labels():
        return space.entities.read()
    entities, _ = refresh_entities(space, captures, as_of, run_id, max_age)
    return space.entities.overwrite(entities, enriched_version_label(run_id))


def enrich(
    space: Workspace,
    as_of: datetime,
    run_id: str,
    max_age: timedelta = enrichment.MAX_DETAIL_AGE,
) -> DataFrame:
    """Apply captured responses to the entities that are due for a refresh, and return the updated entities.

    A repository that the service reports as gone is soft-deleted. One with valid details and readme is
    overwritten, and gets the captured model completion if it has no summary. All other rows are unchanged,
    including those whose detail response was already applied or is older than the last one applied.
    """
    return _enrich_entities(space, space.read("repo_captures"), as_of, run_id, max_age)


def load_and_enrich(
    space: Workspace,
    as_of: datetime,
    run_id: str,
    max_age: timedelta = enrichment.MAX_DETAIL_AGE,
    stop_after_loading: bool = False,
) -> DataFrame:
    """Run the full scheduled job, ``load_rankings`` followed by ``enrich``, and return the entities.

    A restart skips the stages that ``run_id`` has completed, because reloading the pages after the refresh would
    restore stale star counts. ``stop_after_loading`` defers enrichment to such a restart, which gives the
    fetcher time to capture responses for the newly added repositories.
    """
    as_of = to_utc(as_of)
    space.require("listing_captures", "repo_captures")
    if ranked_version_label(run_id) not in space.entities.labels():
        load_rankings(space, run_id)
    return (
        space.entities.read()
        if stop_after_loading
        else enrich(space, as_of, run_id, max_age)
    )


def load_enrich_and_summarize(
    space: Workspace,
    as_of: datetime,
    run_id: str,
    model: ChatModel,
    max_age: timedelta = enrichment.MAX_DETAIL_AGE,
    **asking: Any,
) -> DataFrame:
    """Run the scheduled job, then call ``model`` to summarize the refreshed entities that have no summary.

    Captured completions are ignored. ``asking`` is forwarded to ``summarize``. A restart skips completed
    stages and reuses stored responses. Returns the entities with the ``outcome`` of their request.
    """
    load_and_enrich(space, as_of, run_id, stop_after_loading=True)
    _enrich_entities(
        space,
        space.read("repo_captures").where(col("endpoint") != "completion"),
        as_of,
        run_id,
        max_age,
    )
    return summarize(
        space,
        model,
        only=applied_answers(space, run_id).where("is_refresh"),
        run_id=run_id,
        **asking,
    )
