"""Scheduled incremental load and refresh that processes each response exactly once, including late arrivals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    isnull,
    size,
    unix_seconds,
    when,
    zeroifnull,
)

from pollbook import schemas
from pollbook.functions.text import name_key
from pollbook.jobs.intake import (
    CAPTURE_IDS_SCHEMA,
    IngestionTracker,
    format_run_id,
    filter_by_capture_ids,
)
from pollbook.jobs.repositories import (
    applied_answers,
    enriched_version_label,
    ranked_version_label,
    refresh_entities,
    parse_valid_pages,
)
from pollbook.jobs.workspace import Workspace
from pollbook.operators import enrichment, rankings
from pollbook.operators.latest import last_row_per_key
from pollbook.schemas import DATE, TIMESTAMP, LONG, STRING, columns
from pollbook.session import materialize, run_concurrently
from pollbook.sinks.commits import overwrite_table
from pollbook.sources.captures import deduplicate_captures
from pollbook.sources.listings import extract_listing

_JOB_NAME = "repositories"
_SLICE_PAGES_SCHEMA = columns(
    spoken_language=STRING,
    list_language=STRING,
    list_date=DATE,
    captured_at=TIMESTAMP,
    capture_id=LONG,
)
_LISTED_DAYS_SCHEMA = columns(name_key=STRING, list_date=DATE)
_INITIAL_STATE_SCHEMA = columns(
    name_key=STRING, first_day=DATE, last_day=DATE, days=LONG, refreshed_at=LONG
)


def _load_initial_state(space: Workspace) -> DataFrame:
    """Return a snapshot of each repository's state before the job's first run, creating it on first use."""
    state_table = space.versions(
        f"intake/{_JOB_NAME}/starting_state", _INITIAL_STATE_SCHEMA
    )
    if state_table.exists():
        return state_table.read()
    state_columns = [
        "first_in_trending",
        "last_in_trending",
        "in_trending_time",
        "last_flush_time",
    ]
    return state_table.overwrite(
        space.current_entities()
        .select(name_key(), *state_columns)
        .toDF(*_INITIAL_STATE_SCHEMA.names)
    )


def _replace_slices(
    space: Workspace, pages: DataFrame, run_id: str, previous_run_ids: list[str]
) -> None:
    """Overwrite the ranking slices for which this run has the latest page."""
    journal = space.journal(f"intake/{_JOB_NAME}/slice_pages", _SLICE_PAGES_SCHEMA)
    incoming = rankings.with_list_date(pages).select(_SLICE_PAGES_SCHEMA.names)
    existing = journal.read_runs(previous_run_ids).join(
        incoming, rankings.SLICE_KEY, "left_semi"
    )
    latest_incoming = last_row_per_key(
        incoming.unionByName(existing), rankings.SLICE_KEY
    ).join(incoming, "capture_id", "left_semi")
    latest_pages = pages.join(
        journal.append(latest_incoming, run_id), "capture_id", "left_semi"
    )
    space.rankings.create_if_absent(space.initial("rankings"))
    space.rankings.replace_slices(
        materialize(rankings.build_rankings_from_pages(latest_pages), "slices")
    )


def _merge_sightings(
    space: Workspace, listing_entries: DataFrame, run_id: str
) -> DataFrame:
    """Upsert listing entries into the entities, recomputing trending days independently of page arrival order."""
    journal = space.journal(f"intake/{_JOB_NAME}/listed_days", _LISTED_DAYS_SCHEMA)
    incoming_days = journal.append(
        rankings.with_list_date(listing_entries)
        .select(name_key(), "list_date")
        .distinct(),
        run_id,
    )
    listed_days = journal.read().join(incoming_days, "name_key", "left_semi")
    later_days = F.filter(
        "listed", lambda day: isnull("last_day") | (day > col("last_day"))
    )
    trending_stats = (
        listed_days.groupBy("name_key")
        .agg(collect_set("list_date").alias("listed"))
        .join(_load_initial_state(space), "name_key", "left")
        .withColumn("first_in_trending", coalesce("first_day", array_min("listed")))
        .withColumn("in_trending_time", zeroifnull("days") + size(later_days))
    )
    merged = rankings.upsert_entities(space.current_entities(), listing_entries)
    return enrichment.update_entities(
        merged, trending_stats, ["first_in_trending", "in_trending_time"]
    )


def _load_rankings(
    space: Workspace, tracker: IngestionTracker, as_of: datetime
) -> None:
    run_id = format_run_id(as_of)
    new_captures = tracker.take(
        "listing_captures", space.read("listing_captures"), as_of
    )
    pages = parse_valid_pages(space, new_captures, run_id)
    _, entities = run_concurrently(
        space.spark,
        lambda: _replace_slices(space, pages, run_id, tracker.complete_runs()),
        lambda: _merge_sightings(space, extract_listing(pages), run_id),
    )
    space.write_entities(entities, ranked_version_label(run_id))


def _quarantine_stale_captures(
    space: Workspace, captures: DataFrame, run_id: str
) -> DataFrame:
    """Quarantine captures older than the data already applied to their repository, and return the rest."""
    last_applied = (
        applied_answers(space)
        .groupBy("name_key")
        .agg(F.max("captured_at").alias("answered_at"))
    )
    captured_at = col("captured_at")
    is_stale = (unix_seconds(captured_at) < col("refreshed_at")) | (
        captured_at < col("answered_at")
    )
    flagged = (
        captures.select("*", name_key())
        .join(_load_initial_state(space), "name_key", "left")
        .join(last_applied, "name_key", "left")
        .select(*captures.columns, when(is_stale, "outdated").alias("reject_reason"))
    )
    return space.accept(deduplicate_captures(flagged), "outdated", run_id)


def _refresh_details(
    space: Workspace, tracker: IngestionTracker, as_of: datetime, max_age: timedelta
) -> None:
    run_id = format_run_id(as_of)
    all_captures = space.read("repo_captures")
    pending_journal = space.journal(f"intake/{_JOB_NAME}/waiting", CAPTURE_IDS_SCHEMA)
    pending_captures = filter_by_capture_ids(
        all_captures, pending_journal.read_runs(tracker.complete_runs()[-1:])
    )
    captures = _quarantine_stale_captures(
        space,
        tracker.take("repo_captures", all_captures, as_of).unionByName(
            pending_captures
        ),
        run_id,
    )
    entities, unapplied = refresh_entities(space, captures, as_of, run_id, max_age)
    pending_journal.append(captures.join(unapplied, "capture_id", "left_semi"), run_id)
    space.entities.overwrite(entities, enriched_version_label(run_id))


def update_repositories(
    space: Workspace,
    as_of: datetime,
    base_url: str,
    max_age: timedelta = enrichment.MAX_DETAIL_AGE,
) -> DataFrame:
    """Load new pages, apply new responses, and write the next ``detail_requests`` for the fetcher.

    A late-arriving page never overwrites a newer one, but its date still counts as a trending day. If a repository
    is due but cannot be refreshed, its responses are deferred to the next run, so a detail response can be joined
    with a late README. Interrupted runs are resumed first, and rerunning a completed run is a no-op. Returns the
    entities with a ``refreshes`` count.
    """
    space.require("listing_captures", "repo_captures")
    tracker = IngestionTracker(space, _JOB_NAME)
    for run_time in tracker.begin(as_of):
        committed_labels = space.entities.labels()
        if ranked_version_label(format_run_id(run_time)) not in committed_labels:
            _load_rankings(space, tracker, run_time)
        if enriched_version_label(format_run_id(run_time)) not in committed_labels:
            _refresh_details(space, tracker, run_time, max_age)
        candidates = enrichment.refresh_candidates(
            space.entities.read(), run_time, max_age
        )
        overwrite_table(
            enrichment.plan_detail_requests(candidates, base_url),
            space.path("detail_requests"),
        )
        tracker.finish(run_time)
    refresh_counts = (
        applied_answers(space).where("is_refresh").groupBy("name_key").count()
    )
    entities_with_counts = space.entities.read().join(
        refresh_counts, name_key() == col("name_key"), "left"
    )
    return entities_with_counts.select(
        *schemas.ENTITIES.names, zeroifnull("count").cast("int").alias("refreshes")
    )
