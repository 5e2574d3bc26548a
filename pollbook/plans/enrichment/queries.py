"""Refresh, summarise and classify repositories."""

from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pollbook.chat_models import dry_run_model
from pollbook.functions.text import name_key
from pollbook.jobs import repositories as jobs
from pollbook.jobs.daily_repositories import update_repositories
from pollbook.jobs.summaries import summarize
from pollbook.jobs.workspace import Workspace, read_current_table
from pollbook.models import documents
from pollbook.operators import enrichment, summaries
from pollbook.operators.latest import last_row_per_key
from pollbook.plans.common import (
    DEFAULT_AS_OF,
    SimulatedFailure,
    daily_run_times,
    create_workspace,
)
from pollbook.session import materialize
from pollbook.sinks.commits import overwrite_table
from pollbook.sources import repositories

_DETAIL_URL = "https://api.forge.example/repos/"


def _load_refreshed_entities(workspace: Workspace) -> DataFrame:
    captures = workspace.read("repo_captures")
    details, readmes = jobs.parse_valid_responses(
        workspace, captures, "detail", "readme"
    )
    return enrichment.attach_documents(
        details, readmes, enrichment.get_latest_responses(captures)
    )


def enrichment_job(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str = "first",
) -> DataFrame:
    """Apply the landed details, readmes and summaries to stale entities and return the entities table."""
    return jobs.enrich(create_workspace(spark, folder, "enrichment-job"), as_of, run_id)


def ranking_and_enrichment_job(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str = "first",
) -> DataFrame:
    """Run the full scheduled job, stopping and restarting it after the page load, and return the entities."""
    workspace = create_workspace(spark, folder, "scheduled-run")
    jobs.load_and_enrich(workspace, as_of, run_id, stop_after_loading=True)
    return jobs.load_and_enrich(workspace, as_of, run_id)


def incremental_repository_job(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, days: int = 3
) -> DataFrame:
    """Run daily incremental loads of newly landed pages and responses, and return the final entities."""
    workspace = create_workspace(spark, folder, "daily-repositories")
    return [
        update_repositories(workspace, run_time, _DETAIL_URL)
        for run_time in daily_run_times(as_of, days)
    ][-1]


def scheduled_summary_job(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    model: summaries.ChatModel = dry_run_model,
    concurrency: int = 8,
) -> DataFrame:
    """Load, enrich and summarise the entities, restarting after a simulated failure during inference."""

    def simulate_failure(_: int) -> None:
        raise SimulatedFailure

    workspace = create_workspace(spark, folder, "scheduled-summaries")
    run_job = partial(
        jobs.load_enrich_and_summarize,
        workspace,
        as_of,
        "first",
        model,
        concurrency=concurrency,
    )
    with suppress(SimulatedFailure):
        run_job(after_wave=simulate_failure)
    return run_job()


def refresh_candidates(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the repositories whose details or summary need refreshing, with the reason."""
    candidates = enrichment.refresh_candidates(
        read_current_table(spark, folder, "entities"), as_of
    )
    return candidates.select("repository_name", "reason", "last_flush_time")


def plan_detail_requests(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    base_url: str = _DETAIL_URL,
) -> DataFrame:
    """Write the request table for the fetcher, with two requests per stale repository."""
    workspace = create_workspace(spark, folder, "work-list")
    candidates = enrichment.refresh_candidates(workspace.read("entities"), as_of)
    return overwrite_table(
        enrichment.plan_detail_requests(candidates, base_url),
        workspace.path("detail_requests"),
    )


def classify_details(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each detail response as valid, gone or retryable, and include the legacy label."""
    return repositories.classify_details(
        read_current_table(spark, folder, "repo_captures")
    ).drop("captured_at")


def mark_deleted(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Soft-delete repositories that no longer exist, and return their delete times under the new and legacy rules."""
    workspace = create_workspace(spark, folder, "mark-deleted")
    entities = workspace.read("entities")
    classified = repositories.classify_details(workspace.read("repo_captures")).select(
        "*", name_key()
    )
    latest = materialize(last_row_per_key(classified, ["name_key"]), "outcomes")
    marked = enrichment.mark_deleted(
        entities, latest.where(col("outcome") == "gone"), as_of
    )
    written = workspace.entities.overwrite(marked, "marked")
    legacy = enrichment.mark_deleted(
        entities, latest.where(col("outcome_compat") == "gone"), as_of
    )
    return written.select("repository_name", "delete_time").join(
        legacy.select(
            "repository_name", col("delete_time").alias("delete_time_compat")
        ),
        "repository_name",
    )


def attach_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest details and readme of each repository for which both are valid."""
    return _load_refreshed_entities(create_workspace(spark, folder, "refreshed"))


def needs_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refreshed repositories that still lack a summary."""
    workspace = create_workspace(spark, folder, "needs-summary")
    return enrichment.needs_summary(
        _load_refreshed_entities(workspace), workspace.read("entities")
    )


def build_prompts(
    spark: SparkSession, folder: str, config: summaries.PromptStyle | None = None
) -> DataFrame:
    """Build the chat request for each repository that has a readme but no summary."""
    return summaries.build_prompts(
        read_current_table(spark, folder, "entities"), config or summaries.PromptStyle()
    )


def summarize_batch(
    spark: SparkSession,
    folder: str,
    model: summaries.ChatModel = dry_run_model,
    concurrency: int = 8,
) -> DataFrame:
    """Generate all missing summaries with ``model`` and return the outcome for each repository."""
    summarized = summarize(
        create_workspace(spark, folder, "summaries"), model, concurrency=concurrency
    )
    return summarized.select("repository_name", "outcome", "ai_summary")


def detail_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of each repository's license, description and homepage."""
    workspace = create_workspace(spark, folder, "detail-history")
    (details,) = jobs.parse_valid_responses(
        workspace, workspace.read("repo_captures"), "detail"
    )
    return enrichment.detail_change_history(details)


def predict_repo_language(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 2, 15)
) -> DataFrame:
    """Predict the programming language from the readme, training on repositories listed before ``cutoff``."""
    return documents.predict_language(
        read_current_table(spark, folder, "entities"), cutoff
    )


def repository_topics(
    spark: SparkSession, folder: str, topics: int = 10, terms: int = 8
) -> DataFrame:
    """Fit a topic model to the listed repositories and return each topic's weekly share of the lists."""
    entities, rankings = (
        read_current_table(spark, folder, table) for table in ("entities", "rankings")
    )
    return documents.weekly_topics(entities, rankings, topics, terms)
