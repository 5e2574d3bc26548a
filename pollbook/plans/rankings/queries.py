"""Load ranked lists, maintain per-repository statistics, and report on ranking history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pollbook.jobs.repositories import load_rankings
from pollbook.jobs.workspace import read_current_table
from pollbook.models import relisting
from pollbook.operators import ranking_reports, rankings, sketches
from pollbook.plans.common import create_workspace


def _read_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return read_current_table(spark, folder, "rankings")


def _read_entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_current_table(spark, folder, "entities")


def ranking_job(spark: SparkSession, folder: str, run_id: str = "first") -> DataFrame:
    """Load landed pages into the rankings and entities tables, and return the rankings table."""
    return load_rankings(create_workspace(spark, folder, "ranking-job"), run_id)


def plan_listing_requests(
    spark: SparkSession, folder: str, base_url: str = "https://forge.example/trending"
) -> DataFrame:
    """Return the ranking pages to fetch, in polling order."""
    return rankings.plan_listing_requests(
        read_current_table(spark, folder, "list_filters"), base_url
    )


def ranking_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive daily rankings from the observations that have not been loaded yet."""
    return rankings.ranking_facts(read_current_table(spark, folder, "observations"))


def union_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Union stored and newly polled lists into one table of observations, keeping duplicates."""
    polled_df = rankings.with_list_date(
        read_current_table(spark, folder, "observations")
    ).drop("capture_id", "landed_at")
    return rankings.union_slices(
        rankings=_read_rankings(spark, folder), observations=polled_df
    )


def entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime statistics per repository from all observations."""
    return rankings.entity_stats(read_current_table(spark, folder, "observations"))


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert observations into the entities table and return it with the legacy, never-incremented day count."""
    workspace = create_workspace(spark, folder, "upsert")
    existing_df = workspace.read("entities")
    upserted_df = workspace.write_entities(
        rankings.upsert_entities(existing_df, workspace.read("observations")),
        "upserted",
    )
    legacy_counts = existing_df.select(
        "repository_name", col("in_trending_time").alias("in_trending_time_compat")
    )
    return upserted_df.join(legacy_counts, "repository_name", "left").fillna(
        {"in_trending_time_compat": 1}
    )


def repair_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite entities with day counts repaired from the ranking history, and return the old and new counts."""
    workspace = create_workspace(spark, folder, "repair")
    existing_df = workspace.read("entities")
    repaired_df = workspace.entities.overwrite(
        rankings.repair_day_counts(existing_df, workspace.read("rankings")), "repaired"
    )
    old_counts = existing_df.select(
        "repository_name", col("in_trending_time").alias("stored_count")
    )
    counts = old_counts.join(
        repaired_df.select("repository_name", "in_trending_time"), "repository_name"
    )
    return counts.withColumn("changed", col("stored_count") != col("in_trending_time"))


def daily_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each list's latest ranking, enriched with repository descriptions and summaries."""
    return ranking_reports.daily_digest(
        _read_rankings(spark, folder), _read_entities(spark, folder)
    )


def rank_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Report entries, exits and rank changes on each list since its previous stored day."""
    return ranking_reports.rank_movements(_read_rankings(spark, folder))


def listing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each streak of consecutive days on which a repository was listed."""
    return ranking_reports.listing_streaks(_read_rankings(spark, folder))


def weekly_top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten repositories by stars gained, per week and programming-language filter."""
    return ranking_reports.weekly_top_gainers(_read_rankings(spark, folder))


def language_license_share(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each week's listed repositories by language and license, with subtotals."""
    return ranking_reports.language_license_share(
        _read_rankings(spark, folder), _read_entities(spark, folder)
    )


def star_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily time series of stars per repository, filling the gaps between listed days."""
    return ranking_reports.star_history(_read_rankings(spark, folder))


def missing_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges for which a polled list has no stored data."""
    return ranking_reports.missing_slices(_read_rankings(spark, folder))


def audit_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find repositories whose stored statistics are inconsistent with the ranking history."""
    return ranking_reports.audit_entities(
        _read_rankings(spark, folder), _read_entities(spark, folder)
    )


def co_listing_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of repositories that trend together."""
    return ranking_reports.co_listing_clusters(_read_rankings(spark, folder))


def approx_frequent_repositories(
    spark: SparkSession,
    folder: str,
    min_share: float = 0.0002,
    max_error: float = 0.00005,
) -> DataFrame:
    """Find the most frequently listed repositories (heavy hitters) in bounded memory."""
    return sketches.find_frequent_repositories(
        _read_rankings(spark, folder), min_share, max_error
    )


def approx_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap in listed repositories for each pair of spoken languages."""
    return sketches.estimate_spoken_language_overlap(_read_rankings(spark, folder))


def predict_relisting(
    spark: SparkSession, folder: str, today: date = date(2024, 2, 28)
) -> DataFrame:
    """Predict the probability that each repository listed ``today`` is listed again the next day."""
    return relisting.predict_relisting(_read_rankings(spark, folder), today)
