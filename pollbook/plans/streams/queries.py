"""Replay stored tables through each stream, restarting it between batches, and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from pollbook.functions.text import name_key
from pollbook.streaming.health import HealthStream
from pollbook.streaming.idle import IdleTargetStream
from pollbook.streaming.replay import replay
from pollbook.streaming.repositories import (
    DetailDocumentStream,
    EntityStatsStream,
    RankingStream,
    RepositoryStream,
)
from pollbook.streaming.usage import DeltaStream, LedgerStream, LibraryStream


def stream_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute increments from snapshot rows in arrival order."""
    return replay(spark, DeltaStream, folder).result()


def stream_continue_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries appended to the existing ledger from a stream of snapshot rows."""
    return replay(spark, LedgerStream, folder).result()


def stream_continue_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Update existing entities from a stream of pages, and return each with its count of ranking rows."""
    stream = replay(spark, RepositoryStream, folder)
    entities = stream.result()
    workspace = stream.space
    rankings = (
        workspace.rankings.read()
        if workspace.rankings.exists()
        else workspace.initial("rankings")
    )
    joined_df = entities.join(
        rankings.groupBy(name_key()).count(), name_key() == col("name_key"), "left"
    )
    return joined_df.select(
        *entities.columns, zeroifnull("count").alias("ranking_rows")
    )


def stream_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rankings table from a stream of landed pages."""
    return replay(spark, RankingStream, folder).result()


def stream_entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime statistics per repository from a stream of observations."""
    return replay(spark, EntityStatsStream, folder).result()


def stream_library_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of each owner's games from a stream of library responses."""
    return replay(spark, LibraryStream, folder).result()


def stream_idle_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one wake-up action per idle period from a stream of instance lists."""
    return replay(spark, IdleTargetStream, folder).result()


def stream_detail_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Join each detail response to the readme responses that follow it in the stream."""
    return replay(spark, DetailDocumentStream, folder).result()


def stream_capture_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly errors, rate limiting and late arrivals for all collectors."""
    return replay(spark, HealthStream, folder).result()
