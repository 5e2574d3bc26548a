"""Player activity reports and predictions. A play is a positive increment other than an opening balance."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pollbook.jobs.workspace import read_current_table
from pollbook.models import forecast, owners, recommendations
from pollbook.operators import counters, play_reports, sketches
from pollbook.operators.latest import get_latest_capture
from pollbook.session import new_temp_path
from pollbook.sinks.commits import overwrite_table


def _read_plays(spark: SparkSession, folder: str) -> DataFrame:
    return play_reports.plays(read_current_table(spark, folder, "usage_ledger"))


def _read_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_capture(
        read_current_table(spark, folder, "usage_snapshots"), ["owner_id"]
    )


def playtime_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate minutes played by game, day and platform, with subtotals."""
    return play_reports.playtime_rollup(_read_plays(spark, folder))


def game_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the players of each game by lifetime minutes."""
    return play_reports.game_leaderboards(
        read_current_table(spark, folder, "usage_ledger")
    )


def owner_monthly_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize playtime, favourite game and longest daily streak per owner and month."""
    return play_reports.owner_monthly_recap(_read_plays(spark, folder))


def game_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute player retention per game, by weeks since first play."""
    return play_reports.game_retention(_read_plays(spark, folder))


def rolling_active_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Count active players per game over rolling 1-, 7- and 28-day windows."""
    return play_reports.rolling_active_owners(_read_plays(spark, folder))


def co_played_games(spark: SparkSession, folder: str) -> DataFrame:
    """For each game, return the ten games with the highest player overlap."""
    return play_reports.co_played_games(_read_latest_snapshots(spark, folder))


def game_switch_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank games by player transitions from other games."""
    return play_reports.game_switch_rank(_read_plays(spark, folder))


def approx_active_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct players per game and week from stored daily sketches."""
    daily_sketches = sketches.build_daily_owner_sketches(_read_plays(spark, folder))
    return sketches.estimate_active_owners(
        overwrite_table(daily_sketches, new_temp_path(spark, "owner-sketches"))
    )


def approx_playtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of lifetime minutes across each game's players."""
    return sketches.estimate_playtime_quantiles(
        counters.current_readings(_read_latest_snapshots(spark, folder))
    )


def recommend_games(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2024, 2, 16, tzinfo=UTC),
) -> DataFrame:
    """Recommend the ten games that each owner is most likely to acquire after ``cutoff``."""
    return recommendations.recommend_games(
        read_current_table(spark, folder, "usage_ledger"), cutoff
    )


def predict_owner_lapse(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 2, 16)
) -> DataFrame:
    """Predict each player's churn probability, where churn is no play in the two weeks from ``cutoff``."""
    return owners.predict_lapse(_read_plays(spark, folder), cutoff)


def segment_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster players into five segments by playtime, game variety and play frequency."""
    return owners.segment_owners(_read_plays(spark, folder))


def forecast_game_playtime(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 2, 23)
) -> DataFrame:
    """Return forecast and actual daily minutes per game for the week starting at ``cutoff``."""
    return forecast.forecast_playtime(_read_plays(spark, folder), cutoff)
