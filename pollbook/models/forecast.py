"""Forecast next week's daily playtime for each game."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from pollbook.session import materialize

_MINUTES_PER_DAY = 24 * 60
_WEEKDAYS = range(7)


def forecast_playtime(
    plays: DataFrame, cutoff: date, days: int = 7, half_life_days: float = 7
) -> DataFrame:
    """Return ``forecast_minutes`` and ``actual_minutes`` per game for ``days`` days starting at ``cutoff``.

    The forecast is the game's exponentially weighted daily level times a weekday factor. Most games are too sparse
    to estimate their own weekly seasonality, so the factors are pooled across all games. Backlog, the part of a
    ledger entry that exceeds one day's minutes, is also too rare to model per game, so it is allocated to all games
    in proportion to their levels. No playtime is discarded as an outlier.
    """
    play_date = col("play_date")
    age_days = datediff(lit(cutoff), "play_date")
    capped_minutes = col("usual_minutes")
    daily_df = plays.groupBy("appid", play_date).agg(
        F.sum("playtime").alias("actual_minutes"),
        F.sum(least("playtime", lit(_MINUTES_PER_DAY))).alias("usual_minutes"),
    )
    daily_df = materialize(daily_df, "daily-minutes")
    weekday_sums = (
        zeroifnull(F.sum(when(F.weekday(play_date) == weekday, capped_minutes)))
        for weekday in _WEEKDAYS
    )
    decay = 0.5 ** (1 / half_life_days)
    weighted_capped, weighted_total = (
        F.sum(col(column) * F.pow(decay, age_days))
        for column in ("usual_minutes", "actual_minutes")
    )
    history_df = daily_df.where(age_days > 0)
    backlog_ratio = coalesce(try_divide(weighted_total, weighted_capped), lit(1.0))
    history_days, backlog_factor, *weekday_minutes = history_df.agg(
        greatest(F.max(age_days), lit(1)), backlog_ratio, *weekday_sums
    ).first()
    weekday_by_lag = {
        lag: (cutoff.weekday() - lag) % 7 for lag in range(1, history_days + 1)
    }
    factors = _weekday_factors(weekday_minutes, list(weekday_by_lag.values()))
    exposure = sum(
        decay**lag * factors[weekday] for lag, weekday in weekday_by_lag.items()
    )

    levels = history_df.groupBy("appid").agg(
        (weighted_capped * backlog_factor / exposure).alias("level")
    )
    forecast_dates = array([date_add(lit(cutoff), offset) for offset in range(days)])
    return (
        levels.withColumn("play_date", explode(forecast_dates))
        .join(daily_df.where(age_days <= 0), ["appid", "play_date"], "left")
        .select(
            "appid",
            play_date,
            (col("level") * lit(factors)[F.weekday(play_date)]).alias(
                "forecast_minutes"
            ),
            zeroifnull("actual_minutes").alias("actual_minutes"),
        )
    )


def _weekday_factors(
    weekday_minutes: list[int], observed_weekdays: list[int]
) -> list[float]:
    """Return each weekday's minutes relative to the daily mean, smoothed towards 1 by adding one average day."""
    daily_mean = sum(weekday_minutes) / len(observed_weekdays) or 1
    return [
        (weekday_minutes[weekday] / daily_mean + 1)
        / (observed_weekdays.count(weekday) + 1)
        for weekday in _WEEKDAYS
    ]
