"""Predict which of today's listed repositories will still be listed tomorrow."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log1p, unix_date

from pollbook.functions.text import name_key
from pollbook.models.chance import with_predicted_probability
from pollbook.session import materialize

_LOOKBACK_DAYS = (1, 3, 7, 28)


def _build_daily_features(rankings: DataFrame) -> DataFrame:
    """Return one row per repository and list date, with current and lagged features and the ``relisted`` label."""
    date_window = Window.partitionBy("name_key").orderBy(unix_date("list_date"))
    lookback_counts = {
        f"days_in_{days}": count("*").over(date_window.rangeBetween(-days, -1))
        for days in _LOOKBACK_DAYS
    }
    return (
        rankings.groupBy(name_key(), "list_date")
        .agg(
            F.min("sort_index").alias("best_rank"),
            count("*").alias("places"),
            F.max("repo_star_today").alias("gain"),
        )
        .withColumns(
            {
                **lookback_counts,
                "earlier_rank": F.min("best_rank").over(
                    date_window.rangeBetween(-1, -1)
                ),
                "earlier_gain": F.max("gain").over(date_window.rangeBetween(-1, -1)),
                "relisted": count("*").over(date_window.rangeBetween(1, 1)) > 0,
            }
        )
    )


def _clamped_log1p(column: Column | str) -> Column:
    return log1p(greatest(column, lit(0)))


def predict_relisting(rankings: DataFrame, today: date) -> DataFrame:
    """Predict the ``probability`` that each repository listed ``today`` is also listed tomorrow.

    The model trains on all earlier list dates. Tomorrow's rows are used only to populate the ``relisted`` label.
    """
    list_date = col("list_date")
    features_df = materialize(
        _build_daily_features(rankings.where(list_date <= today + timedelta(days=1))),
        "standings",
    )
    features = [
        col("best_rank"),
        _clamped_log1p("best_rank"),
        _clamped_log1p("places"),
        col("places") == 1,
        _clamped_log1p("gain"),
        _clamped_log1p(coalesce("earlier_rank", "best_rank"))
        - _clamped_log1p("best_rank"),
        _clamped_log1p(coalesce("earlier_gain", "gain")) - _clamped_log1p("gain"),
        *(col(f"days_in_{days}") for days in _LOOKBACK_DAYS),
    ]
    scored_df = with_predicted_probability(
        features_df.where(list_date == today),
        features_df.where(list_date < today),
        features,
        "relisted",
    )
    return scored_df.select("name_key", "best_rank", "probability", "relisted")
