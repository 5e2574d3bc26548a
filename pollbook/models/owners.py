"""Player churn prediction and segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    when,
)

from pollbook.models.chance import with_predicted_probability
from pollbook.session import materialize

_LOOKBACK_DAYS = (7, 14, 28)


def predict_lapse(plays: DataFrame, cutoff: date, horizon_days: int = 14) -> DataFrame:
    """Predict the churn ``probability`` of each owner who played before ``cutoff``.

    Churn means no play in the ``horizon_days`` days starting at the cutoff. The model trains on features as of one
    horizon earlier, whose labels are known by the cutoff. Later plays are used only to populate ``lapsed``.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    age_days = datediff("asked_on", "play_date")
    activity_df = materialize(
        plays.select("owner_id", "play_date")
        .distinct()
        .withColumn("asked_on", explode(lit([training_cutoff, cutoff])))
        .groupBy("owner_id", "asked_on")
        .agg(
            F.max(when(age_days > 0, col("play_date"))).alias("last_play_date"),
            *(
                count_if(age_days.between(1, days)).alias(f"days_in_{days}")
                for days in _LOOKBACK_DAYS
            ),
            (count_if(age_days.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
        )
        .where(isnotnull("last_play_date")),
        "owner-activity",
    )
    as_of_date = col("asked_on")
    features = [
        log1p(datediff(as_of_date, "last_play_date")),
        *(log1p(f"days_in_{days}") for days in _LOOKBACK_DAYS),
    ]
    scored_df = with_predicted_probability(
        activity_df.where(as_of_date == cutoff),
        activity_df.where(as_of_date == training_cutoff),
        features,
        "lapsed",
    )
    return scored_df.select("owner_id", "last_play_date", "probability", "lapsed")


def segment_owners(
    plays: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Cluster owners with k-means on total playtime, distinct games and active days.

    All three metrics are heavy-tailed, so they are log-transformed and standardised. K-means can converge to a
    poor local optimum, so the lowest-cost model from ``num_restarts`` seeded runs is used.
    """
    metrics = {
        "total_minutes": F.sum("playtime"),
        "games": count_distinct("appid"),
        "active_days": count_distinct("play_date"),
    }
    metrics_df = plays.groupBy("owner_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    metrics_df = materialize(metrics_df, "owner-measures")
    log_metrics = [log1p(name) for name in metrics]
    moments = metrics_df.agg(
        *(array(avg(metric), stddev_pop(metric)) for metric in log_metrics)
    ).first()
    scaled_features = [
        (metric - mean) / stddev
        for metric, (mean, stddev) in zip(log_metrics, moments, strict=True)
        if stddev
    ]
    if not scaled_features:
        return metrics_df.withColumn("segment", lit(0))
    features_df = metrics_df.withColumn(
        "features", array_to_vector(array(scaled_features))
    )
    models = (
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            features_df
        )
        for seed in range(num_restarts)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
