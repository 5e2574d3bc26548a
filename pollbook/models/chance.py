"""Predict the probability of a binary outcome."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit


def with_predicted_probability(
    df: DataFrame, training_df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Fit a logistic regression on ``training_df`` and add the ``probability`` of the boolean ``label_col`` to ``df``.

    If the training data does not contain both classes, no classifier can be fitted and every row gets the
    Laplace-smoothed positive rate.
    """
    total_count, positive_count = training_df.agg(
        count("*"), count_if(label_col)
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )
    feature_vector = array_to_vector(
        array([feature.cast("double") for feature in features])
    )
    examples = training_df.select(
        feature_vector.alias("features"), col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
    scored = model.transform(df.withColumn("features", feature_vector))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
