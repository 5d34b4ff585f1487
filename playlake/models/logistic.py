"""Logistic regression that returns the fitted model as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_logistic_regression(
    labeled_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit on `labeled_df` and return the probability that the boolean `label_col` is true, rounded to six decimals.

    If the training data is empty or has only one class, return the Laplace-smoothed positive rate as a constant.
    """
    num_examples, num_positives = labeled_df.agg(
        count("*"), count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return lit(round((num_positives + 1) / (num_examples + 2), 6))
    train_df = labeled_df.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=max(1 / num_examples, 1e-4), maxIter=50).fit(
        train_df
    )
    log_odds = sum(
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return F.round(1 / (1 + exp(-(log_odds + model.intercept))), 6)
