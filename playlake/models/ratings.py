"""Bias-adjusted title ratings and rating prediction for future sessions."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    greatest,
    least,
    lit,
    when,
)

from playlake.analytics.audience import count_genre_views
from playlake.functions.clock import date_literal
from playlake.functions.text import normalize_label
from playlake.operators.joins import join_dimension, plan_dimension_join
from playlake.runtime.scratch import materialize
from playlake.runtime.sizing import fixed_width_bytes

SWEEPS_PER_PLAN = 3


def _has_rating() -> Column:
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("user_rating").between(1, 5)
    )


def fit_offsets(
    residuals: DataFrame, sweeps: int, title_shrinkage: float, user_shrinkage: float
) -> tuple[DataFrame, DataFrame]:
    """Fit `residual` as a title bias plus a user bias, returning (movie_id, offset) and (user_id, offset) DataFrames.

    Uses alternating least squares: user biases start at 0, and each sweep fits titles and then users. Each bias is
    the sum of the remaining residuals divided by (rating count + shrinkage), which shrinks small samples towards 0.
    """
    pairs = materialize(
        residuals.groupBy("user_id", "movie_id").agg(
            count("*").alias("ratings"), F.sum("residual").alias("residual")
        )
    )
    num_users, num_titles = pairs.agg(
        count_distinct("user_id"), count_distinct("movie_id")
    ).first()
    with_user_offsets = plan_dimension_join(
        pairs, "user_id", fixed_width_bytes(num_users, columns=2)
    )
    with_title_offsets = plan_dimension_join(
        pairs, "movie_id", fixed_width_bytes(num_titles, columns=2)
    )

    def fit(key: str, with_other_offsets: DataFrame, shrinkage: float) -> DataFrame:
        residual_sum = F.sum(col("residual") - col("ratings") * col("offset"))
        return with_other_offsets.groupBy(key).agg(
            (residual_sum / (F.sum("ratings") + shrinkage)).alias("offset")
        )

    title_offsets = fit(
        "movie_id", pairs.withColumn("offset", lit(0.0)), title_shrinkage
    )
    for sweep in range(1, sweeps):
        user_offsets = fit("user_id", with_title_offsets(title_offsets), user_shrinkage)
        title_offsets = fit(
            "movie_id", with_user_offsets(user_offsets), title_shrinkage
        )
        if sweep % SWEEPS_PER_PLAN == 0 or sweep == sweeps - 1:
            title_offsets = materialize(title_offsets)
    return title_offsets, fit(
        "user_id", with_title_offsets(title_offsets), user_shrinkage
    )


def compute_adjusted_ratings(
    sessions: DataFrame, sweeps: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Return each title's rating count, raw mean rating, and mean rating adjusted for user bias."""
    rated = materialize(
        sessions.filter(_has_rating()).select("user_id", "movie_id", "user_rating")
    )
    global_mean = lit(rated.agg(avg("user_rating")).first()[0]).cast("double")
    residuals = rated.withColumn("residual", col("user_rating") - global_mean)
    offsets, _ = fit_offsets(residuals, sweeps, shrinkage, shrinkage)
    stats = rated.groupBy("movie_id").agg(
        count("*").alias("ratings"), avg("user_rating").alias("mean_rating")
    )
    return stats.join(
        offsets.select(
            "movie_id", (global_mean + col("offset")).alias("adjusted_rating")
        ),
        "movie_id",
    )


def predict_ratings(sessions: DataFrame, titles: DataFrame, cut_off: date) -> DataFrame:
    """Predict the rating of each rated session from `cut_off` onwards, using only the catalogue and earlier sessions.

    A linear regression on the title's IMDb rating and its genre's share of the user's earlier views gives a
    baseline, which also covers cold-start users and titles. User and title biases are then fitted to the residuals.
    """
    sessions = materialize(
        sessions.select(
            "session_id", "user_id", "movie_id", "watch_date", "user_rating"
        )
    )
    is_train = col("watch_date") < date_literal(cut_off)
    genre = normalize_label(col("genre_primary"))
    imdb_rating = when(
        col("imdb_rating").between(1, 10), col("imdb_rating").cast("double")
    )
    # Smooth with a pseudocount so that a user's first few sessions do not imply a strong preference.
    affinity = col("views") / (F.sum("views").over(Window.partitionBy("user_id")) + 3)
    affinities = count_genre_views(sessions.filter(is_train), titles, genre).select(
        "user_id", "genre", affinity.alias("liking")
    )

    rated = sessions.filter(_has_rating()).dropna(subset=["session_id", "watch_date"])
    catalogue = titles.select(
        "movie_id", genre.alias("genre"), imdb_rating.alias("external")
    )
    rated = join_dimension(rated, catalogue, "movie_id", "left")
    rated = materialize(
        join_dimension(rated, affinities, ["user_id", "genre"], "left").fillna(
            {"liking": 0.0}
        )
    )

    baseline = _fit_linear_regression(
        rated.filter(is_train), "user_rating", ["external", "liking"], fallback=3.0
    )
    residuals = rated.filter(is_train).withColumn(
        "residual", col("user_rating") - baseline
    )
    title_offsets, user_offsets = fit_offsets(
        residuals, sweeps=3, title_shrinkage=5.0, user_shrinkage=2.0
    )

    predictions = rated.filter(~is_train).withColumn("stars", baseline)
    for key, offsets in (("movie_id", title_offsets), ("user_id", user_offsets)):
        adjusted = col("stars") + coalesce("offset", lit(0.0))
        predictions = (
            join_dimension(predictions, offsets, key, "left")
            .withColumn("stars", adjusted)
            .drop("offset")
        )
    clipped = F.round(least(greatest("stars", lit(1.0)), lit(5.0)), 6)
    return predictions.select(
        "session_id",
        "user_id",
        "movie_id",
        "user_rating",
        clipped.alias("predicted_rating"),
    )


def _fit_linear_regression(
    df: DataFrame, label_col: str, feature_cols: list[str], fallback: float
) -> Column:
    """Return the least-squares prediction of `label_col`, fitted from one-pass moments. Nulls are mean-imputed."""
    columns = [label_col, *feature_cols]
    covariances = [array(*[covar_pop(a, b) for b in columns]) for a in feature_cols]
    means, *moments = df.agg(array(*map(avg, columns)), *covariances).first()
    cov_matrix = np.nan_to_num(np.array(moments, dtype=float))
    coefficients = np.linalg.lstsq(cov_matrix[:, 1:], cov_matrix[:, 0], rcond=1e-9)[0]
    prediction = lit(fallback if means[0] is None else means[0])
    for column, mean, coefficient in zip(
        feature_cols, means[1:], coefficients, strict=True
    ):
        prediction += float(coefficient) * coalesce(col(column) - mean, lit(0.0))
    return prediction
