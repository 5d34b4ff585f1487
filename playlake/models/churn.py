"""Churn prediction: the probability that a recently active user has no sessions in the coming weeks.

The model is trained on a snapshot from one period earlier, whose labels are fully known by the cut-off.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, log1p, when

from playlake.functions.clock import date_literal
from playlake.models.logistic import fit_logistic_regression
from playlake.runtime.scratch import materialize

PERIOD_DAYS = 28


def predict_churn_risk(
    sessions: DataFrame, cut_off: date, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Predict the churn probability of each user with a session in the `period_days` days before `cut_off`.

    A user churns if they have no sessions in the next period of the same length. `churned` is the actual outcome
    and is included for evaluation only: the model uses no data from `cut_off` onwards.
    """
    activity = materialize(_summarize_user_activity(sessions, cut_off, period_days))
    prob = fit_logistic_regression(
        activity.filter(col("periods_back") == 1),
        _feature_columns(period_days),
        "churned",
    )
    current = activity.filter(col("periods_back") == 0)
    return current.select(
        "user_id", "recent_sessions", "churned", prob.alias("churn_probability")
    )


def _summarize_user_activity(
    sessions: DataFrame, cut_off: date, period_days: int
) -> DataFrame:
    """Compute activity metrics and the churn label per active user, as of the cut-off and one period earlier."""
    days_ago = datediff(date_literal(cut_off), "watch_date") - period_days * col(
        "periods_back"
    )
    return (
        sessions.dropna(subset=["user_id"])
        .withColumn("periods_back", explode(lit([0, 1])))
        .filter(days_ago.between(1 - period_days, 2 * period_days))
        .groupBy("user_id", "periods_back")
        .agg(
            count_if(days_ago.between(1, 7)).alias("last_week_sessions"),
            count_if(days_ago.between(1, period_days)).alias("recent_sessions"),
            count_if(days_ago > period_days).alias("earlier_sessions"),
            F.min(when(days_ago >= 1, days_ago - 1)).alias("silent_days"),
            (count_if(days_ago < 1) == 0).alias("churned"),
        )
        .filter(col("recent_sessions") > 0)
    )


def _feature_columns(period_days: int) -> list[Column]:
    inactive_days = col("silent_days")
    sessions_per_day = (col("recent_sessions") + col("earlier_sessions")) / (
        2 * period_days - inactive_days
    )
    # A week of inactivity is a stronger churn signal for a daily viewer than for an occasional one.
    missed_sessions = inactive_days * sessions_per_day
    counts = [
        col("last_week_sessions"),
        col("recent_sessions"),
        col("earlier_sessions"),
        missed_sessions,
    ]
    return [*map(log1p, counts), inactive_days / period_days]
