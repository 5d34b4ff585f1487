"""Top-down forecasting of daily sessions per country.

Small countries have too few sessions to estimate their own weekly seasonality, so seasonality and level are fitted
on the global total and then allocated by country share. All history is used, with exponentially decaying weights.
Seasonality and level are means of values clipped around their median, which makes them robust to outages and spikes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
)

from playlake.functions.clock import date_literal
from playlake.runtime.scratch import materialize

# Half-lives, in weeks, of the decay weights for weekly seasonality, level and country shares.
RHYTHM_HALF_LIFE = 8
LEVEL_HALF_LIFE = 1
SHARE_HALF_LIFE = 3

# Maximum relative deviation from the median before a value is clipped.
OUTLIER_TOLERANCE = 0.1

# Only countries with a session within this many days before the start date are forecast.
ACTIVE_DAYS = 28


def forecast_sessions(sessions: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast `days` days from `start` for each country with a session in the preceding `ACTIVE_DAYS` days.

    `actual_sessions` is included for evaluation only: the forecast uses no data from `start` onwards.
    """
    offset = col("offset")
    daily_counts = materialize(
        sessions.select(
            col("location_country").alias("country"),
            datediff("watch_date", date_literal(start)).alias("offset"),
        )
        .filter(col("country").isNotNull() & (offset < days))
        .groupBy("country", "offset")
        .count()
    )
    history = daily_counts.filter(offset < 0)
    # Safe to collect: there is at most one row per calendar day.
    totals = dict(history.groupBy("offset").sum("count").collect())
    total_weight = sum(
        count * 2 ** (day / 7 / SHARE_HALF_LIFE) for day, count in totals.items()
    )
    weight = F.sum(col("count") * F.pow(lit(2), offset / 7 / SHARE_HALF_LIFE))
    countries = history.groupBy("country").agg(
        weight.alias("weight"), F.max(offset).alias("latest")
    )

    active_countries = countries.filter(col("latest") >= -ACTIVE_DAYS)
    horizon = active_countries.withColumn(
        "offset", explode(sequence(lit(0), lit(days - 1)))
    )
    forecast = (
        try_divide("weight", lit(total_weight))
        * lit(_forecast_week(totals).tolist())[offset % 7]
    )
    return horizon.join(daily_counts, ["country", "offset"], "left").select(
        "country",
        date_add(date_literal(start), offset).alias("day"),
        coalesce("count", lit(0)).alias("actual_sessions"),
        F.round(forecast, 6).alias("forecast_sessions"),
    )


def _forecast_week(totals: Mapping[int, int]) -> np.ndarray:
    """Forecast sessions for each of the next seven days from past daily totals keyed by negative day offset."""
    weeks = np.array(sorted({-1, *(day // 7 for day in totals)}))
    counts = np.array(
        [[totals.get(7 * week + weekday, 0) for weekday in range(7)] for week in weeks],
        float,
    )
    is_active = np.median(counts, axis=1) > 0
    if is_active.sum() < 2:
        return np.average(
            counts, axis=0, weights=_decay_weights(weeks, SHARE_HALF_LIFE)
        )

    weeks, counts = weeks[is_active], counts[is_active]
    normalized = counts / np.median(counts, axis=1, keepdims=True)
    seasonality = np.array(
        [
            _robust_mean(ratios, _decay_weights(weeks, RHYTHM_HALF_LIFE))
            for ratios in normalized.T
        ]
    )
    levels = counts[:, seasonality > 0] / seasonality[seasonality > 0]
    return seasonality * _robust_mean(
        levels.ravel(), _decay_weights(weeks, LEVEL_HALF_LIFE).repeat(levels.shape[1])
    )


def _decay_weights(week_numbers: np.ndarray, half_life: float) -> np.ndarray:
    return 2 ** ((week_numbers - week_numbers.max()) / half_life)


def _robust_mean(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    median = values[
        order[
            np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2, side="right")
        ]
    ]
    return np.average(
        values.clip((1 - OUTLIER_TOLERANCE) * median, (1 + OUTLIER_TOLERANCE) * median),
        weights=weights,
    )
