"""Single-pass, bounded-memory approximations for datasets where the exact reports are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    trunc,
    when,
)

from playlake.gold.marts import total_watch_minutes

# An HLL sketch with 2**14 registers uses at most 16 kB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, the error in a title's count is at most 0.03% of all sessions.
MAX_TRACKED_TITLES = 10_000


def _viewer_sketch_agg() -> Column:
    return hll_sketch_agg("user_id", HLL_LG_CONFIG_K)


def estimate_daily_active_users(sessions: DataFrame) -> DataFrame:
    """Estimate distinct viewers per day, alongside exact session counts and watch minutes."""
    return sessions.groupBy("watch_date").agg(
        hll_sketch_estimate(_viewer_sketch_agg()).alias("approx_dau"),
        count("*").alias("sessions"),
        total_watch_minutes(),
    )


def build_viewer_sketches(sessions: DataFrame) -> DataFrame:
    """Build an HLL sketch of `viewers` per date and country. Sketches can be merged to cover longer periods."""
    valid_sessions = sessions.dropna(
        subset=["user_id", "watch_date"]
    ).withColumnRenamed("location_country", "country")
    return valid_sessions.groupBy("watch_date", "country").agg(
        _viewer_sketch_agg().alias("viewers")
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct viewers at the `country` and `all` levels from `build_viewer_sketches` output."""
    monthly = sketches.withColumn("month", trunc("watch_date", "month"))
    reach = monthly.groupingSets(
        [["month", "country"], ["month"]], "month", "country"
    ).agg(
        when(grouping("country") == 1, "all").otherwise("country").alias("level"),
        hll_sketch_estimate(hll_union_agg("viewers")).alias("approx_viewers"),
        # collect_set is safe here because a month has at most 31 dates.
        size(collect_set("watch_date")).cast("bigint").alias("active_days"),
    )
    return reach.select("level", "month", "country", "approx_viewers", "active_days")


def estimate_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session duration per device type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "watch_duration_minutes", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        sessions.dropna(subset=["watch_duration_minutes"])
        .groupBy("device_type")
        .agg(
            count("*").alias("sessions"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitter_titles(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return heavy-hitter titles with estimated view counts.

    The result includes every title with at least `min_share` of all sessions and none with less than half that share.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError("the sketch cannot tell shares below 0.2% apart")
    top_k = call_function(
        "approx_top_k",
        col("movie_id"),
        lit(math.ceil(2 / min_share)),
        lit(MAX_TRACKED_TITLES),
    )
    return (
        sessions.dropna(subset=["movie_id"])
        .agg(top_k.alias("leaders"), count("*").alias("total_sessions"))
        .select(inline("leaders").alias("movie_id", "approx_views"), "total_sessions")
        .filter(col("approx_views") >= 0.75 * min_share * col("total_sessions"))
    )
