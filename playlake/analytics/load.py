"""Service load analytics: peak hours, concurrency, device usage and volume anomalies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    expr,
    floor,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    rank,
    sequence,
    sort_array,
    struct,
    when,
)

from playlake.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    period_index,
    utc_hour,
)
from playlake.gold.marts import total_watch_minutes
from playlake.operators.calendar import fill_missing_days


def compute_hourly_load(stream_sessions: DataFrame) -> DataFrame:
    """Aggregate sessions and watch minutes by UTC start hour, and flag the peak hours."""
    per_hour = (
        stream_sessions.dropna(subset=["started_at"])
        .groupBy(utc_hour(col("started_at")).alias("watch_hour"))
        .agg(count("*").alias("sessions"), total_watch_minutes())
    )
    # The unpartitioned window is safe because it has at most 24 rows.
    return per_hour.withColumn(
        "is_peak", rank().over(Window.orderBy(desc("sessions"))) == 1
    )


def compute_peak_concurrency(stream_sessions: DataFrame) -> DataFrame:
    """Compute each UTC day's peak concurrent sessions, sampled on the minute, and the first minute at that peak.

    Uses a sweep line: each session of 1 to 1440 minutes is split at midnight and emits +1 at its start and -1 at
    its end. Deltas are pre-aggregated by minute, so the running sum covers at most 1441 rows per day.
    """
    duration = col("watch_duration_minutes")
    first_full_minute = (
        period_index(
            col("started_at") - expr("INTERVAL 1 MICROSECOND"), MICROS_PER_MINUTE
        )
        + 1
    )
    intervals = stream_sessions.filter(duration.between(1, MINUTES_PER_DAY)).select(
        first_full_minute.alias("start"), (first_full_minute + duration).alias("end")
    )
    days = sequence(
        floor(col("start") / MINUTES_PER_DAY), floor((col("end") - 1) / MINUTES_PER_DAY)
    )
    day_start = col("day") * MINUTES_PER_DAY
    deltas = array(
        struct(
            greatest(col("start") - day_start, lit(0)).alias("minute"),
            lit(1).alias("change"),
        ),
        struct(
            least(col("end") - day_start, lit(MINUTES_PER_DAY)).alias("minute"),
            lit(-1).alias("change"),
        ),
    )
    concurrency = (
        intervals.withColumn("day", explode(days))
        .select("day", inline(deltas))
        .groupBy("day", "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "running", F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
        )
    )
    peaks = concurrency.groupBy("day").agg(
        F.max("running").alias("peak_sessions"),
        F.min(struct(-col("running"), "minute"))["minute"]
        .cast("int")
        .alias("peak_minute"),
    )
    return peaks.withColumn("day", date_from_unix_date(col("day").cast("int")))


def build_device_quality_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, exact viewers, minutes and downloads by device and quality, with subtotals and a total."""
    # Pre-aggregate per viewer so the cube expands fewer rows into its four grouping sets.
    per_viewer = sessions.groupBy("device_type", "quality", "user_id").agg(
        count("*").alias("sessions"),
        total_watch_minutes(),
        count_if("is_download").alias("downloads"),
    )
    level = lit(["device_quality", "device", "quality", "all"])[grouping_id()]
    # Add a zero-count row so the grand total is present even for empty input.
    zero_row = sessions.sparkSession.range(1).select(
        col("id").alias("sessions"), col("id").alias("downloads")
    )
    grouped = per_viewer.unionByName(zero_row, allowMissingColumns=True).cube(
        "device_type", "quality"
    )
    cube = grouped.agg(
        level.alias("level"),
        F.sum("sessions").alias("sessions"),
        count_distinct("user_id").alias("viewers"),
        F.sum("total_watch_minutes").alias("total_watch_minutes"),
        F.sum("downloads").alias("downloads"),
    )
    return cube.filter("sessions > 0 OR level = 'all'").select(
        "level", *cube.drop("level").columns
    )


def detect_volume_anomalies(
    sessions: DataFrame,
    start_date: date,
    end_date: date,
    weeks: int = 4,
    tolerance: float = 0.5,
) -> DataFrame:
    """Flag each day from `start_date` to `end_date` as `low`, `high` or `normal` to detect outages and missed loads.

    The baseline is the median session count for the same weekday over the previous `weeks` weeks. `tolerance` is
    the allowed relative deviation from that baseline.
    """
    lags = range(weeks + 1)
    daily_counts = sessions.dropna(subset=["watch_date"]).groupBy("watch_date").count()
    lagged_counts = (
        daily_counts.withColumn("lag", explode(lit(list(lags))))
        .groupBy(date_add("watch_date", 7 * col("lag")).alias("day"))
        .agg(
            *[
                F.sum(when(col("lag") == lag, col("count"))).alias(f"lag_{lag}")
                for lag in lags
            ]
        )
    )
    prior_counts = sort_array(array(*[f"lag_{lag}" for lag in lags[1:]]))
    actual = col("lag_0")
    expected = (prior_counts[(weeks - 1) // 2] + prior_counts[weeks // 2]) / 2
    flag = when(actual < (1 - tolerance) * expected, "low").when(
        actual > (1 + tolerance) * expected, "high"
    )
    return fill_missing_days(lagged_counts, start_date, end_date).select(
        "day",
        actual.alias("sessions"),
        expected.alias("expected"),
        flag.otherwise("normal").alias("flag"),
    )
