"""Detection of account sharing outside a single household.

The score is a heuristic that needs no labels: each signal is weighted by how unlikely it is for one household.
Concurrent streams in different countries carry the most weight. Recurring multi-country days and weeks score higher
than a trip, which has just one outbound and one return switch. High device counts and concurrent streams within one
country carry little weight, because both are common in families.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    stack,
    struct,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from playlake.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    date_literal,
)
from playlake.functions.text import normalize_label
from playlake.models.logistic import fit_logistic_regression
from playlake.runtime.scratch import materialize

# Allowances for a single household: multi-country days or weeks caused by one trip, and distinct device types.
TRIP_SWITCHES = 2
HOUSEHOLD_DEVICES = 5

LIKELY_SHARED = 0.8

EVIDENCE = (
    "sessions",
    "countries",
    "away_share",
    "devices",
    "multi_country_days",
    "multi_country_weeks",
    "parallel_minutes",
    "cross_country_minutes",
)


def score_account_sharing(
    sessions: DataFrame, stream_sessions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the signals, a `sharing_score` from 0 to 1 and a `likely_shared` flag for each account with sessions."""
    country = _encode_label("location_country").alias("country")
    device = _encode_label("device_type").alias("device")
    encoded = sessions.select("user_id", "watch_date", country, device)
    # Pre-aggregate so that even the most active account has only a few rows per day.
    usage = materialize(
        encoded.dropna(subset=["user_id"]).groupBy(*encoded.columns).count()
    )
    signals = (
        accounts.select(
            "user_id", "subscription_plan", col("country").alias("home_country")
        )
        .join(_summarize_usage(usage), "user_id")
        .join(_count_multi_country_periods(usage), "user_id", "left")
        .join(_count_concurrent_minutes(stream_sessions), "user_id", "left")
        .fillna(0)
    )

    def excess_over(column: str, threshold: int) -> Column:
        return greatest(col(column) - threshold, lit(0))

    raw_score = (
        0.6 * log1p("cross_country_minutes")
        + 0.3 * excess_over("multi_country_days", TRIP_SWITCHES)
        + 1.5 * excess_over("multi_country_weeks", TRIP_SWITCHES) * col("away_share")
        + 0.1 * excess_over("devices", HOUSEHOLD_DEVICES)
        + 0.03 * log1p("parallel_minutes")
    )
    scored = signals.withColumn("sharing_score", F.round(1 - exp(-raw_score), 6))
    return scored.withColumn("likely_shared", col("sharing_score") >= LIKELY_SHARED)


def predict_sharing_probability(
    scores: DataFrame, reviews: DataFrame, cut_off: date
) -> DataFrame:
    """Predict the probability that a manual review finds each account shared, to prioritise the review queue.

    `scores` is the output of `score_account_sharing`. The model is trained on accounts with a conclusive review before
    `cut_off`, labelled with the latest such verdict (`known_verdict`). `later_verdict` is the latest verdict from
    `cut_off` onwards and is included for evaluation only.
    """

    def latest_verdict(condition: Column) -> Column:
        return F.max(when(condition, struct("reviewed_on", "review_id", "is_shared")))[
            "is_shared"
        ]

    is_train = col("reviewed_on") < date_literal(cut_off)
    by_user = reviews.dropna(subset=["user_id", "is_shared"]).groupBy("user_id")
    verdicts = by_user.agg(
        latest_verdict(is_train).alias("known_verdict"),
        latest_verdict(~is_train).alias("later_verdict"),
    )
    accounts = materialize(scores.join(verdicts, "user_id", "left"))
    features = [log1p(column) for column in (*EVIDENCE, "sharing_score")]
    prob = fit_logistic_regression(
        accounts.dropna(subset="known_verdict"), features, "known_verdict"
    )
    return accounts.select(
        "user_id",
        "sharing_score",
        prob.alias("sharing_chance"),
        "known_verdict",
        "later_verdict",
    )


def _encode_label(column: str) -> Column:
    """Hash the normalised label to an integer, so Spark can use hash aggregation instead of sorting strings."""
    label = normalize_label(col(column))
    return when(label.isNotNull(), xxhash64(label))


def _summarize_usage(usage: DataFrame) -> DataFrame:
    """Return each user's session, device and country counts, and the share of sessions outside their top country."""
    located_sessions = when(col("country").isNotNull(), col("count"))
    country_stats = (
        usage.groupBy("user_id", "country")
        .agg(F.sum("count").alias("count"))
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("sessions"),
            count("country").alias("countries"),
            (1 - F.max(located_sessions) / F.sum(located_sessions)).alias("away_share"),
        )
    )
    return country_stats.join(
        usage.groupBy("user_id").agg(count_distinct("device").alias("devices")),
        "user_id",
    )


def _count_multi_country_periods(usage: DataFrame) -> DataFrame:
    """Count the days and weeks in which each user watched from more than one country."""
    daily = (
        usage.dropna(subset=["watch_date", "country"])
        .groupBy("user_id", "watch_date")
        .agg(F.min("country").alias("first"), F.max("country").alias("last"))
    )
    weekly = daily.groupBy("user_id", trunc("watch_date", "week")).agg(
        count_if(col("first") != col("last")).alias("days"),
        (F.min("first") != F.max("last")).alias("split"),
    )
    return weekly.groupBy("user_id").agg(
        F.sum("days").alias("multi_country_days"),
        count_if("split").alias("multi_country_weeks"),
    )


def _count_concurrent_minutes(stream_sessions: DataFrame) -> DataFrame:
    """Compute each user's exact minutes of concurrent streaming, both overall and from multiple countries.

    A sweep line avoids a self-join. Streams are split at midnight, and each part emits +1 at its start and -1 at its
    end. Running sums of these deltas are taken per user and day: first within each country, then across countries.
    """
    duration = col("watch_duration_minutes")
    start = unix_micros("started_at")
    valid_streams = stream_sessions.dropna(subset=["user_id", "started_at"]).filter(
        duration.between(1, MINUTES_PER_DAY)
    )
    end = start + duration.cast("bigint") * MICROS_PER_MINUTE
    midnight = col("midnight")
    day = lit(MICROS_PER_DAY)
    events = stack(
        lit(2), greatest(start, midnight), lit(1), least(end, midnight + day), lit(-1)
    )
    deltas = (
        valid_streams.withColumn(
            "midnight", explode(sequence(start - pmod(start, day), end - 1, day))
        )
        .select(
            "user_id",
            midnight,
            _encode_label("location_country").alias("country"),
            events.alias("instant", "plays"),
        )
        .groupBy("user_id", midnight, "country", "instant")
        .agg(F.sum("plays").alias("plays"))
    )

    active_in_country = F.sum("plays").over(
        Window.partitionBy("user_id", midnight, "country").orderBy("instant")
    )
    country_delta = (active_in_country > 0).cast("int") - (
        active_in_country > col("plays")
    ).cast("int")
    user_day_window = Window.partitionBy("user_id", midnight).orderBy("instant")
    intervals = deltas.withColumn(
        "countries", when(col("country").isNotNull(), country_delta)
    ).select(
        "user_id",
        (lead("instant").over(user_day_window) - col("instant")).alias("length"),
        *[
            F.sum(column).over(user_day_window).alias(column)
            for column in ("plays", "countries")
        ],
    )

    def sum_overlap_minutes(column: str) -> Column:
        return F.sum(when(col(column) > 1, col("length"))) / MICROS_PER_MINUTE

    return intervals.groupBy("user_id").agg(
        sum_overlap_minutes("plays").alias("parallel_minutes"),
        sum_overlap_minutes("countries").alias("cross_country_minutes"),
    )
