"""Audience analytics: activity, retention and preferences of users and accounts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    stack,
    struct,
    trunc,
    try_divide,
    when,
)

from playlake.functions.clock import date_literal
from playlake.functions.text import extract_digits
from playlake.operators.calendar import fill_missing_days
from playlake.operators.components import connected_components
from playlake.operators.joins import join_dimension
from playlake.operators.ranking import top_per_group
from playlake.runtime.scratch import materialize

# Trailing window length in days for each active-user metric, including the report date.
ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

# Progress percentages that count as unfinished. Below this range a title was only sampled; above it, the viewer
# reached the credits.
UNFINISHED_PROGRESS_RANGE = (5, 90)


def _get_active_days(sessions: DataFrame) -> DataFrame:
    """Return distinct (user, date) pairs, limiting per-user windows to one row per day even for heavy users."""
    return sessions.select("user_id", "watch_date").dropna().distinct()


def compute_rolling_active_users(
    sessions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each day from `start_date` to `end_date`.

    Each active day covers the interval up to the user's next active day, so a user is counted once per window.
    Users are pre-aggregated by date and interval length before the intervals are exploded into days.
    """
    max_window_days = max(ACTIVITY_WINDOWS.values())
    in_range = col("watch_date").between(
        date_literal(start_date - timedelta(days=max_window_days - 1)),
        date_literal(end_date),
    )
    next_active_date = lead("watch_date").over(
        Window.partitionBy("user_id").orderBy("watch_date")
    )
    interval_counts = (
        _get_active_days(sessions.filter(in_range))
        .withColumn(
            "stretch",
            least(datediff(next_active_date, "watch_date"), lit(max_window_days)),
        )
        .groupBy("watch_date", "stretch")
        .count()
    )
    metrics = [
        F.sum(when(col("age") < days, col("count"))).alias(name)
        for name, days in ACTIVITY_WINDOWS.items()
    ]
    per_day = (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("stretch") - 1)))
        .groupBy(date_add("watch_date", col("age")).alias("day"))
        .agg(*metrics)
    )
    return fill_missing_days(per_day, start_date, end_date).withColumn(
        "stickiness", try_divide("dau", "mau")
    )


def compute_weekly_lifecycle(sessions: DataFrame, run_date: date) -> DataFrame:
    """Count weekly viewers by lifecycle status (growth accounting). Weeks start on Monday.

    A week's viewers are `new`, `retained` from the previous week, or `returned` after a longer gap. Churned (`lost`)
    viewers were active in the previous week but not in this one. Only sessions before `run_date` are included. The
    lost count is null for a week that is incomplete on that date, because those viewers may still return.
    """
    week = col("week")
    cutoff_date = date_literal(run_date)
    user_window = Window.partitionBy("user_id").orderBy("week")
    prev_week = lag(week).over(user_window)
    next_week = lead(week).over(user_window)
    active_status = (
        when(prev_week.isNull(), "new")
        .when(date_add(prev_week, 7) == week, "retained")
        .otherwise("returned")
    )
    churn_status = when(~next_week.eqNullSafe(date_add(week, 7)), "lost")
    transitions = (
        sessions.filter(col("watch_date") < cutoff_date)
        .select("user_id", trunc("watch_date", "week").alias("week"))
        .dropna()
        .distinct()
        .withColumns({"came_as": active_status, "went_as": churn_status})
        .select(
            stack(lit(2), week, "came_as", date_add(week, 7), "went_as").alias(
                "week", "kind"
            )
        )
        .dropna()
    )
    status = col("kind")
    status_counts = [
        count_if(status == name).alias(f"{name}_viewers")
        for name in ("new", "retained", "returned", "lost")
    ]
    per_week = (
        transitions.filter(week < cutoff_date)
        .groupBy(week)
        .agg(count_if(status != "lost").alias("viewers"), *status_counts)
    )
    return per_week.withColumn(
        "lost_viewers", when(date_add(week, 7) <= cutoff_date, col("lost_viewers"))
    )


def find_unfinished_titles(
    sessions: DataFrame, titles: DataFrame, run_date: date, n: int = 10
) -> DataFrame:
    """Return the `n` catalogue titles each user most recently left unfinished before `run_date`.

    Only the latest session per user and title is considered, so titles finished in a later session are excluded.
    """
    prior_sessions = sessions.filter(
        col("user_id").isNotNull() & (col("watch_date") < date_literal(run_date))
    )
    latest_session = F.max(struct("watch_date", "session_id", "progress_percentage"))
    unfinished = (
        prior_sessions.groupBy("user_id", "movie_id")
        .agg(latest_session.alias("last"))
        .select("user_id", "movie_id", "last.*")
        .filter(col("progress_percentage").between(*UNFINISHED_PROGRESS_RANGE))
    )
    candidates = join_dimension(
        unfinished,
        titles.select("movie_id", "title"),
        "movie_id",
        keys_from=prior_sessions,
    )
    ranked = top_per_group(
        candidates, ["user_id"], [desc("watch_date"), desc("session_id")], n
    )
    return ranked.select(
        "user_id", "position", "movie_id", "title", "watch_date", "progress_percentage"
    )


def compute_streaks(sessions: DataFrame) -> DataFrame:
    """Compute each user's active day count, streak count and longest streak, breaking ties by earliest start."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = date_sub(
        "watch_date",
        row_number().over(Window.partitionBy("user_id").orderBy("watch_date")),
    )
    streaks = (
        _get_active_days(sessions)
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(F.min("watch_date").alias("start"), F.max("watch_date").alias("end"))
        .withColumn("days", datediff("end", "start") + 1)
    )
    longest_streak = F.min(struct(-col("days"), "start", "end"))
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        longest_streak["start"].alias("streak_start"),
        longest_streak["end"].alias("streak_end"),
    )


def count_genre_views(
    sessions: DataFrame, titles: DataFrame, genre: Column
) -> DataFrame:
    """Count `views` per user and `genre`, a column expression over `titles`. Null genres are excluded."""
    genres = titles.select("movie_id", genre.alias("genre")).dropna()
    plays = sessions.select("session_id", "user_id", "movie_id").dropna(
        subset=["user_id"]
    )
    return (
        join_dimension(plays, genres, "movie_id")
        .groupBy("user_id", "genre")
        .agg(count("*").alias("views"))
    )


def compute_favourite_genres(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each user's most viewed primary genre and its share of their views, breaking ties by code point order."""
    non_empty_genre = nullif("genre_primary", lit(""))
    return (
        count_genre_views(sessions, titles, non_empty_genre)
        .groupBy("user_id")
        .agg(
            F.min(struct(-col("views"), "genre"))["genre"].alias("genre"),
            F.max("views").alias("views"),
            (F.max("views") / F.sum("views")).alias("share"),
            count("*").alias("genres_watched"),
        )
    )


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Group accounts linked by a shared email or phone number, directly or transitively.

    Each account is linked only to the smallest account id with the same contact, so the edge count stays linear
    even when many accounts share a placeholder value. The group id is the smallest account id in the group.
    """
    valid_accounts = materialize(
        accounts.dropna(subset=["user_id"]).select(
            "user_id",
            when(col("email").contains("@"), col("email")).alias("email"),
            extract_digits(col("phone")).alias("phone"),
        )
    )
    # Emails contain an @ and phone numbers do not, so they can share a join key column without collisions.
    contacts = valid_accounts.select(
        "user_id", explode(array("email", "phone")).alias("contact")
    ).dropna()
    per_contact = contacts.groupBy("contact").agg(
        F.min("user_id").alias("first"), count("*").alias("holders")
    )
    edges = join_dimension(
        contacts, per_contact.filter(col("holders") > 1).drop("holders"), "contact"
    )

    components = connected_components(
        edges.select(col("first").alias("a"), col("user_id").alias("b"))
    )
    groups = components.groupBy("component").agg(
        F.min("vertex").alias("group_id"), count("*").alias("group_size")
    )
    account_groups = join_dimension(components, groups, "component").withColumnRenamed(
        "vertex", "user_id"
    )
    return valid_accounts.join(account_groups, "user_id", "left").select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
