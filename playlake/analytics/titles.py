"""Content analytics: rankings, trends and relationships for titles and genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc,
    desc_nulls_last,
    lag,
    lit,
    sqrt,
    trunc,
    try_divide,
    when,
)

from playlake.gold.marts import total_watch_minutes
from playlake.operators.joins import join_dimension
from playlake.operators.ordered import with_previous_row
from playlake.operators.overlap import top_jaccard_neighbours
from playlake.operators.pagerank import pagerank
from playlake.operators.quantiles import exact_quantiles
from playlake.operators.ranking import top_overall, top_per_group
from playlake.runtime.scratch import materialize

_RANKING_COLUMNS = (
    "position",
    "movie_id",
    "title",
    "total_watch_minutes",
    "total_views",
)


def _watch_minutes_ordering() -> list[Column]:
    return [desc_nulls_last("total_watch_minutes"), asc("movie_id")]


def _aggregate_watched_titles(
    sessions: DataFrame, titles: DataFrame, *group_cols: Column
) -> DataFrame:
    totals = sessions.groupBy(*group_cols, "movie_id").agg(
        total_watch_minutes(), count("*").alias("total_views")
    )
    return totals.join(titles.select("movie_id", "title"), "movie_id")


def get_top_titles(sessions: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` catalogue titles by watch minutes, breaking ties by smallest id."""
    return top_overall(
        _aggregate_watched_titles(sessions, titles), _watch_minutes_ordering(), n
    ).select(*_RANKING_COLUMNS)


def get_top_titles_per_country(
    sessions: DataFrame, titles: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` catalogue titles by watch minutes in each viewing country."""
    totals = _aggregate_watched_titles(
        sessions, titles, col("location_country").alias("country")
    )
    return top_per_group(totals, ["country"], _watch_minutes_ordering(), n).select(
        "country", *_RANKING_COLUMNS
    )


def compute_genre_trend(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each genre's monthly views, view share and growth over the previous calendar month."""
    month = trunc("watch_date", "month").alias("month")
    per_title = (
        sessions.dropna(subset=["watch_date"]).groupBy("movie_id", month).count()
    )
    per_genre = (
        per_title.join(titles, "movie_id")
        .groupBy("month", col("genre_primary").alias("genre"))
        .agg(F.sum("count").alias("views"))
    )
    genre_window = Window.partitionBy("genre").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(genre_window), 1) == col(
        "month"
    )
    views = col("views")
    prev_views = col("previous_views")
    return (
        per_genre.withColumn(
            "view_share", views / F.sum(views).over(Window.partitionBy("month"))
        )
        .withColumn(
            "previous_views",
            when(is_consecutive_month, lag(views).over(genre_window)).otherwise(0),
        )
        .withColumn("growth", try_divide(views - prev_views, prev_views))
    )


def compute_rating_correlation(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between titles' external ratings and views for each genre.

    Titles with the same rating and view count are pre-aggregated into weighted points, so ranking sorts only a
    genre's distinct value pairs rather than all of its titles.
    """
    views = sessions.groupBy("movie_id").agg(count("*").alias("views"))
    rated_titles = titles.dropna(subset=["movie_id", "imdb_rating"]).join(
        views, "movie_id", "left"
    )
    points = rated_titles.groupBy(
        col("genre_primary").alias("genre"),
        col("imdb_rating").cast("double").alias("rating"),
        coalesce("views", lit(0)).cast("double").alias("views"),
    ).agg(count("*").alias("weight"))
    genre_window = Window.partitionBy("genre")
    weight = col("weight")

    def subtract_mean(col_name: str) -> Column:
        return col(col_name) - F.sum(weight * col(col_name)).over(genre_window) / F.sum(
            weight
        ).over(genre_window)

    def compute_centred_rank(col_name: str) -> Column:
        # (titles below - titles above) / 2 equals the average rank of the tied titles minus the overall mean rank.
        return (
            F.sum(weight).over(genre_window.orderBy(col_name))
            - F.sum(weight).over(genre_window.orderBy(desc(col_name)))
        ) / 2

    def compute_correlation(x_col: str, y_col: str) -> Column:
        x, y = col(x_col), col(y_col)
        has_variance = (F.min("rating") < F.max("rating")) & (
            F.min("views") < F.max("views")
        )
        denominator = sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
        return when(has_variance, try_divide(F.sum(weight * x * y), denominator))

    ranks = {
        "rank_x": compute_centred_rank("rating"),
        "rank_y": compute_centred_rank("views"),
    }
    deviations = points.withColumns(
        {"x": subtract_mean("rating"), "y": subtract_mean("views"), **ranks}
    )
    return deviations.groupBy("genre").agg(
        F.sum(weight).alias("titles"),
        compute_correlation("x", "y").alias("pearson"),
        compute_correlation("rank_x", "rank_y").alias("spearman"),
    )


def compute_launch_curves(
    sessions: DataFrame, titles: DataFrame, num_days: int = 28
) -> DataFrame:
    """Compute daily views and first-time viewers for each title's first `num_days` on the platform, from day 0."""
    play_counts = (
        sessions.select("movie_id", "user_id", "watch_date")
        .groupBy("movie_id", "user_id", "watch_date")
        .count()
    )
    day = col("day_number")
    launch_plays = (
        join_dimension(
            play_counts, titles.select("movie_id", "added_to_platform"), "movie_id"
        )
        .withColumn("day_number", datediff("watch_date", "added_to_platform"))
        .filter(day.between(0, num_days - 1))
        .withColumn(
            "first_day", F.min(day).over(Window.partitionBy("movie_id", "user_id"))
        )
    )
    curve = launch_plays.groupBy("movie_id", "day_number").agg(
        F.sum("count").alias("views"),
        count(when(day == col("first_day"), col("user_id"))).alias("new_viewers"),
    )
    cumulative_views = F.sum("views").over(Window.partitionBy("movie_id").orderBy(day))
    return curve.select(
        "movie_id",
        "day_number",
        "views",
        cumulative_views.alias("cumulative_views"),
        "new_viewers",
    )


def compute_progress_quartiles(sessions: DataFrame) -> DataFrame:
    """Compute exact watch progress quartiles for each title, ignoring values outside 0 to 100."""
    valid_sessions = sessions.filter(col("progress_percentage").between(0, 100))
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    per_title = exact_quantiles(
        valid_sessions, "movie_id", "progress_percentage", quartiles, band_width=1.0
    )
    return per_title.withColumnRenamed("count", "sessions")


def find_co_viewed_titles(
    sessions: DataFrame, n: int = 5, min_shared_viewers: int = 2
) -> DataFrame:
    """For each title, return the `n` titles with the highest audience overlap by exact Jaccard similarity."""
    audiences = sessions.select(
        col("movie_id").alias("item"), col("user_id").alias("member")
    )
    neighbours = top_jaccard_neighbours(audiences, n, min_shared_viewers)
    return neighbours.withColumnsRenamed(
        {"item": "movie_id", "other": "other_movie_id", "shared": "shared_viewers"}
    )


def compute_title_pagerank(
    sessions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score titles by PageRank, with directed edges weighted by viewer transitions from one title to another."""
    sort_cols = ["user_id", "watch_date", "session_id"]
    lagged_sessions = with_previous_row(
        sessions.select(*sort_cols, "movie_id").dropna(), sort_cols, "before"
    )
    prev = col("before")
    source = when(
        (prev.user_id == col("user_id")) & (prev.movie_id != col("movie_id")),
        prev.movie_id,
    )
    # A user's first session and consecutive views of the same title have a null source. These rows are not edges,
    # but their titles still count as nodes.
    transitions = materialize(
        lagged_sessions.groupBy(
            source.alias("source"), col("movie_id").alias("target")
        ).agg(count("*").alias("weight"))
    )
    nodes = transitions.groupBy(col("target").alias("node")).agg(
        F.sum(when(col("source").isNull(), 0).otherwise(col("weight"))).alias(
            "incoming"
        )
    )
    scores = pagerank(nodes.select("node"), transitions.dropna(), iterations, damping)
    return nodes.join(scores, "node").withColumnRenamed("node", "movie_id")
