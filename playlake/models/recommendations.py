"""Top-N recommendations of unwatched titles, based on genre affinity and recent popularity.

The model assumes that a user picks a category (the `shelf` column), either a genre they have watched or the whole
catalogue, and then picks a title from it in proportion to its popularity. A title's score is its probability of
being picked. The top N unwatched titles are therefore among each category's N + k most popular, where k is the number
the user has watched in that category. Scoring only these candidates is equivalent to scoring every user-title pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    least,
    lit,
    when,
)

from playlake.functions.clock import date_literal
from playlake.functions.text import normalize_label
from playlake.operators.joins import join_dimension
from playlake.operators.ordered import with_exclusive_prefix_sum
from playlake.operators.ranges import repeat_rows
from playlake.operators.ranking import top_per_group
from playlake.runtime.scratch import materialize

# Half-life of a user's contribution to a title's popularity, measured from their latest view.
HALF_LIFE_DAYS = 21

# Prior weight of the whole catalogue, equivalent to a genre in which the user has watched this many titles.
CATALOGUE_WEIGHT = 4

# This sentinel cannot collide with a real genre, because blank genres are normalised to null.
_CATALOGUE_CATEGORY = ""


def recommend(
    sessions: DataFrame, titles: DataFrame, cut_off: date, n: int = 10
) -> DataFrame:
    """Return the top `n` titles unwatched as of `cut_off` for each user who watched a catalogue title before then."""
    history = sessions.filter(
        (col("watch_date") < date_literal(cut_off)) & col("user_id").isNotNull()
    )
    age_days = datediff(date_literal(cut_off), F.max("watch_date"))
    # Integer sums are order-independent, so equally popular titles tie exactly and the ranking is deterministic.
    recency_weight = floor(1_000_000 * F.pow(0.5, age_days / HALF_LIFE_DAYS)) + 1
    pairs = history.groupBy("user_id", "movie_id").agg(
        recency_weight.alias("freshness")
    )
    watched = materialize(
        join_dimension(
            pairs,
            titles.select(
                "movie_id", normalize_label(col("genre_primary")).alias("genre")
            ),
            "movie_id",
        )
    )
    views = watched.withColumn(
        "shelf", explode(array("genre", lit(_CATALOGUE_CATEGORY)))
    ).dropna(subset=["shelf"])

    ranked_titles = _rank_titles_by_category(views)
    categories = ranked_titles.groupBy("shelf").agg(
        F.min("place").alias("front"),
        count("*").alias("length"),
        F.sum("popularity").alias("total"),
    )
    view_counts = join_dimension(
        views.groupBy("user_id", "shelf").agg(count("*").alias("seen")),
        categories,
        "shelf",
    )
    num_candidates = least(col("seen") + n, col("length"))
    expanded = repeat_rows(
        _with_affinity(view_counts), "user_id", num_candidates, "step"
    )
    candidate_ranks = expanded.select(
        "user_id", "appeal", (col("front") + col("step")).alias("place")
    )

    scored = join_dimension(
        candidate_ranks, ranked_titles.drop("shelf"), "place"
    ).select(
        "user_id",
        "movie_id",
        (col("appeal") * col("popularity")).alias("score"),
        lit(False).alias("seen"),
    )
    # If a title is a candidate in both its genre and the catalogue, the higher genre score is its full score.
    unwatched = (
        scored.unionByName(
            watched.select("user_id", "movie_id", lit(True).alias("seen")),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "movie_id")
        .agg(F.max("score").alias("score"), bool_or("seen").alias("seen"))
        .filter(~col("seen"))
    )
    top_titles = top_per_group(
        unwatched, ["user_id"], [desc("score"), asc("movie_id")], n
    )
    return top_titles.select("user_id", "position", "movie_id", "score")


def _with_affinity(view_counts: DataFrame) -> DataFrame:
    """Add `appeal`, the factor per user and category that converts a title's popularity into its score."""
    user_window = Window.partitionBy("user_id")
    is_catalogue = col("shelf") == _CATALOGUE_CATEGORY
    weight = when(is_catalogue, CATALOGUE_WEIGHT).otherwise(col("seen"))
    catalogue_affinity = F.max(when(is_catalogue, weight / col("total"))).over(
        user_window
    )
    genre_affinity = when(is_catalogue, 0.0).otherwise(weight / col("total"))
    return view_counts.withColumn(
        "appeal",
        (catalogue_affinity + genre_affinity) / F.sum(weight).over(user_window),
    )


def _rank_titles_by_category(views: DataFrame) -> DataFrame:
    """Assign titles a consecutive global index (`place`), ordered by category and then by descending popularity."""
    popularity = views.groupBy("shelf", "movie_id").agg(
        F.sum("freshness").alias("popularity")
    )
    sortable = popularity.withColumns({"obscurity": -col("popularity"), "one": lit(1)})
    ranked = with_exclusive_prefix_sum(
        sortable, ["shelf", "obscurity", "movie_id"], "one", "place"
    )
    return materialize(ranked.select("shelf", "place", "movie_id", "popularity"))
