"""Validate bronze watch rows and quarantine the invalid ones."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from playlake.functions.text import concat_matching_labels
from playlake.lake import Lake
from playlake.runtime.parallel import run_concurrently
from playlake.schemas import SESSION, SESSIONS
from playlake.silver.cleaning import require_columns, cast_column
from playlake.silver.jobs import read_watch_sources


def rule_violations(df: DataFrame) -> Column:
    """Return the comma-separated validation rules that each raw watch row fails. Null minutes or progress are allowed."""
    require_columns(df, SESSION, SESSIONS.name)

    def typed_column(name: str) -> Column:
        return cast_column(df, name, SESSION[name])

    return concat_matching_labels(
        {
            "no_session_id": typed_column("session_id").isNull(),
            "no_user_id": typed_column("user_id").isNull(),
            "no_movie_id": typed_column("movie_id").isNull(),
            "no_date": typed_column("watch_date").isNull(),
            "negative_minutes": typed_column("watch_duration_minutes") < 0,
            "bad_progress": ~typed_column("progress_percentage").between(0, 100),
        }
    )


def quarantine(lake: Lake) -> DataFrame:
    """Write valid rows unchanged to `validated/<feed>` and invalid rows with their `reasons` to `quarantine/<feed>`.

    Returns the IDs, watch date and reasons of the quarantined rows from both feeds.
    """
    feeds, write_jobs = read_watch_sources(lake), []
    for feed, df in feeds.items():
        checked_df = df.withColumn("reasons", rule_violations(df))
        is_valid = col("reasons") == ""
        write_jobs.append(
            partial(
                lake.table("validated", feed).overwrite,
                checked_df.filter(is_valid).drop("reasons"),
            )
        )
        write_jobs.append(
            partial(
                lake.table("quarantine", feed).overwrite, checked_df.filter(~is_valid)
            )
        )
    run_concurrently(lake.spark, *write_jobs)

    output_columns = (
        "session_id",
        "user_id",
        "movie_id",
        col("watch_date").cast("string"),
        "reasons",
    )
    quarantined_dfs = [
        lake.table("quarantine", feed)
        .read()
        .select(lit(feed).alias("source"), *output_columns)
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, quarantined_dfs)
