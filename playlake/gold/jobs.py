"""Jobs that build all marts from the silver layer and publish them."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from playlake.gold import marts, wide
from playlake.gold.totals import refresh_all_time_totals
from playlake.lake import Lake
from playlake.runtime.parallel import run_concurrently
from playlake.runtime.scratch import scratch_scope
from playlake.schemas import MOVIES, SESSIONS, USERS

log = logging.getLogger(__name__)

MARTS = (
    "user_engagement",
    "top_movies",
    "genre_popularity",
    "daily_active_users",
    "peak_hours",
    "country_insights",
    "ratings_vs_popularity",
    "completion_rate",
)


def register_silver_views(lake: Lake) -> dict[str, DataFrame]:
    """Register the silver tables as the temp views `movies`, `users` and `watch_history`, and return them by name.

    Only `users` is optional, because no mart depends on it.
    """
    tables = {
        MOVIES.name: lake.table("silver", MOVIES.name).read(),
        SESSIONS.name: lake.sessions.read(),
    }
    if (users := lake.table("silver", USERS.name)).exists():
        tables[USERS.name] = users.read()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def publish(lake: Lake, **tables: DataFrame) -> None:
    """Publish several gold tables concurrently."""
    run_concurrently(
        lake.spark,
        *[partial(lake.warehouse.publish, name, df) for name, df in tables.items()],
    )
    log.info("published %s", ", ".join(tables))


def build_gold(lake: Lake, rebuild: bool = False) -> None:
    """Overwrite all marts, processing only the sessions added since the last run unless `rebuild` is set."""
    titles = register_silver_views(lake)[MOVIES.name]
    totals = refresh_all_time_totals(lake, rebuild)
    publish(
        lake,
        user_engagement=marts.user_engagement(totals.per_user),
        top_movies=marts.top_movies(totals.per_title, titles),
        genre_popularity=marts.genre_popularity(totals.per_title, titles),
        daily_active_users=marts.daily_active_users(totals.per_day),
        peak_hours=marts.peak_hours(totals.per_day),
        country_insights=totals.per_country,
        ratings_vs_popularity=marts.ratings_vs_popularity(totals.per_title, titles),
        completion_rate=marts.completion_rate(totals.per_title),
    )


def build_wide_tables(lake: Lake) -> None:
    """Overwrite and publish the two date-partitioned gold tables."""
    sessions = lake.sessions.read()
    titles, accounts = (
        lake.table("silver", entity.name).read() for entity in (MOVIES, USERS)
    )
    with scratch_scope(lake.spark):
        tables = {
            "session_details": wide.session_details(sessions, titles, accounts),
            "daily_title_country_rollup": wide.daily_title_country_rollup(sessions),
        }
        for name, df in tables.items():
            lake.warehouse.register_dated(
                name, wide.write_partitioned_by_date(lake, name, df)
            )


def read_daily_marts(lake: Lake) -> list[DataFrame]:
    """Read the two daily marts, keyed by `watch_date`: one with `sessions`, one with `dau` and `total_watch_minutes`."""
    read = lake.warehouse.read
    return [
        read("peak_hours").select("watch_date", "sessions"),
        read("daily_active_users"),
    ]


def summarize_marts(lake: Lake) -> DataFrame:
    """Return the row count and total watch minutes of each published mart, as a sanity check on a run."""

    def read_tagged_rows(name: str) -> DataFrame:
        mart = lake.warehouse.read(name)
        minutes_columns = [
            column for column in mart.columns if column == "total_watch_minutes"
        ]
        return mart.select(
            lit(name).alias("mart"), lit(True).alias("is_row"), *minutes_columns
        )

    # Seed the union with the mart names so that empty marts still appear in the summary.
    mart_names = lake.spark.range(1, numPartitions=1).select(
        explode(lit(list(MARTS))).alias("mart")
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_tagged_rows, MARTS),
        mart_names,
    )
    return unioned.groupBy("mart").agg(
        count("is_row").alias("row_count"),
        F.sum("total_watch_minutes").alias("total_watch_minutes"),
    )
