"""Wide gold tables for analysts, partitioned by date because they grow with session volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playlake.gold.marts import progress_aggregates, total_watch_minutes
from playlake.lake import Lake
from playlake.operators.joins import join_dimension
from playlake.sources.tables import DatePartitionedTable

SESSION_FACT_COLUMNS = (
    "session_id",
    "user_id",
    "movie_id",
    "watch_date",
    "watch_duration_minutes",
    "location_country",
)
TITLE_ATTRIBUTES = ("title", "content_type", "genre_primary")


def session_details(
    sessions: DataFrame,
    titles: DataFrame,
    accounts: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per session, enriched with title and account attributes (null where there is no match).

    If `sessions` is expensive to compute, pass a cheaper DataFrame as `keys_from` to detect skewed join keys.
    """
    account_dim = accounts.select(
        "user_id", "subscription_plan", "age", col("country").alias("home_country")
    )
    title_dim = titles.select("movie_id", *TITLE_ATTRIBUTES)
    with_title = join_dimension(
        sessions.select(*SESSION_FACT_COLUMNS), title_dim, "movie_id", "left", keys_from
    )
    enriched = join_dimension(
        with_title, account_dim, "user_id", "left", keys_from or sessions
    )
    return enriched.select(
        *SESSION_FACT_COLUMNS,
        *TITLE_ATTRIBUTES,
        "subscription_plan",
        "age",
        "home_country",
    )


def daily_title_country_rollup(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by day, title and country. The measures are additive, so they roll up to coarser marts."""
    grouped = sessions.groupBy("watch_date", "movie_id", "location_country")
    return grouped.agg(
        count("*").alias("sessions"), total_watch_minutes(), *progress_aggregates()
    )


def write_partitioned_by_date(
    lake: Lake, name: str, df: DataFrame
) -> DatePartitionedTable:
    """Overwrite the named gold table, partitioned by `watch_date`, and return it. A failed write loses no data."""
    table = lake.dated_table("gold", name, dict(df.dtypes))
    table.replace(df)
    return table
