"""Exact distinct counts, maintained incrementally from the stream.

The distinct values (members) behind each count are stored in a date-partitioned state table. Each micro-batch
appends its new members, recounts only the affected dates, and overwrites those partitions of the live table. Late
data is never dropped, no state is held in memory, other dates are neither read nor written, and replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    posexplode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.clock import (
    MICROS_PER_HOUR,
    truncate_to_period,
    add_minutes,
    utc_date,
)
from playlake.lake import Lake
from playlake.operators.calendar import Dates, collect_distinct_dates, date_filter
from playlake.operators.joins import plan_dimension_join, null_safe_anti_join
from playlake.operators.ranking import top_per_group
from playlake.runtime.scratch import materialize
from playlake.runtime.sizing import measured_bytes
from playlake.schemas import Schema
from playlake.silver.cleaning import clean_reports
from playlake.sources.tables import DatePartitionedTable
from playlake.streaming.runner import in_batches

TRENDING_HOURS, RENEWAL_HOURS = 24, 6


@dataclass(frozen=True)
class LiveCounts:
    """A table of counts maintained by a streaming job, partitioned by `date_column`."""

    name: str
    columns: Schema
    date_column: str = "day"

    def table(self, lake: Lake) -> DatePartitionedTable:
        """Return the gold table that stores the counts."""
        return lake.dated_table(
            "gold",
            self.name,
            {**self.columns, self.date_column: "date"},
            self.date_column,
        )

    def read(self, lake: Lake) -> DataFrame:
        """Read the current counts."""
        return self.table(lake).read().select(*self.columns)

    def update(
        self,
        lake: Lake,
        batch: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        days_back: int = 0,
    ) -> None:
        """Add a batch of members and recount. Each member affects its own date and up to `days_back` earlier days."""

        def collect_dates(min_offset: int, max_offset: int) -> Dates:
            shifted_dates = array(
                *[
                    date_add(self.date_column, offset)
                    for offset in range(min_offset, max_offset + 1)
                ]
            )
            return collect_distinct_dates(
                batch.select(explode(shifted_dates).alias("date")), "date"
            )

        state_table = lake.dated_table(
            "state", f"{self.name}_members", dict(batch.dtypes), self.date_column
        )
        batch_dates = collect_dates(0, 0)
        state_table.append(
            null_safe_anti_join(
                batch.distinct(), state_table.read_dates(batch_dates), batch.columns
            )
        )
        affected_dates, input_dates = (
            (collect_dates(-days_back, 0), collect_dates(-days_back, days_back))
            if days_back
            else (batch_dates, batch_dates)
        )
        self.table(lake).replace_dates(
            aggregate(state_table.read_dates(input_dates)).filter(
                date_filter(affected_dates, self.date_column)
            )
        )
        lake.warehouse.register_dated(
            self.name, self.table(lake), "live", affected_dates
        )


DAILY_USERS = LiveCounts(
    "stream_daily_active_users",
    {"watch_date": "date", "dau": "bigint", "sessions": "bigint"},
    "watch_date",
)
GENRE_HOURS = LiveCounts(
    "stream_genre_hourly",
    {"hour_start": "timestamp", "genre": "string", "views": "bigint"},
)
TRENDING = LiveCounts(
    "stream_trending_titles",
    {
        "window_start": "timestamp",
        "position": "int",
        "movie_id": "bigint",
        "viewers": "bigint",
    },
)


def count_daily_users(reports_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain distinct user and session counts per `watch_date` in `DAILY_USERS`."""

    def aggregate(members_df: DataFrame) -> DataFrame:
        user_count, session_count = (
            count(when(col("kind") == kind, col("member"))) for kind in (0, 1)
        )
        return members_df.groupBy("watch_date").agg(
            user_count.alias("dau"), session_count.alias("sessions")
        )

    exploded_ids = posexplode(array("user_id", "session_id")).alias("kind", "member")
    members_df = clean_reports(reports_df).select("watch_date", exploded_ids)
    return in_batches(
        members_df,
        lake,
        DAILY_USERS.name,
        lambda batch, _: DAILY_USERS.update(lake, batch, aggregate),
    )


def count_genre_hours(
    reports_df: DataFrame, titles_df: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Maintain distinct session counts per genre and UTC start hour in `GENRE_HOURS`."""
    genres_df = materialize(
        titles_df.select("movie_id", col("genre_primary").alias("genre"))
    )
    genres_bytes = measured_bytes(genres_df)

    def aggregate(members_df: DataFrame) -> DataFrame:
        return members_df.groupBy("day", "hour_start", "genre").agg(
            count("*").alias("views")
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        GENRE_HOURS.update(
            lake,
            plan_dimension_join(batch, "movie_id", genres_bytes)(genres_df).drop(
                "movie_id"
            ),
            aggregate,
        )

    started_at = col("started_at")
    hour = truncate_to_period(started_at, MICROS_PER_HOUR).alias("hour_start")
    day = utc_date(started_at).alias("day")
    plays_df = (
        clean_reports(reports_df).select("movie_id", "session_id", hour, day).dropna()
    )
    return in_batches(plays_df, lake, GENRE_HOURS.name, process_batch)


def rank_trending(reports_df: DataFrame, lake: Lake, n: int = 5) -> DataStreamWriter:
    """Maintain the top `n` titles by viewers in `TRENDING`, over 24-hour `received_at` windows sliding every six hours.

    Each viewer is stored once per six-hour slot and exploded into the four overlapping windows only when aggregating.
    """

    def aggregate(members_df: DataFrame) -> DataFrame:
        window_starts = [
            add_minutes(col("slot"), -60 * hours)
            for hours in range(0, TRENDING_HOURS, RENEWAL_HOURS)
        ]
        windowed_df = members_df.withColumn(
            "window_start", explode(array(*window_starts))
        )
        counts_df = windowed_df.groupBy("window_start", "movie_id").agg(
            count_distinct("user_id").alias("viewers")
        )
        ranked_df = top_per_group(
            counts_df, ["window_start"], [desc("viewers"), asc("movie_id")], n
        )
        return ranked_df.withColumn("day", utc_date(col("window_start")))

    received_at = col("received_at")
    slot = truncate_to_period(received_at, RENEWAL_HOURS * MICROS_PER_HOUR).alias(
        "slot"
    )
    day = utc_date(received_at).alias("day")
    members_df = (
        clean_reports(reports_df).select("movie_id", "user_id", slot, day).dropna()
    )
    return in_batches(
        members_df,
        lake,
        TRENDING.name,
        lambda batch, _: TRENDING.update(lake, batch, aggregate, days_back=1),
    )
