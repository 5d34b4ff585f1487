"""Registry of the streaming jobs that run on an existing lake."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playlake.lake import Lake
from playlake.schemas import MOVIES
from playlake.streaming import counts, engagement, landing, sessions, sittings
from playlake.streaming.runner import read_messages, read_reports


def _count_genre_hours(reports: DataFrame, lake: Lake) -> DataStreamWriter:
    return counts.count_genre_hours(
        reports, lake.table("silver", MOVIES.name).read(), lake
    )


STREAMS: dict[
    str, Callable[[DataFrame, Lake], DataStreamWriter | Sequence[DataStreamWriter]]
] = {
    "land_messages": landing.land_messages,
    "clean": sessions.clean_continuously,
    "dedup": sessions.drop_repeats,
    "append_new_sessions": sessions.append_new_sessions,
    "user_engagement": engagement.track_engagement,
    "daily_active_users": counts.count_daily_users,
    "genre_hourly": _count_genre_hours,
    "trending_titles": counts.rank_trending,
    "viewing_sittings": sittings.build_sittings_writer,
}


def stream_writers(
    name: str, lake: Lake, files_per_batch: int | None = None
) -> Sequence[DataStreamWriter]:
    """Build the writers for the named job in `STREAMS`, reading at most `files_per_batch` new files per micro-batch."""
    read_stream = read_messages if name == "land_messages" else read_reports
    writers = STREAMS[name](read_stream(lake, files_per_batch), lake)
    return [writers] if isinstance(writers, DataStreamWriter) else writers
