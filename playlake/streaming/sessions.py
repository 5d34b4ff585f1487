"""Stream play reports into silver: all reports, deduplicated on-time sessions, or new sessions only."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, datediff, lit
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.clock import utc_date
from playlake.gold.jobs import build_gold
from playlake.lake import Lake
from playlake.operators.calendar import collect_distinct_dates
from playlake.operators.dedup import deduplicate_by_min
from playlake.schemas import SESSION, SESSIONS, SILVER_SESSION
from playlake.silver.cleaning import (
    ARRIVAL_ORDER,
    clean_reports,
    clean_rows,
    add_audit_columns,
    cast_column,
)
from playlake.silver.writing import append_sessions, get_existing_session_ids
from playlake.sources.catalog import CatalogEntry
from playlake.sources.tables import DatePartitionedTable
from playlake.streaming.runner import checkpointed_writer, in_batches

MAX_LATENESS_DAYS = 7


def cleaned_reports(lake: Lake) -> DatePartitionedTable:
    """Return the silver table written by `clean_continuously`, with one row per report."""
    return lake.dated_table("silver", "watch_reports", SILVER_SESSION)


def timely_sessions(lake: Lake) -> DatePartitionedTable:
    """Return the silver table written by `drop_repeats`, with one report per session and date."""
    return lake.dated_table(
        "silver", "timely_sessions", {"message_id": "bigint", **SESSION}
    )


def clean_continuously(
    reports: DataFrame, lake: Lake, run_date: date | None = None
) -> DataStreamWriter:
    """Clean and append every report exactly once, including late reports and duplicates of a session."""
    writer = checkpointed_writer(
        add_audit_columns(clean_rows(reports, SESSIONS), run_date), lake, "clean"
    )
    table = cleaned_reports(lake)
    # Register as unpartitioned so that readers use the sink's metadata log and never see files from a failed batch.
    lake.warehouse.register(
        replace(CatalogEntry.of_dated("live", "watch_reports", table), date_column=None)
    )
    return (
        writer.format("parquet")
        .partitionBy(table.date_column)
        .option("path", table.path)
    )


def drop_repeats(
    reports: DataFrame, lake: Lake, max_lateness_days: int = MAX_LATENESS_DAYS
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Deduplicate reports by session and date, with a lookback of about `max_lateness_days`.

    A report is on time if it arrives 0 to `max_lateness_days` days after its date. The second writer quarantines
    the rest. Duplicates share a date, so each batch is checked only against the partitions for its own dates.
    No state is kept in memory, and a partition is never read again once it is outside the lateness window.
    """
    target_table = timely_sessions(lake)
    keys = [SESSIONS.key, "watch_date"]

    def append_deduplicated(batch_df: DataFrame, _: int) -> None:
        dates = collect_distinct_dates(batch_df)
        target_table.append(
            deduplicate_by_min(
                batch_df, keys, ["message_id"], unless_in=target_table.read_dates(dates)
            )
        )
        lake.warehouse.register_dated("timely_sessions", target_table, "live", dates)

    delay_days = datediff(
        utc_date(cast_column(reports, "received_at", "timestamp")),
        cast_column(reports, "watch_date", "date"),
    )
    is_on_time = coalesce(delay_days.between(0, max_lateness_days), lit(False))
    on_time_df = clean_rows(
        reports.filter(is_on_time), SESSIONS, {"message_id": "bigint"}
    )
    rejects_writer = checkpointed_writer(
        reports.filter(~is_on_time), lake, "untimely_reports"
    ).format("parquet")
    return (
        in_batches(on_time_df, lake, "drop_repeats", append_deduplicated),
        rejects_writer.option("path", lake.path("rejects", "untimely_reports")),
    )


def append_new_sessions(
    reports: DataFrame, lake: Lake, run_date: date | None = None
) -> DataStreamWriter:
    """Append the first report of each session not yet in the silver watch history.

    Reports are deduplicated against silver itself, so there is no lateness limit and batch replays are idempotent.
    """
    cleaned_df = clean_reports(reports)
    return in_batches(
        cleaned_df,
        lake,
        "append_new_sessions",
        lambda batch_df, _: _append_new_sessions(lake, batch_df, run_date),
    )


def publish_continuously(
    reports: DataFrame, lake: Lake, run_date: date | None = None
) -> DataStreamWriter:
    """Append as in `append_new_sessions` and refresh all marts after each batch. Run only one of the two per lake."""

    def append_and_publish(batch_df: DataFrame, _: int) -> None:
        _append_new_sessions(lake, batch_df, run_date)
        build_gold(lake)

    return in_batches(clean_reports(reports), lake, "marts", append_and_publish)


def _append_new_sessions(lake: Lake, reports: DataFrame, run_date: date | None) -> None:
    append_sessions(
        lake,
        deduplicate_by_min(
            reports,
            SESSIONS.key,
            ARRIVAL_ORDER,
            unless_in=get_existing_session_ids(lake, reports),
        ),
        run_date,
    )
