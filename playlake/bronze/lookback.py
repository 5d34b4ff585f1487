"""Date-based incremental load with a lookback window for late-arriving rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playlake.functions.clock import date_literal
from playlake.lake import Lake
from playlake.sources.database import WATCH_DAY, with_watch_day
from playlake.sources.tables import DatePartitionedTable

TABLE = "watch_reports"
LOOKBACK_DAYS = 3


def load_with_lookback(
    reports_df: DataFrame,
    lake: Lake,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DatePartitionedTable:
    """Append new play reports received before `run_date` to bronze, and return the bronze table.

    The first run applies no window. Later runs read only reports dated on or after the previous run date minus
    `lookback_days`, so reports that arrive later than that, or have no date, are missed. A redelivered report
    keeps its original date, so deduplication scans only the same window of bronze. The load is idempotent.
    If `reports_df` comes from `Source.dated_table`, the window filter is pushed down to the source.
    """
    cutoff = lit(f"{run_date} 00:00:00Z").cast(
        reports_df.schema["received_at"].dataType
    )
    dated_df = (
        reports_df if WATCH_DAY in reports_df.columns else with_watch_day(reports_df)
    )
    received_df = dated_df.filter(col("received_at") < cutoff)
    bronze = lake.dated_table(
        "bronze", TABLE, {**dict(received_df.dtypes), "loaded_on": "date"}, WATCH_DAY
    )
    cursor = lake.cursor(TABLE)

    in_window = lit(True)
    if last_run := cursor.read().get("last_run"):
        in_window = col(WATCH_DAY) >= date_literal(
            date.fromisoformat(last_run) - timedelta(days=lookback_days)
        )
    existing_df = bronze.read().filter(in_window)
    new_df = (
        received_df.filter(in_window)
        .dropDuplicates(["message_id"])
        .join(existing_df, "message_id", "left_anti")
    )
    bronze.append(new_df.withColumn("loaded_on", date_literal(run_date)))
    cursor.save(last_run=run_date.isoformat())
    return bronze
