"""Incrementally maintain the user engagement mart from the stream, applying corrections from later session reports.

Each session is represented by its maximum report. When a greater one arrives, the old report is retracted from the
per-user, per-date balances and the new one is added, so a user's last watch date can also move backwards. Each batch
writes only its own deltas, which `TieredStore` periodically compacts, and the mart is a view that aggregates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from playlake.gold import marts
from playlake.lake import Lake
from playlake.operators.dedup import deduplicate_by_max
from playlake.operators.joins import prefilter_by_keys
from playlake.runtime.scratch import materialize
from playlake.schemas import SESSION, SESSIONS
from playlake.silver.cleaning import clean_rows
from playlake.sources.catalog import CatalogEntry, qualify_path
from playlake.sources.tables import empty_dataframe
from playlake.streaming.runner import in_batches

ENGAGEMENT_VIEW = "stream_user_engagement"

# Reports are compared lexicographically in this column order. The mart needs no other columns.
_REPORT_COLUMNS = (
    "user_id",
    "movie_id",
    "watch_date",
    "device_type",
    "watch_duration_minutes",
)

_MART_SQL = """
SELECT
    user_id,
    sum(plays) AS sessions,
    CASE WHEN sum(timed_plays) > 0 THEN sum(minutes) END AS total_watch_minutes,
    try_divide(sum(minutes), sum(timed_plays)) AS avg_session_minutes,
    max(watch_date) AS last_watch_date
FROM (
    SELECT user_id, watch_date, sum(plays) AS plays, sum(timed_plays) AS timed_plays, sum(minutes) AS minutes
    FROM ({balances})
    GROUP BY user_id, watch_date
)
WHERE plays > 0
GROUP BY user_id
"""


def track_engagement(reports: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that maintains `ENGAGEMENT_VIEW` as the engagement mart of all sessions reported so far."""
    cleaned_df = clean_rows(reports, SESSIONS).select(SESSIONS.key, *_REPORT_COLUMNS)
    return in_batches(
        cleaned_df,
        lake,
        ENGAGEMENT_VIEW,
        lambda batch, batch_id: apply_reports(lake, batch, batch_id),
    )


def live_engagement(lake: Lake) -> DataFrame:
    """Return the current engagement mart."""
    if not lake.tiers(ENGAGEMENT_VIEW).notes():
        return marts.user_engagement(
            marts.aggregate_by_user(empty_dataframe(lake.spark, SESSION))
        )
    return lake.spark.sql(_mart_query(lake))


def apply_reports(lake: Lake, reports: DataFrame, batch: int) -> None:
    """Apply a micro-batch of cleaned reports. Idempotent: the batch ID is committed together with the changes."""
    store = lake.tiers(ENGAGEMENT_VIEW)
    if batch > store.notes().get("batch", -1):
        changes = materialize(
            _find_changed_sessions(reports, store.read("counted", like=reports))
        )
        additions = {
            "counted": _deduplicate_reports(changes.select(SESSIONS.key, "new.*")),
            "balances": _net_balances(_to_deltas(changes)),
        }
        store.add(
            additions,
            {"counted": _deduplicate_reports, "balances": _net_balances},
            batch=batch,
        )
    lake.warehouse.register(
        CatalogEntry("live", ENGAGEMENT_VIEW, query=_mart_query(lake))
    )


def _find_changed_sessions(reports: DataFrame, counted: DataFrame) -> DataFrame:
    """Return sessions with a new maximum in `reports`, with that report as `new` and any previous one as `old`."""
    key = col(SESSIONS.key)
    report = struct(*_REPORT_COLUMNS)
    old = col("old")
    new = col("new")
    # A session's stored reports increase monotonically, so the maximum is the one currently applied.
    previous_reports = prefilter_by_keys(counted, reports, SESSIONS.key).select(
        key, report.alias("old")
    )
    return (
        reports.select(key, report.alias("new"))
        .unionByName(previous_reports, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(old.isNull() | (new > old))
    )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the maximum report per session, sorted by ID so that key lookups skip most row groups."""
    return deduplicate_by_max(reports, SESSIONS.key).orderBy(SESSIONS.key)


def _to_deltas(changes: DataFrame) -> DataFrame:
    """Convert each change to signed deltas by user and date: negative for the old report, positive for the new."""
    signed_reports = explode(create_map(lit(-1), "old", lit(1), "new")).alias(
        "sign", "report"
    )
    sign = col("sign").cast("bigint")
    minutes = col("report.watch_duration_minutes")
    return (
        changes.select(signed_reports)
        .filter(col("report").isNotNull())
        .select(
            "report.user_id",
            "report.watch_date",
            sign.alias("plays"),
            when(minutes.isNull(), 0).otherwise(sign).alias("timed_plays"),
            (sign * coalesce(minutes, lit(0))).alias("minutes"),
        )
    )


def _net_balances(balances: DataFrame) -> DataFrame:
    """Sum balances by user and date, dropping rows where every measure nets to zero."""
    measures = ("plays", "timed_plays", "minutes")
    totals = balances.groupBy("user_id", "watch_date").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in measures))


def _mart_query(lake: Lake) -> str:
    paths = (
        qualify_path(lake.spark, path)
        for path in lake.tiers(ENGAGEMENT_VIEW).folders("balances")
    )
    return _MART_SQL.format(
        balances=" UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths)
    )
