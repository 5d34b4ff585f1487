"""Data quality reports. Each takes input tables and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from playlake.functions.clock import utc_date
from playlake.functions.fingerprint import fingerprint
from playlake.functions.text import empty_to_null, quote_identifier
from playlake.gold.marts import total_watch_minutes
from playlake.lake import STREAM_TABLE
from playlake.schemas import MOVIES, SESSION, SESSIONS, USERS, Entity
from playlake.silver.cleaning import require_columns, cast_column
from playlake.sources.catalog import CatalogEntry
from playlake.sources.database import WATCH_DAY

# Maps each bronze table name to its entity.
ENTITIES = {
    MOVIES.name: MOVIES,
    USERS.name: USERS,
    SESSIONS.name: SESSIONS,
    STREAM_TABLE: SESSIONS,
}


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_cast_failures(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values, failed casts and successful casts for each database column that cleaning casts."""
    return _union_reports(
        {
            entity.name: _count_table_cast_failures(raw_tables[entity.name], entity)
            for entity in (MOVIES, USERS, SESSIONS)
        }
    )


def _count_table_cast_failures(raw_df: DataFrame, entity: Entity) -> DataFrame:
    require_columns(raw_df, entity.types, entity.name)
    source_types = dict(raw_df.dtypes)

    def build_cast_stats(name: str, target_type: str) -> Column:
        non_empty_count = count(empty_to_null(cast_column(raw_df, name, "string")))
        castable_count = count(cast_column(raw_df, name, target_type))
        return struct(
            lit(name).alias("column_name"),
            lit(target_type).alias("target_type"),
            (count("*") - non_empty_count).alias("missing_rows"),
            (non_empty_count - castable_count).alias("unreadable_rows"),
            castable_count.alias("readable_rows"),
        )

    cast_stats = [
        build_cast_stats(name, target_type)
        for name, target_type in entity.types.items()
        if source_types[name] != target_type
    ]
    return raw_df.agg(array(*cast_stats).alias("columns")).select(inline("columns"))


def find_duplicate_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys in the given bronze tables, with row counts and distinct `versions` (1 for exact duplicates)."""
    return _union_reports(
        {
            name: _find_table_duplicate_keys(df, ENTITIES[name].key)
            for name, df in raw_tables.items()
        }
    )


def _find_table_duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    versions = raw_df.groupBy(*map(quote_identifier, raw_df.columns)).agg(
        count("*").alias("_copies")
    )
    per_key = versions.groupBy(col(key).alias("key_value"))
    return per_key.agg(
        F.sum("_copies").alias("row_count"), count("*").alias("versions")
    ).filter("row_count > 1")


def find_orphan_keys(
    sessions: DataFrame, titles: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return movie and user IDs in sessions with no matching dimension row, including nulls, and their watch activity."""
    dimensions = {"movie": titles, "user": accounts}

    def key_columns(dimension: str) -> list[Column]:
        return [
            lit(dimension).alias("kind"),
            col(f"{dimension}_id").alias("missing_id"),
        ]

    foreign_keys = inline(
        array(*[struct(*key_columns(dimension)) for dimension in dimensions])
    )
    referenced_keys = (
        sessions.select(foreign_keys, "watch_date", "watch_duration_minutes")
        .groupBy("kind", "missing_id")
        .agg(
            count("*").alias("sessions"),
            total_watch_minutes(),
            F.max("watch_date").alias("last_watch_date"),
        )
    )
    dimension_keys = reduce(
        DataFrame.unionByName,
        [df.select(*key_columns(dimension)) for dimension, df in dimensions.items()],
    )
    return referenced_keys.join(dimension_keys, ["kind", "missing_id"], "left_anti")


def reconcile_feeds(batch_sessions: DataFrame, stream_sessions: DataFrame) -> DataFrame:
    """Count the sessions per day that appear in only one feed, match in both, or differ between them.

    Sessions present in both feeds are counted under the batch feed's date.
    """

    def to_keyed_struct(sessions: DataFrame, alias: str) -> DataFrame:
        return sessions.dropna(subset=["session_id"]).select(
            "session_id", struct(*SESSION).alias(alias)
        )

    batch, stream = col("batch"), col("stream")
    watch_date = when(batch.isNull(), stream.watch_date).otherwise(batch.watch_date)
    status = (
        when(stream.isNull(), "batch_only")
        .when(batch.isNull(), "stream_only")
        .when(batch == stream, "equal")
        .otherwise("different")
    )
    return (
        to_keyed_struct(batch_sessions, "batch")
        .join(to_keyed_struct(stream_sessions, "stream"), "session_id", "full")
        .groupBy(watch_date.alias("watch_date"), status.alias("status"))
        .agg(
            count("*").alias("sessions"),
            F.sum(batch.watch_duration_minutes).alias("batch_minutes"),
            F.sum(stream.watch_duration_minutes).alias("stream_minutes"),
        )
    )


def summarize_arrival_delays(reports: DataFrame) -> DataFrame:
    """Return a histogram of message arrival delays in days since `watch_date`, with the cumulative share."""
    delay = datediff(
        utc_date(cast_column(reports, "received_at", "timestamp")),
        cast_column(reports, "watch_date", "date"),
    )
    messages = reports.select("message_id", delay.alias("delay_days")).distinct()
    histogram = messages.groupBy("delay_days").agg(count("*").alias("messages"))
    # The window runs over the histogram (one row per delay), not over individual messages.
    is_delay_known = col("delay_days").isNotNull()
    window = Window.partitionBy(is_delay_known)
    cumulative_share = F.sum("messages").over(window.orderBy("delay_days")) / F.sum(
        "messages"
    ).over(window)
    return histogram.withColumn(
        "cumulative_share", when(is_delay_known, cumulative_share)
    )


def audit_load(source_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compare bronze with the source and label each watch day `complete`, `behind`, `ahead` or `different`.

    Detects inserts and updates behind the cursor, which an incremental load misses. Each side is aggregated to a
    row count and a fingerprint per day, so individual rows are never shuffled.
    """

    def summarize_by_day(df: DataFrame, side: str) -> DataFrame:
        stats = struct(
            count("*").alias("rows"), fingerprint(list(SESSION)).alias("fingerprint")
        )
        return df.groupBy(col(WATCH_DAY).alias(f"{side}_day")).agg(stats.alias(side))

    same_day = col("source_day").eqNullSafe(col("bronze_day"))
    source_count, bronze_count = (
        coalesce(f"{side}.rows", lit(0)) for side in ("source", "bronze")
    )
    status = (
        when(bronze_count < source_count, "behind")
        .when(bronze_count > source_count, "ahead")
        .when(col("source") == col("bronze"), "complete")
        .otherwise("different")
    )
    return (
        summarize_by_day(source_df, "source")
        .join(summarize_by_day(bronze_df, "bronze"), same_day, "full")
        .select(
            coalesce("source_day", "bronze_day").alias(WATCH_DAY),
            source_count.alias("source_rows"),
            bronze_count.alias("bronze_rows"),
            status.alias("status"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null count, exact distinct count, and share of rows with its most frequent non-null value.

    A high share reveals key skew or a placeholder value before it affects downstream jobs.
    """
    return _union_reports({name: _profile_table(df) for name, df in tables.items()})


def _profile_table(df: DataFrame) -> DataFrame:
    string_values = array(
        *[col(quote_identifier(name)).cast("string") for name in df.columns]
    )
    value_counts = (
        df.select(posexplode(string_values).alias("column", "value"))
        .groupBy("column", "value")
        .count()
    )
    non_null_count = when(col("value").isNotNull(), col("count")).otherwise(0)
    profile = value_counts.groupBy("column").agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - non_null_count).alias("null_rows"),
        count("value").alias("distinct_values"),
        (F.max(non_null_count) / F.sum("count")).alias("commonest_share"),
    )
    return profile.withColumn(
        "column", lit(df.columns)[col("column")]
    ).withColumnRenamed("column", "column_name")


def table_inventory(
    spark: SparkSession, tables: Mapping[str, CatalogEntry]
) -> DataFrame:
    """Count the rows and distinct `watch_dates` (including null) of each table registered by `Catalog.attach`."""

    def summarize_table(full_name: str, entry: CatalogEntry) -> DataFrame:
        df = spark.table(full_name)
        date_count = (
            count_distinct(struct("watch_date"))
            if "watch_date" in df.columns
            else lit(None).cast("bigint")
        )
        labels = [lit(entry.layer).alias("layer"), lit(entry.name).alias("table_name")]
        return df.agg(
            *labels, count("*").alias("row_count"), date_count.alias("watch_dates")
        )

    return reduce(
        DataFrame.union,
        [summarize_table(full_name, entry) for full_name, entry in tables.items()],
    )
