"""Maintenance jobs for date-partitioned tables. Each job rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    when,
)

from playlake.functions.clock import date_literal
from playlake.lake import Lake
from playlake.operators.calendar import Dates, collect_distinct_dates, combine_by_date
from playlake.operators.dedup import deduplicate_by_min
from playlake.operators.joins import join_dimension, split_by_keys, null_safe_semi_join
from playlake.runtime.files import has_data
from playlake.runtime.scratch import scratch_scope, materialize
from playlake.runtime.sizing import shuffle_partitions
from playlake.schemas import SESSIONS, to_ddl
from playlake.silver.writing import closed_accounts, mask_closed_users
from playlake.sources.arrivals import FILE_LISTING
from playlake.sources.tables import DatePartitionedTable, empty_dataframe

TARGET_FILE_BYTES = 128 * 2**20

# Number of IDs a single task can aggregate without spilling.
_IDS_PER_TASK = 2**21

_LOAD_DATE_COLUMNS = ("ingestion_date", "watch_date")
_WATCH_DATE_BITS = 32


def files_per_date(table: DatePartitionedTable) -> DataFrame:
    """Return each partition's data file count (`files`) and total size (`bytes`), using only the file listing."""
    listing_schema = {**FILE_LISTING, table.date_column: "date"}
    files_df = empty_dataframe(table.spark, listing_schema)
    if has_data(table.spark, table.path):
        files_df = (
            table.spark.read.format("binaryFile")
            .schema(to_ddl(listing_schema))
            .load(table.path)
        )
    return files_df.groupBy(table.date_column).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> Dates:
    """Compact partitions with more files than their size requires and return their dates. Rows are unchanged."""
    table.finish_rewrite()
    file_stats_df = files_per_date(table).withColumn(
        "wanted", ceil(col("bytes") / target_bytes)
    )
    fragmented_df = file_stats_df.filter(col("files") > col("wanted"))
    target_file_counts = dict(
        fragmented_df.select(col(table.date_column).cast("string"), "wanted").collect()
    )
    table.rewrite(
        list(target_file_counts),
        table.read_dates(list(target_file_counts)),
        list(target_file_counts.values()),
    )
    return list(target_file_counts)


def remove_duplicate_sessions(
    silver: DatePartitionedTable, load_counts_df: DataFrame | None = None
) -> Dates:
    """Deduplicate sessions, keeping the earliest-ingested row of each. Return the dates that had duplicates.

    Duplicate detection reads only IDs and dates. It classifies each load (the rows sharing a watch date and an
    ingestion date): loads containing only first occurrences are copied, and loads containing none are dropped.
    Full rows are shuffled only for the remaining, mixed loads.
    To save a scan, pass `load_counts_df`, a materialized DataFrame with both dates and the `count` of each load.
    """
    session_key, load_key = SESSIONS.key, _load_key()
    silver.finish_rewrite()
    with scratch_scope(silver.spark):
        sessions_df = silver.read()
        if load_counts_df is None:
            load_counts_df = materialize(
                sessions_df.groupBy(*_LOAD_DATE_COLUMNS).count()
            )
        session_loads_df = sessions_df.select(session_key, load_key.alias("load"))
        first_loads_df = materialize(
            _find_first_loads(
                session_loads_df, load_counts_df.agg(F.sum("count")).first()[0] or 0
            )
        )
        loads_df = materialize(
            _classify_loads(load_counts_df.withColumn("load", load_key), first_loads_df)
        )

        has_duplicates = col("has_repeats")
        is_clean = col("is_whole")
        is_mixed = col("has_firsts") & ~is_clean
        unresolved_count_expr = F.sum(when(~is_clean, col("firsts")))
        duplicate_dates, clean_dates, mixed_dates, unresolved_count = loads_df.agg(
            *map(_collect_load_dates, (has_duplicates, is_clean, is_mixed)),
            unresolved_count_expr,
        ).first()
        if not (
            affected_dates := [day or None for day in duplicate_dates["watch_date"]]
        ):
            return affected_dates

        def filter_by_loads(
            df: DataFrame, wanted: Column, how: str = "left_semi"
        ) -> DataFrame:
            return df.join(
                broadcast(loads_df.filter(wanted).select("load")), "load", how
            )

        affected_df = silver.read_dates(affected_dates).withColumn("load", load_key)
        unresolved_ids_df = materialize(
            filter_by_loads(first_loads_df, is_clean, "left_anti").select(session_key)
        )
        candidates_df, _ = split_by_keys(
            filter_by_loads(
                _filter_by_load_dates(affected_df, mixed_dates), is_mixed
            ).drop("load"),
            unresolved_ids_df,
            session_key,
            unresolved_count or 0,
        )
        deduplicated_df = null_safe_semi_join(
            deduplicate_by_min(candidates_df, session_key, by=["ingestion_date"]),
            unresolved_ids_df,
            [session_key],
        )
        clean_df = filter_by_loads(
            _filter_by_load_dates(affected_df, clean_dates), is_clean
        ).drop("load")
        silver.rewrite(
            affected_dates,
            clean_df.unionByName(silver.cluster(deduplicated_df)),
            clustered=True,
        )
    return affected_dates


def _collect_load_dates(wanted: Column) -> Column:
    """Aggregate the distinct ingestion and watch dates of loads matching `wanted`, encoding null as an empty string."""
    date_strings = {
        col_name: coalesce(col(col_name).cast("string"), lit(""))
        for col_name in _LOAD_DATE_COLUMNS
    }
    return struct(
        *[
            collect_set(when(wanted, date_string)).alias(col_name)
            for col_name, date_string in date_strings.items()
        ]
    )


def _filter_by_load_dates(df: DataFrame, load_dates: Row) -> DataFrame:
    """Filter to the dates from `_collect_load_dates`, allowing partition pruning and Parquet predicate pushdown."""
    for col_name in _LOAD_DATE_COLUMNS:
        matches_date = col(col_name).isin(
            [date_literal(day) for day in load_dates[col_name] if day]
        )
        df = df.filter(
            matches_date | col(col_name).isNull()
            if "" in load_dates[col_name]
            else matches_date
        )
    return df


def _load_key() -> Column:
    """Pack the ingestion date and watch date into one bigint that sorts by those columns, nulls first."""
    ingestion_day, watch_day = (
        coalesce(unix_date(col_name), lit(-(2**31))).cast("bigint")
        for col_name in _LOAD_DATE_COLUMNS
    )
    return shiftleft(ingestion_day, _WATCH_DATE_BITS).bitwiseOR(watch_day + 2**31)


def _find_first_loads(session_loads_df: DataFrame, row_count: int) -> DataFrame:
    """Return the earliest `load` of each session.

    `is_rival` flags sessions that also appear in another load with the same ingestion date.
    `is_single` flags sessions with exactly one row.
    """
    num_partitions = max(
        shuffle_partitions(session_loads_df.sparkSession), row_count // _IDS_PER_TASK
    )
    watch_date_mask = 2**_WATCH_DATE_BITS - 1
    last_tied_load = F.min(col("load").bitwiseXOR(watch_date_mask)).bitwiseXOR(
        watch_date_mask
    )
    by_session = session_loads_df.repartition(num_partitions, SESSIONS.key).groupBy(
        SESSIONS.key
    )
    return by_session.agg(
        (last_tied_load != F.min("load")).alias("is_rival"),
        (count("*") == 1).alias("is_single"),
        F.min("load").alias("load"),
    )


def _classify_loads(load_counts_df: DataFrame, first_loads_df: DataFrame) -> DataFrame:
    """Classify each load for deduplication.

    The flags indicate whether it contains duplicated sessions (`has_repeats`), may contain first occurrences
    (`has_firsts`), and contains only first occurrences (`is_whole`).
    """
    untied_count, tied_count, single_row_count = (
        count_if(condition) for condition in (~col("is_rival"), "is_rival", "is_single")
    )
    session_counts_df = first_loads_df.groupBy("load").agg(
        untied_count.alias("sure"),
        tied_count.alias("rivalled"),
        single_row_count.alias("single"),
    )
    # Loads with the same ingestion date rank equally, so any of them may hold the row retained for a tied session.
    is_tied = (
        F.max("rivalled").over(Window.partitionBy(shiftright("load", _WATCH_DATE_BITS)))
        > 0
    )
    load_stats_df = load_counts_df.join(session_counts_df, "load", "left").fillna(0)
    return load_stats_df.select(
        *_LOAD_DATE_COLUMNS,
        "load",
        (col("sure") + col("rivalled")).alias("firsts"),
        (col("single") < col("count")).alias("has_repeats"),
        ((col("sure") > 0) | is_tied).alias("has_firsts"),
        (col("sure") == col("count")).alias("is_whole"),
    )


def detach_users(lake: Lake, user_ids_df: DataFrame) -> Dates:
    """Register accounts as closed and clear `user_id` in their silver and archived sessions, including future writes.

    Session rows are retained, so totals are unchanged and later runs do not treat them as new.
    Return the rewritten dates.
    """
    closed_accounts_table = closed_accounts(lake)
    closed_ids_df = user_ids_df.select("user_id").dropna().distinct()
    rewritten_dates = []
    closed_accounts_table.overwrite(
        closed_ids_df.union(closed_accounts_table.read()).distinct()
        if closed_accounts_table.exists()
        else closed_ids_df
    )
    with scratch_scope(lake.spark):
        for table in (lake.sessions, lake.archive):
            affected_dates = collect_distinct_dates(
                join_dimension(
                    table.read().select("session_id", "user_id", "watch_date"),
                    closed_ids_df,
                    "user_id",
                )
            )
            table.rewrite(
                affected_dates,
                mask_closed_users(lake, table.read_dates(affected_dates)),
            )
            rewritten_dates += affected_dates
    return rewritten_dates


def compact_and_report(
    silver: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the silver watch history. Return each date's row count, watch minutes and before/after file counts."""
    before_df = materialize(
        files_per_date(silver).select("watch_date", col("files").alias("files_before"))
    )
    compact(silver, target_bytes)
    after_df = files_per_date(silver).select(
        "watch_date", col("files").alias("files_after")
    )
    return combine_by_date(
        _daily_totals(silver, "row_count", "total_watch_minutes"), before_df, after_df
    )


def repair_and_report(silver: DatePartitionedTable) -> DataFrame:
    """Deduplicate the silver watch history. Return each date's row count and watch minutes before and after."""
    load_totals_df = _daily_totals(silver, "count", "minutes", "ingestion_date")
    date_window = Window.partitionBy("watch_date")
    daily_total_cols = {
        "rows_before": F.sum("count").over(date_window),
        "minutes_before": F.sum("minutes").over(date_window),
    }
    load_counts_df = materialize(load_totals_df.withColumns(daily_total_cols))
    remove_duplicate_sessions(silver, load_counts_df)
    # All loads for a watch date share the same daily totals, so they collapse into one report row.
    before_df = load_counts_df.select("watch_date", *daily_total_cols)
    report_df = combine_by_date(
        before_df, _daily_totals(silver, "rows_after", "minutes_after")
    ).fillna({"rows_after": 0})
    return report_df.select(
        "watch_date", "rows_before", "rows_after", "minutes_before", "minutes_after"
    )


def _daily_totals(
    silver: DatePartitionedTable,
    count_alias: str,
    minutes_alias: str,
    *extra_group_cols: str,
) -> DataFrame:
    by_date = silver.read().groupBy("watch_date", *extra_group_cols)
    return by_date.agg(
        count("*").alias(count_alias),
        F.sum("watch_duration_minutes").alias(minutes_alias),
    )
