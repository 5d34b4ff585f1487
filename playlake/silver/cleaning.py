"""Bronze-to-silver transformations. These perform no I/O, so batch and streaming jobs share them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import DataType

from playlake.functions.clock import date_literal, utc_date
from playlake.functions.reading import safe_cast
from playlake.functions.text import empty_to_null, quote_identifier
from playlake.operators.dedup import deduplicate_by_max
from playlake.schemas import SESSION, SESSIONS, Entity, Schema

# Columns that a play report has in addition to the session columns.
REPORT_COLUMNS: Schema = {
    "started_at": "timestamp",
    "received_at": "timestamp",
    "message_id": "bigint",
}

# Sort columns that order reports by arrival.
ARRIVAL_ORDER = ("received_at", "message_id")


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ValueError listing all missing columns, so that no source or column is silently dropped."""
    if missing := [name for name in dict.fromkeys(names) if name not in df.columns]:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def cast_column(df: DataFrame, name: str, target_type: str) -> Column:
    """Cast a column of `df` to `target_type`, regardless of its source type."""
    return _read(df.sparkSession, name, df.schema[name].dataType, target_type)


# Building each of these expressions takes hundreds of JVM calls, and jobs request the same few repeatedly.
# They are cached per SparkSession because they are only valid for the lifetime of its JVM.
@lru_cache(maxsize=256)
def _read(
    spark: SparkSession, name: str, source_type: DataType, target_type: str | None
) -> Column:
    column = col(quote_identifier(name))
    return safe_cast(column, source_type, target_type) if target_type else column


@lru_cache(maxsize=256)
def _cleaned(
    spark: SparkSession,
    name: str,
    source_type: DataType,
    target_type: str | None,
    normalize: Callable[[Column], Column] | None,
) -> Column:
    column = _read(spark, name, source_type, target_type)
    if (target_type or source_type.simpleString()) == "string":
        column = empty_to_null(column)
    return (normalize(column) if normalize else column).alias(name)


def clean_rows(
    df: DataFrame,
    entity: Entity,
    extra: Schema | None = None,
    through: Sequence[str] = (),
) -> DataFrame:
    """Cast and normalize each row, without deduplicating.

    `extra` adds columns to cast and keep. `through` drops the columns that follow both the key and all it names.
    Empty strings become null before trimming, so whitespace-only values end up as empty strings rather than null.
    """
    types = {**entity.types, **(extra or {})}
    require_columns(df, [entity.key, *types, *entity.tidy], entity.name)
    names = list(types) if entity.closed else df.columns
    if through:
        names = names[: max(map(names.index, [entity.key, *through])) + 1]

    def clean_column(name: str) -> Column:
        return _cleaned(
            df.sparkSession,
            name,
            df.schema[name].dataType,
            types.get(name),
            entity.tidy.get(name),
        )

    return df.select(*map(clean_column, names))


def clean_reports(reports_df: DataFrame) -> DataFrame:
    """Clean each play report as a session, keeping its timestamps and message ID."""
    return clean_rows(reports_df, SESSIONS, REPORT_COLUMNS)


def clean_sources(
    sources: Sequence[DataFrame],
    entity: Entity,
    extra: Schema | None = None,
    through: Sequence[str] = (),
) -> DataFrame:
    """Clean each source and union the results by name. See `clean_rows`."""
    return reduce(
        DataFrame.unionByName,
        [clean_rows(source, entity, extra, through) for source in sources],
    )


def clean_table(
    sources: Sequence[DataFrame],
    entity: Entity,
    columns: Sequence[str] = (),
    extra: Schema | None = None,
) -> DataFrame:
    """Clean and deduplicate all sources, keeping the maximum row for each key.

    If `columns` is given, columns after the last of them are neither read nor shuffled. Rows are compared
    left to right, so later columns cannot affect the retained row's values in earlier ones.
    """
    deduplicated_df = deduplicate_by_max(
        clean_sources(sources, entity, extra, columns), entity.key
    )
    return deduplicated_df.select(*columns) if columns else deduplicated_df


def add_audit_columns(df: DataFrame, run_date: date | None) -> DataFrame:
    """Add the audit columns: the silver ingestion date (today in UTC by default) and the source layer."""
    ingestion_date = (
        date_literal(run_date) if run_date else utc_date(current_timestamp())
    )
    return df.withColumns(
        {"ingestion_date": ingestion_date, "source_system": lit("bronze")}
    )


def align_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union watch history sources with different types and column orders into one schema, adding a `source` label.

    Numeric and boolean columns are cast; strings, including the date, are left unchanged. No rows are dropped.
    """

    def align_schema(label: str, df: DataFrame) -> DataFrame:
        require_columns(df, SESSION, label)
        columns = [
            cast_column(df, name, dtype).alias(name)
            for name, dtype in {**SESSION, "watch_date": "string"}.items()
        ]
        return df.select(*columns, lit(label).alias("source"))

    return reduce(
        DataFrame.unionByName,
        [align_schema(label, df) for label, df in sources.items()],
    )
