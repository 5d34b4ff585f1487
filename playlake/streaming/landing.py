"""Ingest raw messages: parse JSON payloads into bronze play reports and quarantine malformed ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    sha2,
    shiftleft,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.clock import to_utc_ntz
from playlake.functions.reading import parse_timestamp
from playlake.lake import STREAM_TABLE, Lake
from playlake.operators.calendar import collect_distinct_dates
from playlake.operators.joins import prefilter_by_keys
from playlake.runtime.parallel import run_concurrently
from playlake.schemas import MESSAGE, PLAY_REPORT, REPORTED_SESSION, to_ddl
from playlake.sources.tables import DatePartitionedTable
from playlake.streaming.runner import in_batches

PAYLOAD = {"started_at": "string", **REPORTED_SESSION}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def landed_reports(lake: Lake) -> DatePartitionedTable:
    """Return the bronze stream table as this job writes it, partitioned by received date."""
    return lake.dated_table(
        "bronze", STREAM_TABLE, {**PLAY_REPORT, "received_on": "date"}, "received_on"
    )


def rejected_messages(lake: Lake) -> DatePartitionedTable:
    """Return the dead-letter table of messages whose payload is not a JSON object, including the raw payload."""
    return lake.dated_table(
        "rejects", "watch_messages", {**MESSAGE, "received_on": "date"}, "received_on"
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records from a single topic to messages, deriving the ID from partition and offset."""
    return records.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        to_utc_ntz(col("timestamp")).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, ignoring surrounding whitespace."""
    # Spark's parser stops after the first value. Wrapping the text in an array, followed by a sentinel that the
    # text cannot contain, forces it to parse the entire input.
    sentinel = sha2(text, 256)
    parsed = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return coalesce(
        text.rlike(r"\A[ \t\r\n]*\{") & (get(parsed, 1) == sentinel), lit(False)
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `is_valid` and the payload fields. A field of the wrong JSON type becomes null without affecting others."""
    fields = from_json(
        when(col("is_valid"), col("payload")), to_ddl(PAYLOAD), _STRICT_JSON
    )
    return (
        messages.withColumn("is_valid", is_json_object(col("payload")))
        .withColumn("fields", fields)
        .select(*messages.columns, "is_valid", "fields.*")
        .withColumn("started_at", to_utc_ntz(parse_timestamp(col("started_at"))))
    )


def land_messages(messages: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that appends each message exactly once to the bronze stream table or the rejects table.

    A redelivered message keeps its received timestamp. Deduplicating against that date's partition
    catches it after any delay, requires no in-memory state, and makes batch replays idempotent.
    """

    def append_new_messages(table: DatePartitionedTable, df: DataFrame) -> None:
        if dates := collect_distinct_dates(df, "received_on"):
            existing_df = prefilter_by_keys(table.read_dates(dates), df, "message_id")
            table.append(
                df.dropDuplicates(["message_id"]).join(
                    existing_df, "message_id", "left_anti"
                )
            )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            partial(
                append_new_messages,
                landed_reports(lake),
                batch_df.filter(col("is_valid")),
            ),
            partial(
                append_new_messages,
                rejected_messages(lake),
                batch_df.filter(~col("is_valid")),
            ),
        )

    parsed_df = parse_messages(messages).withColumns(
        {
            "received_on": col("received_at").cast("date"),
            "payload": when(~col("is_valid"), col("payload")),
        }
    )
    return in_batches(parsed_df, lake, "land_messages", write_batch)
