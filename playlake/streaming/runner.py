"""Helpers for reading streaming sources and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from playlake.lake import MESSAGES_TABLE, STREAM_TABLE, Lake
from playlake.runtime.scratch import scratch_scope, materialize
from playlake.schemas import MESSAGE, PLAY_REPORT, Schema, to_ddl
from playlake.silver.cleaning import cast_column


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def read_messages(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Read the raw message directory as a stream. For a Kafka topic, use `landing.from_kafka` instead."""
    return read_parquet_stream(
        lake.spark, lake.path("raw", MESSAGES_TABLE), MESSAGE, files_per_batch
    )


def read_reports(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Read the bronze stream directory as a stream of play reports."""
    return read_parquet_stream(
        lake.spark, lake.path("bronze", STREAM_TABLE), PLAY_REPORT, files_per_batch
    )


def checkpointed_writer(df: DataFrame, lake: Lake, name: str) -> DataStreamWriter:
    """Build a writer that checkpoints its progress and state in the lake under `name`."""
    return df.writeStream.option("checkpointLocation", lake.path("checkpoints", name))


def in_batches(
    df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` with each micro-batch and its ID. Failed batches are replayed.

    Each batch is materialized first, so `process_batch` can reuse it without re-reading and re-cleaning
    the input. All scratch data created during a batch is cleaned up afterwards.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(materialize(batch_df), batch_id)

    return checkpointed_writer(df, lake, name).foreachBatch(on_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently over all available input, then stop."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_at_interval(*writers: DataStreamWriter, every: str = "1 minute") -> None:
    """Run the streaming queries on a processing-time trigger until one of them stops or fails."""
    queries = []
    try:
        queries.extend(
            writer.trigger(processingTime=every).start() for writer in writers
        )
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(
    archive: DataFrame, path: str, num_chunks: int, run_job: Callable[[], None]
) -> None:
    """Write archived messages to `path` in `num_chunks` chunks by arrival time, calling `run_job` after each."""
    received_micros = unix_micros(cast_column(archive, "received_at", "timestamp"))
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        quantiles
        and archive.agg(
            percentile_approx(received_micros, quantiles, 100 * num_chunks)
        ).first()[0]
    )
    for low, high in pairwise([-(2**63), *(boundaries or []), 2**63 - 1]):
        archive.filter((received_micros > low) & (received_micros <= high)).write.mode(
            "append"
        ).parquet(path)
        run_job()
