"""Distributed row replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

ROWS_PER_TASK = 1_000_000


def repeat_rows(
    df: DataFrame,
    key: str,
    times: Column,
    index_col: str,
    per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repeat each row `times` times, adding a zero-based copy index in `index_col`.

    A plain explode would build all copies of a row as one array in a single task. Instead, the copies are split into
    chunks of `per_task` and repartitioned by `key` and chunk before being expanded.
    """
    chunk_size = lit(per_task)
    chunk_start = col("_done")
    return (
        df.filter(times > 0)
        .withColumn("_done", explode(sequence(lit(0), times - 1, chunk_size)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, key, chunk_start)
        .withColumn(
            index_col,
            explode(sequence(chunk_start, least(times, chunk_start + chunk_size) - 1)),
        )
        .drop("_done")
    )
