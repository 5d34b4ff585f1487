"""Top-N ranking, per group and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a one-based row number in `position`.

    Spark pushes the row number limit below the shuffle, so each task shuffles at most `n` rows
    per group, however large the group is.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_overall(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows, with a one-based row number in `position`. Avoids sorting the full table."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )
