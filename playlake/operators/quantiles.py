"""Exact per-key quantiles, computed without moving all of a key's values to a single partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, exists, floor, when

from playlake.runtime.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, float],
    band_width: float,
) -> DataFrame:
    """Return the `count` of non-null values and one column per named quantile for each non-null key.

    Quantile q is at position q * (count - 1) in the sorted values, linearly interpolated between adjacent values.
    Values are first counted in bins of width `band_width`, which should yield at most a few hundred bins per key.
    Only the bins containing a target position are then sorted, each independently.
    """
    histogram = materialize(
        df.dropna(subset=[key, value_col])
        .groupBy(key, col(value_col).cast("double").alias("value"))
        .agg(count("*").alias("times"))
        .withColumn("band", floor(col("value") / band_width))
    )
    key_window = Window.partitionBy(key)
    bins = (
        histogram.groupBy(key, "band")
        .agg(F.sum("times").alias("in_band"))
        .withColumn("count", F.sum("in_band").over(key_window))
        .withColumn(
            "before_band",
            F.sum("in_band").over(key_window.orderBy("band")) - col("in_band"),
        )
    )
    positions = {
        name: (col("count") - 1) * quantile for name, quantile in quantiles.items()
    }
    target_ranks = array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        ]
    )
    target_bins = bins.filter(
        exists(
            target_ranks,
            lambda position: _contains_position(position, "before_band", "in_band"),
        )
    )

    running_count = F.sum("times").over(
        Window.partitionBy(key, "band").orderBy("value")
    )
    ranked = histogram.join(target_bins, [key, "band"]).withColumn(
        "before", col("before_band") + running_count - col("times")
    )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(
                when(
                    _contains_position(round_fn(position), "before", "times"),
                    col("value"),
                )
            )
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * (position - floor(position))

    return ranked.groupBy(key, "count").agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )


def _contains_position(position: Column, offset_col: str, size_col: str) -> Column:
    return (col(offset_col) <= position) & (position < col(offset_col) + col(size_col))
