"""Element-wise sums of fixed-size arrays across partitions, used to aggregate statistics for model training."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from playlake.llm.arrays import to_list_array

_SLICE_VALUES = 2048
_PARTITIONS_PER_REDUCER = 1024


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
    single_precision: bool = False,
) -> np.ndarray:
    """Apply `partition_fn` to each partition's batches and sum the resulting arrays of the given `shape`.

    Arrays are split into slices, each summed by a two-level tree aggregation. No task receives a slice from every
    partition, and only the final total is collected to the driver. `single_precision` halves the shuffle size.
    """
    dtype, sql_type = (
        (np.float32, "float") if single_precision else (np.float64, "double")
    )
    schema = f"slice bigint, lane bigint, values array<{sql_type}>"

    def compute_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).astype(dtype).ravel()
        offsets = np.append(np.arange(0, len(values), _SLICE_VALUES), len(values))
        reducer_ids = np.full(
            len(offsets) - 1, TaskContext.get().partitionId() // _PARTITIONS_PER_REDUCER
        )
        yield pa.record_batch(
            {
                "slice": np.arange(len(reducer_ids)),
                "lane": reducer_ids,
                "values": to_list_array(values, offsets),
            }
        )

    partial_sums = (
        df.mapInArrow(compute_slices, schema)
        .groupBy("slice", "lane")
        .applyInArrow(_sum_slices, schema)
    )
    total = (
        partial_sums.groupBy("slice")
        .applyInArrow(_sum_slices, schema)
        .toArrow()
        .sort_by("slice")
    )
    return _flatten_values(total).reshape(shape) if total.num_rows else np.zeros(shape)


def _sum_slices(slices: pa.Table) -> pa.Table:
    total = _flatten_values(slices).reshape(slices.num_rows, -1).sum(axis=0)
    return slices.slice(0, 1).set_column(
        2, "values", to_list_array(total, np.array([0, len(total)]))
    )


def _flatten_values(slices: pa.Table) -> np.ndarray:
    return slices["values"].combine_chunks().flatten().to_numpy()
