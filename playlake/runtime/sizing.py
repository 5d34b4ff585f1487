"""Table size estimates and the session's shuffle and broadcast settings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.types import BinaryType, StringType

# In-memory size of a fixed-width field. Each row needs one extra slot of this size for its null bitmap.
FIELD_BYTES = 8

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * _BYTE_UNITS[unit]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose broadcast joins. For a scan, this is the file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measured_bytes(rows: DataFrame) -> int:
    """Compute the in-memory size of a DataFrame of scalar columns by scanning its values."""
    variable_width_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    row_count, *byte_lengths = rows.agg(
        count("*"), *[F.sum(octet_length(name)) for name in variable_width_columns]
    ).first()
    return fixed_width_bytes(row_count, len(rows.columns)) + sum(
        length or 0 for length in byte_lengths
    )


def fixed_width_bytes(rows: int, columns: int) -> int:
    """Return the in-memory size of a table with only fixed-width columns, such as numbers and dates."""
    return rows * (columns + 1) * FIELD_BYTES
