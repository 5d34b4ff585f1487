"""Null-safe joins and skew-resistant many-to-one joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from playlake.runtime.scratch import materialize
from playlake.runtime.sizing import (
    broadcast_limit,
    estimated_bytes,
    fixed_width_bytes,
    measured_bytes,
    shuffle_partitions,
)

# Capacity of the sketch used to detect hot keys. It captures every key with at least 0.1% of the rows.
TRACKED_KEYS = 3000

# The Bloom filter uses one 64-bit word per few keys, capped so that it can still be broadcast.
_KEYS_PER_WORD = 4
MOST_FILTER_WORDS = 2**20


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key exists in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key does not exist in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return rows.join(
        other_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, key: str, mostly_offered: bool = False
) -> DataFrame:
    """Filter a large `existing` table to rows whose integer key may be in `incoming`, without shuffling it.

    All null-safe matches are retained. Ids generally increase over time, so a range filter lets Parquet statistics
    skip older files. If the incoming keys can be broadcast, the result is exact; otherwise a Bloom filter leaves a few
    false positives. Set `mostly_offered` to skip the Bloom filter when most existing keys are in `incoming`, as it
    would remove few rows.
    """
    key_count, min_key, max_key = incoming.agg(
        count("*"), F.min(key), F.max(key)
    ).first()
    in_range = existing.filter(col(key).isNull() | col(key).between(min_key, max_key))
    if fixed_width_bytes(key_count, columns=1) > broadcast_limit(existing.sparkSession):
        return (
            in_range
            if mostly_offered
            else split_by_keys(in_range, incoming, key, key_count)[0]
        )
    return null_safe_semi_join(in_range, broadcast(incoming.select(key)), [key])


def split_by_keys(
    rows: DataFrame, other: DataFrame, key: str, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the `key_count` keys in `other` (null-safe).

    Rows are checked against a size-capped Bloom filter instead of being shuffled. The false positive rate rises as
    the filter fills up, so the possible matches still need an exact join.
    """
    key_count = other.count() if key_count is None else key_count
    num_words = min(1 + key_count // _KEYS_PER_WORD, MOST_FILTER_WORDS)
    # A saturated filter matches everything, and equal values of different types hash differently.
    if (
        key_count > 64 * num_words
        or rows.schema[key].dataType != other.schema[key].dataType
    ):
        return rows, rows.limit(0)
    word_index = pmod(shiftright(xxhash64(key), 18), lit(num_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {n}) & 63))"
            for n in (0, 6, 12)
        )
    )
    bloom = materialize(
        other.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom), may_match, "left_semi"), rows.join(
        broadcast(bloom), may_match, "left_anti"
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one `inner` or `left` join from `facts` to `dimension`. See `plan_dimension_join`."""
    # Spark auto-broadcasts dimensions within the limit. Measure the rest, since size estimates tend to be too high.
    if estimated_bytes(dimension) <= broadcast_limit(facts.sparkSession):
        return facts.join(dimension, on, how)
    dimension = materialize(dimension.dropna(subset=on))
    return plan_dimension_join(facts, on, measured_bytes(dimension), how, keys_from)(
        dimension
    )


def plan_dimension_join(
    facts: DataFrame,
    on: str | list[str],
    dimension_bytes: int,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that joins `facts` to any dimension of at most `dimension_bytes`.

    Dimensions within the session's broadcast threshold are broadcast, so the facts are not shuffled.
    Larger ones use a salted shuffle join: fact rows with a hot key are salted with a hash of the whole row,
    and the matching dimension row is replicated for each salt value. Detecting hot keys requires one scan
    of the key columns in `facts`; pass `keys_from` if it provides the same keys more cheaply.
    """
    spark = facts.sparkSession
    keys = [on] if isinstance(on, str) else on
    if dimension_bytes <= broadcast_limit(spark):
        return lambda dimension: facts.join(broadcast(dimension), keys, how)

    # Count keys by hash so that null keys are included. A collision only causes unnecessary salting.
    key_hash = xxhash64(*keys)
    hot_keys = broadcast(
        materialize(
            _find_hot_keys(keys_from or facts, key_hash, 2 * shuffle_partitions(spark))
        )
    )
    num_salts = coalesce("_lanes", lit(1))
    key_casts = {key: col(key).cast(facts.schema[key].dataType) for key in keys}

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.withColumns(key_casts).join(
            hot_keys, key_hash == col("_value"), "left"
        )
        return with_salt_counts.withColumn("_lane", salt).drop("_value", "_lanes")

    salted_facts = add_salt(facts, pmod(xxhash64(*facts.columns), num_salts))
    all_salts = explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    return lambda dimension: salted_facts.join(
        add_salt(dimension, all_salts), [*keys, "_lane"], how
    ).drop("_lane")


def _find_hot_keys(rows: DataFrame, key_expr: Column, max_salts: int) -> DataFrame:
    """Return up to `max_salts` hot keys, each with a salt count proportional to its share of the rows."""
    top_keys = call_function(
        "approx_top_k", key_expr, lit(min(max_salts, TRACKED_KEYS)), lit(TRACKED_KEYS)
    )
    key_counts = rows.agg(top_keys.alias("leaders"), count("*").alias("total")).select(
        inline("leaders"), "total"
    )
    num_salts = ceil(col("count") / col("total") * max_salts)
    return key_counts.select(
        col("item").alias("_value"), num_salts.alias("_lanes")
    ).filter(col("_lanes") > 1)
