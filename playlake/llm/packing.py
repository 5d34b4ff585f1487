"""Pack tokenized documents into fixed-length training sequences with little padding.

`tokenize_into_pieces` splits a document only if it exceeds the sequence length. `pack_pieces` builds a plan from the
histogram of piece lengths and assigns the n-th piece of each length to the n-th slot planned for that length.
`build_sequences` concatenates and pads the token ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)

from playlake.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from playlake.llm.documents import deduplicate_by_id, chunk_batches, select_texts
from playlake.llm.packing_plan import PackingStrategy, plan_sequences
from playlake.llm.tokens import TokenizerFile
from playlake.operators.ordered import with_exclusive_prefix_sum
from playlake.runtime.scratch import materialize, materialize_with_cleanup

SEQUENCE_TOKENS = 2048

# Lengths are rounded up into at most this many buckets, which bounds the size of the histogram and the plan.
NUM_LENGTH_BUCKETS = 256

# Use large chunks because each distinct word is encoded once per chunk.
_ENCODING_CHUNK_BYTES = 16 * 2**20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PIECES_PER_BATCH = 512


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and split the token ids into full windows and a remainder.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens`, and `ids` encoded as
    little-endian uint32. A null or empty text yields one piece containing only `eos_id`. Null and duplicate ids are
    handled by `deduplicate_by_id`, and empty input returns no pieces.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches, _ENCODING_CHUNK_BYTES):
            encoder = encoder or tokenizer.load()
            pieces = _build_piece_table(
                chunk["doc_id"], encoder.encode(chunk["text"]), eos_id, window
            )
            yield from pieces.to_batches(_PIECES_PER_BATCH)

    return select_texts(deduplicate_by_id(documents)).mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, window: int = SEQUENCE_TOKENS, max_depth: int = 3
) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset` within that sequence.

    Pieces must have `doc_id`, `start` and a `length` of at most `window`; other columns pass through. Pieces in the
    same length bucket are assigned in document order, so the result is deterministic.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    placements = materialize_with_cleanup(
        pieces.sparkSession, lambda: _compute_placements(pieces, window, max_depth)
    )
    return pieces.join(placements, ["doc_id", "start"])


def build_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, window: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each sequence's `sequence_id`, `pieces` (offset, length, doc_id, start) and `ids` padded to `window`."""

    @arrow_udf("array<int>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        ids = np.full((len(sequences), window), pad_id, np.int32)
        for row, piece_buffers in zip(ids, sequences.to_pylist()):
            tokens = np.frombuffer(b"".join(piece_buffers), "<u4")
            row[: len(tokens)] = tokens
        return to_list_array(ids.ravel(), window * np.arange(len(ids) + 1))

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    piece_metadata = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        piece_metadata.alias("pieces"),
        concat_and_pad("pieces.ids").alias("ids"),
    )


def _build_piece_table(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, window: int
) -> pa.Table:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
    ).astype("<u4", copy=False)
    piece_counts = token_counts // window + 1
    rows = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = window * concat_ranges(0, piece_counts)
    lengths = np.minimum(window, token_counts[rows] + 1 - starts)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )
    columns = {
        "doc_id": doc_ids.take(rows),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_counts[rows] + 1,
    }
    return pa.table({**columns, "ids": binary_ids})


def _compute_placements(pieces: DataFrame, window: int, max_depth: int) -> DataFrame:
    capacity = min(window, NUM_LENGTH_BUCKETS)
    bucketed = pieces.select(
        "doc_id",
        "start",
        "length",
        ceil(col("length") * capacity / window).alias("class"),
    )
    plan = plan_sequences(
        dict(bucketed.groupBy("class").count().collect()), capacity, max_depth
    )
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan))

    numbered = with_exclusive_prefix_sum(
        bucketed.withColumn("one", lit(1)),
        ["class", "doc_id", "start"],
        "one",
        "number",
    )
    repeat_idx = col("number") - col("first_number")
    placements = numbered.join(broadcast(slots), "class").filter(
        (repeat_idx >= 0) & (repeat_idx < col("repeats"))
    )
    placements = placements.withColumn(
        "sequence_id", col("first_sequence") + repeat_idx
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("slot")
    ) - col("length")
    return placements.select("doc_id", "start", "sequence_id", offset.alias("offset"))


def _build_slot_table(plan: list[tuple[PackingStrategy, int]]) -> pa.Table:
    """Map each slot of each strategy to the range of pieces that fills it, with pieces numbered in bucket order."""
    slots_by_bucket = defaultdict(list)
    first_sequence = 0
    for strategy, repeats in plan:
        for slot, length in enumerate(strategy):
            slots_by_bucket[length].append((length, slot, first_sequence, repeats))
        first_sequence += repeats
    rows = np.array(
        [row for length in sorted(slots_by_bucket) for row in slots_by_bucket[length]],
        np.int64,
    ).reshape(-1, 4)
    columns = dict(zip(("class", "slot", "first_sequence", "repeats"), rows.T))
    return pa.table(
        {**columns, "first_number": lengths_to_offsets(columns["repeats"])[:-1]}
    )
