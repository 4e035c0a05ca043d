"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer truncations improve language modeling" (2024): only documents longer than
a sequence are split, and each piece goes into the fullest sequence that still has capacity for it.

    pieces = split_into_pieces(docs, tokenizer_path, end_id)
    sequences = assemble_sequences(pack_pieces(pieces, batch_count(docs.count())))

Pieces are hash-partitioned into batches that are packed independently. Each batch follows the corpus's
length distribution, so the overhead is only about one partially filled sequence in several thousand.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import (
    Batches,
    make_text_udf,
    positions_within_groups,
    split_batches,
)
from bidloom.llm.columns import sanitized_text
from bidloom.llm.token_ids import Encoder

CONTEXT_LENGTH = 2048
DOCUMENTS_PER_BATCH = 2**14

_ID_BYTES = 4
_SEQUENCE_BITS = 32


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into full windows plus a shorter remainder.

    Returns (doc_id, start, length, doc_tokens, ids). Each document's token ids are followed by `end_id`.
    `ids` holds a piece's token ids as little-endian uint32 values. `tokenizer_path` is read on the
    driver, and its contents are sent to the executors.

    A null or empty text produces only `end_id`, and texts are never truncated. Each row is treated as
    a separate document, even if it is a duplicate or has a null id. Other columns are ignored, and
    empty input produces empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(
        partial(
            _tokenize_and_split, definition=definition, end_id=end_id, window=window
        ),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def batch_count(n_docs: int) -> int:
    """Return the number of packing batches to use for `n_docs` documents."""
    return max(1, math.ceil(n_docs / DOCUMENTS_PER_BATCH))


def pack_pieces(
    pieces: DataFrame, batches: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, whose `length` must be between 1 and `window`.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Other
    columns are preserved and break ties between equal lengths, so the result is deterministic. Existing
    `sequence_id` and `offset` columns are overwritten, and empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece = F.struct("*").alias("piece")
    batch_id = F.pmod(F.xxhash64(piece), F.lit(batches)).cast("int").alias("batch")
    n_partitions = min(
        batches, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Partition by id to avoid skew: hashing would give some tasks several batches and others none.
    partitioned = pieces.select(batch_id, piece).repartitionById(n_partitions, "batch")
    sorted_pieces = partitioned.sortWithinPartitions(
        "batch", F.desc("piece.length"), "piece"
    )
    # Send only batch ids and lengths to Python. Token ids stay in Spark-managed memory, which can spill.
    position = _assign_sequence_positions(F.col("batch"), F.col("piece.length"), window)
    return sorted_pieces.withColumn("place", position).select("piece.*", "place.*")


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build (sequence_id, input_ids, doc_ids, lengths) from packed pieces that include the `ids` column.

    `doc_ids` and `lengths` describe the pieces in order, for masking attention between documents.
    A sequence is padded to `window` unless its length is a power of two. Null ids are preserved in
    `doc_ids`, duplicate pieces each keep their own position, and empty input produces empty output.
    """

    def pad_sequence(data: bytes) -> np.ndarray:
        ids = np.frombuffer(data, "<i4")
        pad_length = 0 if len(ids).bit_count() == 1 else window - len(ids)
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            make_text_udf(pad_sequence, "array<int>")(concatenated_ids).alias(
                "input_ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class BestFitSegmentTree:
    """Segment tree of partially filled sequences, indexed by remaining capacity.

    Each node counts the sequences whose remaining capacity falls in its range, so finding the best fit
    takes O(log window) steps regardless of the number of open sequences.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one, and return (sequence index, offset)."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a window of {self._window}"
            )
        capacity = self._tightest(length)
        if capacity is None:
            sequence_idx = self._opened
            capacity = self._window
            self._opened += 1
        else:
            sequence_idx = self._by_room[capacity].pop()
            self._count(capacity, -1)
        if capacity > length:
            self._by_room[capacity - length].append(sequence_idx)
            self._count(capacity - length, 1)
        return sequence_idx, self._window - capacity

    def _tightest(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node >>= 1


def _tokenize_and_split(
    batches: Batches, definition: str, end_id: int, window: int
) -> Batches:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in split_batches(batches, "text"):
        encoder = encoder or Encoder(definition)
        ids, doc_offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(doc_offsets).astype(np.int64) + 1
        piece_counts = -(-token_counts // window)
        row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        start = window * positions_within_groups(piece_counts)
        length = np.minimum(window, token_counts[row_idx] - start)
        byte_offsets = pa.py_buffer(
            (_ID_BYTES * np.append(0, np.cumsum(length))).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[row_idx],
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(row_idx), [None, byte_offsets, pa.py_buffer(ids)]
                ),
            }
        )


def _assign_sequence_positions(
    batch_col: Column, length_col: Column, window: int
) -> Column:
    """Return a (sequence_id, offset) struct. Pieces must be sorted by batch, then by descending length."""

    def assign_positions(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_batch_id, tree = None, None
        for batch_ids, lengths in columns:
            positions = np.empty((2, len(lengths)), np.int64)
            for row_idx, (batch_id, length) in enumerate(
                zip(batch_ids.to_pylist(), lengths.to_pylist())
            ):
                if batch_id != current_batch_id:
                    current_batch_id = batch_id
                    tree = BestFitSegmentTree(window)
                sequence_idx, offset = tree.place(length)
                positions[:, row_idx] = (
                    batch_id << _SEQUENCE_BITS | sequence_idx,
                    offset,
                )
            yield pa.StructArray.from_arrays(list(positions), ["sequence_id", "offset"])

    # Each position depends on the preceding rows, so Spark must not push filters below the UDF or drop the sort.
    return F.arrow_udf(
        assign_positions, "sequence_id long, offset long"
    ).asNondeterministic()(batch_col, length_col)
