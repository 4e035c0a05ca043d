"""Exact substring deduplication, using a suffix array built block by block.

A *window* is a substring of `min_bytes` bytes, and its *anchor* is its minimizer: the smallest hash
of the shorter substrings inside it. Equal windows have equal anchors, so the corpus's suffixes can be
partitioned by anchor and sorted independently:

1. Split texts into *segments*: runs of windows with the same anchor. At first only anchors are
   shuffled, and segments whose anchor occurs nowhere else are pruned.
2. Aggregate equal segments into one row with a count, so even a very common passage is sorted once.
3. Suffix-sort blocks of segments by bucket-pointer refinement. A window is repeated if its final
   bucket represents two or more occurrences.
4. Recurse with longer anchors on any skewed anchor that has too many distinct segments for one block.
   The longest anchor is the whole window, which leaves one segment per anchor.

Anchors are only partition keys. Windows are compared by their bytes, so hash collisions do not affect
the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import (
    Batches,
    make_text_udf,
    positions_within_groups,
    run_starts,
    split_batches,
)
from bidloom.llm.bucket_refinement import SuffixBuckets
from bidloom.llm.columns import content_key, row_key, text_bytes
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize, materialize_with_cleanup

# Longer anchors match by chance less often, but produce more and shorter segments.
_INITIAL_ANCHOR_FRACTION = 0.3
_SEGMENT_SHRINK_FACTOR = 12
_WINDOWS_PER_STEP = 2**15
_BLOCK_BYTES = 2**17
# Segments overlap, so the tables that hold them are the largest on disk.
_TEXT_CODEC = "zstd"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, segments_per_anchor: int = 1000
) -> DataFrame:
    """Remove repeated substrings, returning (doc_id, n_bytes, removed, kept) for each row of `docs`.

    A byte is removed if it is covered by a substring of `min_bytes` bytes that also occurs elsewhere in
    the input, even in the same text. All occurrences are removed, and matches never cross documents.
    `removed` lists the maximal ranges as (start, end) byte offsets. `kept` holds the remaining bytes; it
    is binary because a range may end inside a character. `segments_per_anchor` limits how much one task
    sorts at a time, and never changes the result.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Texts of any length
    are searched in full. Duplicate rows count as repeats of each other, ids may be null or duplicated,
    other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select("doc_id", row_key().alias("key"), text_bytes().alias("bytes"))
    strings = texts.select("key", "bytes", F.lit(1).cast("long").alias("copies"))
    choices = math.ceil(min_bytes * (1 - _INITIAL_ANCHOR_FRACTION))

    def find_ranges_per_text() -> DataFrame:
        ranges = _find_repeated_ranges(strings, min_bytes, choices, segments_per_anchor)
        return ranges.groupBy("key").agg(
            F.collect_set(F.array("start", "end")).alias("ranges")
        )

    remove_udf = make_text_udf(
        _remove_ranges, "removed array<struct<start: long, end: long>>, kept binary"
    )
    return (
        texts.join(
            materialize_with_cleanup(docs.sparkSession, find_ranges_per_text, "ranges"),
            "key",
            "left",
        )
        .withColumn("cut", remove_udf("bytes", "ranges"))
        .select("doc_id", F.length("bytes").cast("long").alias("n_bytes"), "cut.*")
    )


def _find_repeated_ranges(
    strings: DataFrame, window: int, choices: int, max_segments: int
) -> DataFrame:
    """Return the possibly overlapping (key, start, end) ranges covered by repeated windows.

    `strings` has columns (key, bytes, copies). Each window has `choices` candidate anchor positions.
    """
    occurrences = materialize(
        _find_shared_segments(strings, window, choices), "places", _TEXT_CODEC
    )
    grouped = occurrences.groupBy("anchor", F.col("segment").alias("key"), "bytes")
    segments = materialize(
        grouped.agg(F.sum("copies").alias("copies")), "segments", _TEXT_CODEC
    )
    counts = segments.groupBy("anchor").count()
    skewed_anchors = materialize(
        counts.filter(F.lit(choices > 1) & (F.col("count") > max_segments)), "crowded"
    )
    if skewed_anchors.isEmpty():
        ranges = _sort_suffixes(segments, window)
    else:
        flagged = materialize(
            lookup_join(segments, skewed_anchors, "anchor"), "segments", _TEXT_CODEC
        )
        next_choices = math.ceil(choices / _SEGMENT_SHRINK_FACTOR)
        skewed_segments = flagged.filter("count IS NOT NULL").select(
            "key", "bytes", "copies"
        )
        ranges = _sort_suffixes(flagged.filter("count IS NULL"), window)
        ranges = ranges.unionByName(
            _find_repeated_ranges(skewed_segments, window, next_choices, max_segments)
        )
    segment_ranges = materialize(ranges.withColumnRenamed("key", "segment"), "found")
    return lookup_join(
        occurrences.select("key", "offset", "segment"),
        segment_ranges,
        "segment",
        "inner",
    ).selectExpr("key", "offset + start AS start", "offset + end AS end")


def _find_shared_segments(strings: DataFrame, window: int, choices: int) -> DataFrame:
    """Return (key, copies, anchor, offset, bytes, segment) for segments whose anchor is not unique.

    Periodic text can repeat a window inside one segment, so such a segment's `weight` includes an extra
    occurrence.
    """
    schema = "key binary, anchor long, offset int, size int, weight long"
    spans = strings.mapInArrow(
        partial(_split_into_segments, window=window, choices=choices), schema
    )
    spans = materialize(spans, "cuts")
    anchor_weights = spans.groupBy("anchor").agg(F.sum("weight").alias("weight"))
    shared_anchors = materialize(
        anchor_weights.filter("weight > 1").select("anchor"), "anchors"
    )
    candidate_spans = (
        lookup_join(spans, shared_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("anchor", "offset", "size")).alias("wanted"))
    )
    return (
        strings.join(materialize(candidate_spans, "wanted"), "key")
        .mapInArrow(
            _fetch_segments,
            "key binary, copies long, anchor long, offset int, bytes binary",
        )
        .withColumn("segment", content_key(F.col("bytes")))
    )


def _sort_suffixes(segments: DataFrame, window: int) -> DataFrame:
    partitioned = segments.select("anchor", "key", "bytes", "copies").repartition(
        "anchor"
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        lambda batches: (
            _find_block_repeats(block, window) for block in _rebatch_by_anchor(batches)
        ),
        "key binary, start long, end long",
    )


def _split_into_segments(batches: Batches, window: int, choices: int) -> Batches:
    for batch in split_batches(batches, "bytes"):
        parts = []
        for row, value in enumerate(batch["bytes"].to_pylist()):
            data = np.frombuffer(value, np.uint8)
            for start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
                chunk = data[start : start + _WINDOWS_PER_STEP + window - 1]
                anchor, offset, size, anchor_recurs = _compute_segments(
                    chunk, window, choices
                )
                parts.append(
                    (
                        np.full(len(anchor), row),
                        anchor,
                        offset + start,
                        size,
                        anchor_recurs,
                    )
                )
        if parts:
            row, anchor, offset, size, anchor_recurs = map(np.concatenate, zip(*parts))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row),
                    "anchor": anchor.view(np.int64),
                    "offset": offset.astype(np.int32),
                    "size": size.astype(np.int32),
                    "weight": batch["copies"].to_numpy()[row] + anchor_recurs,
                }
            )


def _compute_segments(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, offset and size, and whether the anchor recurs within `data`."""
    hashes = data.astype(np.uint64)
    for step in _doubling_shifts(window - choices + 1):
        hashes = (hashes[:-step] * _ODD_MULTIPLIER + hashes[step:]) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    anchors = hashes
    for step in _doubling_shifts(choices):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    starts = run_starts(anchors)
    segments_per_run = -(-np.diff(starts, append=len(anchors)) // choices)
    starts = np.repeat(starts, segments_per_run) + choices * positions_within_groups(
        segments_per_run
    )
    segment_anchors = anchors[starts]
    candidates = np.sort(hashes[hashes <= segment_anchors.max()])
    recurs = (
        np.searchsorted(candidates, segment_anchors, "right")
        - np.searchsorted(candidates, segment_anchors)
        > 1
    )
    return (
        segment_anchors,
        starts,
        np.diff(starts, append=len(anchors)) + window - 1,
        recurs,
    )


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to `length` by doubling; the last step may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


def _fetch_segments(batches: Batches) -> Batches:
    for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
        strings = batch["bytes"].to_pylist()
        rows = pc.list_parent_indices(batch["wanted"])
        anchor, offset, size = batch["wanted"].flatten().flatten()
        spans = zip(rows.to_pylist(), offset.to_pylist(), size.to_pylist())
        segments = pa.array(
            (strings[row][start : start + length] for row, start, length in spans),
            pa.binary(),
        )
        key = batch["key"].take(rows)
        copies = batch["copies"].take(rows)
        yield pa.record_batch(
            {
                "key": key,
                "copies": copies,
                "anchor": anchor,
                "offset": offset,
                "bytes": segments,
            }
        )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch rows sorted by anchor into small blocks, keeping each anchor's rows in one block."""
    pending = []
    for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
        last_anchor_start = int(run_starts(batch["anchor"].to_numpy())[-1])
        if last_anchor_start:
            yield pa.concat_batches([*pending, batch[:last_anchor_start]])
            pending = []
        pending.append(batch[last_anchor_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_block_repeats(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges covered by repeated windows in each segment."""
    sizes = pc.binary_length(block["bytes"]).to_numpy().astype(np.int64)
    pointers = SuffixBuckets(b"".join(block["bytes"].to_pylist()), window).pointers
    # Windows that cross into the next segment are invalid, so exclude them from the bucket counts.
    n_windows = sizes - window + 1
    row = np.repeat(np.arange(len(sizes)), n_windows)
    offset = positions_within_groups(n_windows)
    position = (np.cumsum(sizes) - sizes)[row] + offset
    bucket = pointers[position]
    repeated = np.bincount(bucket, block["copies"].to_numpy()[row])[bucket] > 1
    row = row[repeated]
    offset = offset[repeated]
    position = position[repeated]
    starts = run_starts(position + row - np.arange(len(row)))
    end = offset[starts] + np.diff(starts, append=len(row)) + window - 1
    return pa.record_batch(
        {"key": block["key"].take(row[starts]), "start": offset[starts], "end": end}
    )


def _remove_ranges(
    data: bytes, ranges: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    removed, kept, cursor = [], [], 0
    for start, end in sorted(ranges or []):
        if removed and start <= cursor:
            start = removed.pop()[0]
        else:
            kept.append(data[cursor:start])
        cursor = max(cursor, end)
        removed.append((start, cursor))
    return removed, b"".join([*kept, data[cursor:]])
