"""Word shingling and HyperMinHash sketches for a batch of texts.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2020). Each shingle is hashed to a
bucket, which stores its minimum hash as a 16-bit register: the leading zero count and the ten
mantissa bits after the first set bit. A register value of 0 marks an empty bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bidloom.llm.batches import (
    TokenizedTexts,
    positions_within_groups,
    run_starts,
    split_words,
)

BUCKETS = 256

_MANTISSA_BITS = 10
_VALUE_BITS = 48
# Maximum probability that a pair at the similarity threshold shares no LSH band.
_MISS_RATE = 1e-5
# Pairs with an estimate up to this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 5


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across batches."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = [*words.distinct.cast(pa.binary()).to_pylist(), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    hashes = np.uint64(0)
    for codes in _shingle_words(words, width):
        hashes = _mix64(hashes ^ word_hashes[codes])
    return _to_shingle_sets(hashes, words, width)


def encode_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free, zero-based ids, valid only within this batch."""
    words = split_words(pc.ascii_lower(texts))
    shingle_ids = np.int64(0)
    for codes in _shingle_words(words, width):
        prefix_keys = pa.array(shingle_ids * (len(words.distinct) + 1) + codes)
        shingle_ids = (
            prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return _to_shingle_sets(shingle_ids, words, width)


def registers(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build a HyperMinHash sketch, one row of registers, for each set of hashes."""
    hashes = np.concatenate(hash_sets)
    row = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    bucket = (hashes >> _VALUE_BITS).astype(np.int64) % BUCKETS
    min_hashes = np.ones(len(hash_sets) * BUCKETS)
    np.minimum.at(
        min_hashes,
        row * BUCKETS + bucket,
        (hashes & (2**_VALUE_BITS - 1) | 1) / 2**_VALUE_BITS,
    )
    fraction, exponent = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int64)
    return (
        ((1 - exponent) << _MANTISSA_BITS | mantissa).astype("<u2").reshape(-1, BUCKETS)
    )


def choose_band_width(similarity: float) -> int:
    """Return the most registers per band that meet `_MISS_RATE` at this similarity, falling back to 1."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= _MISS_RATE),
        default=1,
    )


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return a row of LSH keys for each sketch, one key per band of `width` registers."""
    num_bands = BUCKETS // width
    values = _densify(sketches)[:, : num_bands * width].reshape(-1, width, num_bands)
    keys = _mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for position in range(width):
        keys = _mix64(keys ^ values[:, position])
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to others from matching registers, corrected for chance collisions."""
    matches = ((other_sketches == sketch) & (sketch > 0)).sum(axis=1)
    return (matches - expected_collisions(size, other_sizes)) / np.count_nonzero(
        other_sketches | sketch, axis=1
    )


def jaccard_lower_bound(similarity: float, sketch: np.ndarray) -> float:
    """Return the lowest plausible Jaccard estimate between this sketch and a set with the given similarity."""
    standard_error = np.sqrt(similarity * (1 - similarity) / np.count_nonzero(sketch))
    return similarity - _STANDARD_ERRORS * standard_error - 1 / BUCKETS


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions from rounding, for disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. For each leading zero count, this
    integrates the product of the two densities and multiplies it by the width of one mantissa step.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    survival = np.exp(-(rate + other_rates) * lower_bounds)
    overlap = rate * other_rates / (rate + other_rates) * survival * (1 - survival)
    return BUCKETS * (overlap * lower_bounds).sum(axis=1) / 2**_MANTISSA_BITS


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed pseudorandom probe sequence.

    Short texts would otherwise match on their empty buckets. See Shrivastava, "Optimal densification
    for fast and accurate minwise hashing" (2017).
    """
    probe_order = np.argsort(
        _mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=0
    )
    values = sketches | np.arange(BUCKETS, dtype=np.uint64) << 16
    row, bucket = np.nonzero((sketches == 0) & sketches.any(axis=1, keepdims=True))
    for probes in probe_order:
        source_bucket = probes[bucket]
        is_filled = sketches[row, source_bucket] > 0
        values[row[is_filled], bucket[is_filled]] = values[
            row[is_filled], source_bucket[is_filled]
        ]
        row, bucket = row[~is_filled], bucket[~is_filled]
    return values


def _shingle_counts(words: TokenizedTexts, width: int) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    return np.maximum(word_counts - width + 1, np.sign(word_counts))


def _shingle_words(words: TokenizedTexts, width: int) -> Iterator[np.ndarray]:
    """Yield the word codes at each shingle position, padding texts shorter than `width` with a sentinel."""
    counts = _shingle_counts(words, width)
    starts = np.repeat(words.bounds[:-1], counts) + positions_within_groups(counts)
    word_counts = np.repeat(np.diff(words.bounds), counts)
    for position in range(width):
        yield np.where(
            position < word_counts,
            words.codes.take(starts + position, mode="clip"),
            len(words.distinct),
        )


def _to_shingle_sets(
    shingles: np.ndarray, words: TokenizedTexts, width: int
) -> list[np.ndarray]:
    bounds = [0, *np.cumsum(_shingle_counts(words, width)).tolist()]
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in pairwise(bounds))
    return [values[run_starts(values)] for values in sorted_shingles]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
