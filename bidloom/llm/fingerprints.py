"""Rabin-Karp fingerprints of the word n-grams in a block of text, stored as packed arrays.

*Normalised* text has A-Z lowercased, a single space between the words of a segment, and a line feed
in place of each phrase delimiter. A phrase is then a contiguous byte range.

An *entry* represents identical n-grams within one block: their fingerprint, the offset of one
occurrence, and their count. Entries are packed into three binary columns of unsigned 32-bit integers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bidloom.llm.batches import Batches, positions_within_groups, run_starts, run_slices
from bidloom.llm.buffers import from_buffer, to_buffer

ENTRY_SCHEMA = "words int, bucket long, block long, fingerprints binary, places binary, counts binary"

_LIST_COLUMNS = ("fingerprints", "places", "counts")
_SPACE, _BREAK = b" \n"
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = np.frombuffer(
    bytes.maketrans(
        b"\t" + _PHRASE_DELIMITERS, b" " + b"\n" * len(_PHRASE_DELIMITERS)
    ).lower(),
    "u1",
)


def normalise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised texts and their word counts. Each input text must end with a line feed."""
    data, bounds = to_buffer(texts)
    normalised = _NORMALISATION_TABLE[data]
    extra_spaces = np.flatnonzero(
        (normalised[1:] == _SPACE) & (normalised[:-1] == _SPACE)
    )
    normalised = np.delete(normalised, extra_spaces)
    bounds = bounds - np.searchsorted(extra_spaces, bounds)
    starts, _ = _word_spans(normalised)
    return from_buffer(normalised, bounds), np.diff(np.searchsorted(starts, bounds))


class PolynomialHasher:
    """Hashes any byte range in constant time, using prefix sums modulo 2 ** 64."""

    def __init__(self, base: int) -> None:
        self._factors = base, pow(base, -1, 2**64)
        self._powers = self._inverses = self._sums = np.empty(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Compute the prefix sums for `data`, replacing those of the previous buffer."""
        if len(data) > len(self._powers):
            self._powers, self._inverses = (
                np.full(len(data), n, np.uint64).cumprod() for n in self._factors
            )
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(self._powers[: len(data)], data, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range as the sum of byte * base ** n, where n is the 1-based position in the range."""
        return (
            (self._sums[ends] - self._sums[starts])
            * self._inverses[starts]
            * np.uint64(self._factors[0])
        )


def hash_ngrams(batches: Batches, longest: int, buckets: int, base: int) -> Batches:
    """Yield entries for all n-grams of up to `longest` words in (block, offset, lang, text) rows."""
    hasher = PolynomialHasher(base)
    for batch in batches:
        for block_slice in run_slices(batch["block"].to_numpy()):
            yield from _build_block_entries(
                batch[block_slice], hasher, longest, buckets
            )


def filter_frequent_entries(batches: Batches, least: int, step_bytes: int) -> Batches:
    """Yield the entries in one bucket whose fingerprint has a total count of `least` or more.

    Entries are emitted as soon as their fingerprint is known to be frequent, so fewer than `least`
    remain buffered per fingerprint, regardless of how many blocks contain it.
    """
    frequent = np.empty(0, np.uint32)
    pending = []
    buffered_bytes = 0
    flush_threshold = step_bytes
    for batch in batches:
        pending.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_threshold:
            entries = pa.concat_batches(pending)
            frequent, is_frequent = _update_frequent_fingerprints(
                entries, frequent, least
            )
            yield _filter_entries(entries, is_frequent)
            pending = [_filter_entries(entries, ~is_frequent)]
            buffered_bytes = 0
            flush_threshold = max(step_bytes, pending[0].nbytes)
    if pending:
        entries = pa.concat_batches(pending)
        yield _filter_entries(
            entries, _update_frequent_fingerprints(entries, frequent, least)[1]
        )


def spell_out(texts: pa.Table, entries: pa.Table) -> pa.Table:
    """Resolve one block's entries to their phrase text, returning (lang, phrase, count)."""
    sorted_texts = texts.sort_by("offset").combine_chunks().to_batches()[0]
    data, bounds = to_buffer(sorted_texts["text"])
    starts, ends = _word_spans(data)
    block_offsets, entry_bounds = to_buffer(entries["places"], np.uint32)
    offsets = block_offsets.astype(np.int64) - sorted_texts["offset"][0].as_py()
    word_counts = np.repeat(entries["words"].to_numpy(), np.diff(entry_bounds))
    sizes = ends[np.searchsorted(starts, offsets) + word_counts - 1] - offsets
    phrases = from_buffer(
        data[np.repeat(offsets, sizes) + positions_within_groups(sizes)],
        np.r_[0, sizes.cumsum()],
    )
    return pa.table(
        {
            "lang": sorted_texts["lang"].take(
                np.searchsorted(bounds, offsets, "right") - 1
            ),
            "phrase": phrases.cast(pa.string()),
            "count": to_buffer(entries["counts"], np.uint32)[0].astype(np.int64),
        }
    )


def _build_block_entries(
    texts: pa.RecordBatch, hasher: PolynomialHasher, longest: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    data, bounds = to_buffer(texts["text"])
    starts, ends = _word_spans(data)
    hasher.load(data)
    row_ids = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    block_offsets = starts + (texts["offset"].to_numpy() - bounds[:-1])[row_ids]
    langs = texts["lang"].dictionary_encode()
    lang_ids = langs.indices.to_numpy()[row_ids]
    salts = np.array(
        [zlib.crc32(name.encode()) << 32 for name in langs.dictionary.to_pylist()],
        np.uint64,
    )
    words = from_buffer(
        data[(data != _SPACE) & (data != _BREAK)], np.r_[0, (ends - starts).cumsum()]
    )
    word_ids = (
        words.dictionary_encode().indices.to_numpy().astype(np.int64) * len(salts)
        + lang_ids
    )
    has_next_word = (data[ends] == _SPACE) & (ends + 1 == np.roll(starts, -1))

    ngram_starts = np.arange(len(starts))
    for n in range(1, longest + 1):
        hashes = (
            hasher.between(starts[ngram_starts], ends[ngram_starts + n - 1])
            ^ salts[lang_ids[ngram_starts]]
        )
        order = np.argsort(hashes)
        hashes = hashes[order]
        sorted_starts = ngram_starts[order]
        # Merge adjacent n-grams by their words, so a hash collision never puts two phrases in one entry.
        is_group_start = np.zeros(len(sorted_starts), bool)
        for position in range(n):
            is_group_start[run_starts(word_ids[sorted_starts + position])] = True
        group_starts = np.flatnonzero(is_group_start)
        high_bits = hashes[group_starts] >> 32
        bucket_ids = (high_bits * buckets >> 32).astype(np.int64)
        columns = (
            hashes[group_starts] ^ high_bits,
            block_offsets[sorted_starts[group_starts]],
            np.diff(group_starts, append=len(sorted_starts)),
        )
        bucket_bounds = np.append(run_starts(bucket_ids), len(bucket_ids))
        yield pa.record_batch(
            {
                "words": np.full(len(bucket_bounds) - 1, n, np.int32),
                "bucket": bucket_ids[bucket_bounds[:-1]],
                "block": pa.repeat(texts["block"][0], len(bucket_bounds) - 1),
                **{
                    name: from_buffer(values.astype(np.uint32), bucket_bounds)
                    for name, values in zip(_LIST_COLUMNS, columns)
                },
            }
        )
        ngram_starts = ngram_starts[has_next_word[ngram_starts + n - 1]]


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(
        np.diff((data != _SPACE) & (data != _BREAK), prepend=False)
    )
    return boundaries[::2].copy(), boundaries[1::2].copy()


def _update_frequent_fingerprints(
    batch: pa.RecordBatch, frequent: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `frequent` updated from this batch, and a mask of the entries with a frequent fingerprint."""
    encoded = pa.array(
        to_buffer(batch["fingerprints"], np.uint32)[0]
    ).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    totals = np.bincount(indices, to_buffer(batch["counts"], np.uint32)[0])
    is_frequent = (totals >= least) | np.isin(distinct, frequent)
    return np.union1d(frequent, distinct[is_frequent]), is_frequent[indices]


def _filter_entries(batch: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(mask)
    bounds = np.searchsorted(indices, to_buffer(batch["places"], np.uint32)[1])
    columns = {
        name: from_buffer(to_buffer(batch[name], np.uint32)[0][indices], bounds)
        for name in _LIST_COLUMNS
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns)) | columns
    ).filter(np.diff(bounds) > 0)
