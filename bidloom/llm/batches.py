"""Helpers for processing Arrow batches in Python tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each text. `values` has one entry per distinct word."""
        word_counts = np.diff(self.bounds)
        sums = np.add.reduceat(np.append(values[self.codes], 0), self.bounds[:-1])
        return np.where(word_counts > 0, sums, 0)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    empty_indices = (
        pc.indices_nonzero(pc.invert(is_nonempty)).to_numpy().astype(np.int64)
    )
    offsets = word_lists.offsets.to_numpy()
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def byte_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of roughly `target_bytes` each, to bound memory use during processing."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    return run_slices((np.cumsum(lengths) - lengths) // target_bytes)


def split_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds at most roughly `target_bytes` of data in `column`."""
    for batch in batches:
        for row_slice in byte_slices(batch[column], target_bytes):
            yield batch[row_slice]
        release_freed_memory()


def release_freed_memory() -> None:
    """Release unused memory from the Arrow pool and the C allocator to the OS.

    Spark reuses Python workers, so memory retained by one step would add to the next step's peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    )


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def make_text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` per row with the text and any additional column values."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        chunks = [
            pa.array(
                map(func, *(column[row_slice].to_pylist() for column in columns)),
                arrow_type,
            )
            for row_slice in byte_slices(columns[0])
        ]
        release_freed_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)
