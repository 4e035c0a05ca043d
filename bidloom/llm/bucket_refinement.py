"""Suffix sorting by bucket-pointer refinement, for one block of text inside a task.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007). All
buckets at the same depth are refined together, so the sort can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from bidloom.llm.batches import run_starts

_GRAM_BYTES = 8


class SuffixBuckets:
    """The suffixes of `data`, sorted by their first `depth` bytes.

    `suffixes` is the suffix array. `pointers[i]` identifies the bucket of suffix `i` by the bucket's
    end index in that array, so pointers sort in the same order as their suffixes. Two suffixes of at
    least `depth` bytes share a pointer if and only if their first `depth` bytes are equal.
    """

    def __init__(self, data: bytes, depth: int) -> None:
        size = len(data)
        prefix_len = min(depth, _GRAM_BYTES)
        self.depth = depth
        self.suffixes = np.arange(size)
        # Offsets past the end keep pointer 0, which sorts before every bucket.
        self.pointers = np.zeros(size + depth, np.int64)
        windows = np.ndarray(size, ">u8", data + bytes(_GRAM_BYTES), strides=1)
        prefixes = windows >> np.uint64(8 * (_GRAM_BYTES - prefix_len))
        self._refine(self._split(np.arange(size), prefixes), prefix_len)

    def _refine(self, indices: np.ndarray, sorted_depth: int) -> None:
        """Sort unresolved buckets by the bucket pointer at a later offset in each suffix.

        The pointers were just updated and already encode `sorted_depth` bytes each, so every
        recursion level doubles the depth without rereading the text.
        """
        offset = min(sorted_depth, self.depth - sorted_depth)
        if offset and len(indices):
            suffixes = self.suffixes[indices]
            keys = self.pointers[suffixes] << 32 | self.pointers[suffixes + offset]
            self._refine(self._split(indices, keys), sorted_depth + offset)

    def _split(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create one bucket per distinct key, update the pointers, and return the indices still tied."""
        order = np.argsort(keys)
        suffixes = self.suffixes[indices][order]
        starts = run_starts(keys[order])
        sizes = np.diff(starts, append=len(keys))
        self.suffixes[indices] = suffixes
        self.pointers[suffixes] = np.repeat(indices[starts] + sizes, sizes)
        return indices[np.repeat(sizes > 1, sizes)]
