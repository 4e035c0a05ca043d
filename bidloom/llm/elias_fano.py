"""Elias-Fano encoding of non-decreasing sequences, with random access through `select`.

Based on Vigna, "Quasi-succinct indices" (2013). Each number's low bits are stored verbatim. Its high
part sets bit `high + index` of a bit vector, so the position of the i-th set bit minus i recovers it.
Encoding n numbers up to u takes at most about 2 + log2(u / n) bits each, within a bit or two of the
theoretical minimum. A directory stores the number of set bits before each block of the vector, so a
lookup reads only one block.

    count u32 | blocks u32 | low width u32 | directory u32[blocks] | bit vector | low bits
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<III"
_BLOCK_BYTES = 64
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BITS.sum(axis=1, dtype=np.int16)
# Position of the k-th set bit in each byte value.
_BYTE_SELECT_TABLE = np.argsort(1 - _BITS, axis=1, kind="stable")


def encode(numbers: np.ndarray) -> bytes:
    """Encode a non-decreasing, possibly empty sequence of unsigned integers of up to 64 bits."""
    numbers = numbers.astype(np.uint64)
    if (numbers[1:] < numbers[:-1]).any():
        raise ValueError("the numbers must not decrease")
    count = len(numbers)
    max_value = int(numbers.max(initial=0))
    low_width = max(0, (max_value // max(count, 1)).bit_length() - 1)
    low_bits = np.empty((count, low_width), np.uint8)
    for bit in range(low_width):
        low_bits[:, bit] = numbers >> bit & 1

    set_positions = (numbers >> low_width).astype(np.int64) + np.arange(count)
    block_starts = np.arange(0, (max_value >> low_width) + count, 8 * _BLOCK_BYTES)
    high_bits = np.zeros(len(block_starts) * 8 * _BLOCK_BYTES, np.uint8)
    high_bits[set_positions] = 1
    directory = np.searchsorted(set_positions, block_starts).astype("<u4")
    packed = (np.packbits(bits, bitorder="little") for bits in (high_bits, low_bits))
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, count, len(directory), low_width),
            directory,
            *packed,
        ]
    )


class EliasFano:
    """A view of the encoded sequence starting at `offset` in a buffer. Values are decoded on demand."""

    def __init__(self, buffer, offset: int = 0) -> None:
        self._count, num_blocks, self._width = struct.unpack_from(
            _HEADER_FORMAT, buffer, offset
        )
        self.end = offset + struct.calcsize(_HEADER_FORMAT)
        self._directory = self._read(buffer, "<u4", num_blocks)
        self._vector = self._read(buffer, "u1", num_blocks * _BLOCK_BYTES).reshape(
            num_blocks, _BLOCK_BYTES
        )
        self._low_bytes = self._read(buffer, "u1", -(-self._count * self._width // 8))

    def __len__(self) -> int:
        return self._count

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        if ((indexes < 0) | (indexes >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} numbers")
        numbers = (self._position_of_one(indexes) - indexes).astype(
            np.uint64
        ) << self._width
        for bit in range(self._width):
            byte_index, bit_offset = np.divmod(indexes * self._width + bit, 8)
            numbers |= (
                _BITS[self._low_bytes[byte_index], bit_offset].astype(np.uint64) << bit
            )
        return numbers

    def rank(self, bounds: np.ndarray) -> np.ndarray:
        """Count the values less than or equal to each unsigned bound, using binary search."""
        bounds, counts = bounds.astype(np.uint64), np.zeros(len(bounds), np.int64)
        for bit in reversed(range(self._count.bit_length())):
            candidate_counts = np.minimum(counts + (1 << bit), self._count)
            counts = np.where(
                self.select(candidate_counts - 1) <= bounds, candidate_counts, counts
            )
        return counts

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self._directory, ranks.astype(np.uint32), "right") - 1
        data = self._vector[block]
        local_rank = ranks - self._directory[block]
        popcounts = _BYTE_POPCOUNT[data]
        is_before = popcounts.cumsum(axis=1) <= local_rank[:, None]
        byte = is_before.sum(axis=1)
        bit = _BYTE_SELECT_TABLE[
            data[np.arange(len(byte)), byte],
            local_rank - (popcounts * is_before).sum(axis=1),
        ]
        return 8 * (block * _BLOCK_BYTES + byte) + bit

    def _read(self, buffer, dtype: str, count: int) -> np.ndarray:
        values = np.frombuffer(buffer, dtype, count, self.end)
        self.end += values.nbytes
        return values
