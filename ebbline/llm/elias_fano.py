"""Elias-Fano encoding of non-decreasing integer sequences.

n values below u take about 2 + log2(u / n) bits each. The low bits of each value are stored
verbatim. The high bits are stored in unary: the value at index i sets bit ``high + i`` of a bit
vector, so they can be recovered from the position of the i-th set bit, ``select(i)``.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Header fields: value count, low bits per value, bit vector block count.
_HEADER_FORMAT = "<IBI"
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence that supports random access without full decoding.

    Attributes:
        lows: The packed low bits of all values.
        highs: The bit vector, one row of 64-bit words per block.
        directory: 32-bit counts of the set bits before each block; 1/16 the size of ``highs``.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-decreasing unsigned 64-bit values; duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not fall")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max(0, (max_value // max(count, 1)).bit_length() - 1)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        lows = _pack_bits(_unpack_bits(value_bytes)[:, :low_bits])

        num_blocks = ((max_value >> low_bits) + count) // _BLOCK_BITS + 1
        bit_vector = np.zeros(num_blocks * _BLOCK_BITS, bool)
        bit_vector[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        highs = _pack_bits(bit_vector).view("<u8").reshape(num_blocks, _BLOCK_WORDS)
        popcounts = np.bitwise_count(highs).sum(axis=1)
        return cls(
            count,
            low_bits,
            lows,
            highs,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of ``to_bytes``, leaving the stream positioned just after it."""
        count, low_bits, num_blocks = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )

        def read_array(dtype: str, size: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(size * np.dtype(dtype).itemsize), dtype, size
            )

        lows = read_array("u1", (count * low_bits + 7) // 8)
        highs = read_array("<u8", num_blocks * _BLOCK_WORDS).reshape(
            num_blocks, _BLOCK_WORDS
        )
        return cls(count, low_bits, lows, highs, read_array("<u4", num_blocks))

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and directory in little-endian byte order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header
            + self.lows.tobytes()
            + self.highs.tobytes()
            + self.directory.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        values = (self.select(indices) - indices).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            byte_indices, shifts = np.divmod(indices * self.low_bits + bit, 8)
            values |= ((self.lows[byte_indices] >> shifts) & 1).astype(np.uint64) << bit
        return values

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit at each rank, searching by block, word, then bit."""
        block_indices = np.searchsorted(self.directory, ranks, "right") - 1
        word_indices, ranks = _locate_set_bits(
            np.bitwise_count(self.highs[block_indices]),
            ranks - self.directory[block_indices],
        )
        bit_indices, _ = _locate_set_bits(
            _unpack_bits(
                self.highs[block_indices, word_indices].view(np.uint8).reshape(-1, 8)
            ),
            ranks,
        )
        return block_indices * _BLOCK_BITS + word_indices * 64 + bit_indices


def _locate_set_bits(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column with the set bit of the given rank, and its local rank."""
    before_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return before_target.sum(axis=1), ranks - (popcounts * before_target).sum(
        axis=1, dtype=np.int64
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(rows: np.ndarray) -> np.ndarray:
    return np.unpackbits(rows, axis=1, bitorder="little")
