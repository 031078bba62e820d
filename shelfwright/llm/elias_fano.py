"""Elias-Fano encoding: store n sorted integers below u in about 2 + log2(u / n) bits each."""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

# Block size of the select directory, which stores the number of set bits before each block.
BLOCK_BYTES = 32

# Header fields: value count, low bits per value, block count.
_HEADER_FORMAT = "<III"


class EliasFano(NamedTuple):
    """A compressed sequence of ascending unsigned 64-bit integers with random access.

    The low bits of the values are packed contiguously. For value ``i`` with high part ``h``, bit
    ``h + i`` of ``blocks`` is set, so ``h`` is recovered by locating the ``i``-th set bit.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty array of ascending values. Duplicates are allowed."""
        values = values.astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must be in ascending order")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low_bit_matrix = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1
        set_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(
            (set_positions[-1] // (8 * BLOCK_BYTES) + 1, 8 * BLOCK_BYTES), bool
        )
        bits.flat[set_positions] = True
        popcounts = bits.sum(axis=1)
        return cls(
            len(values),
            low_bits,
            np.packbits(low_bit_matrix.astype(bool), bitorder="little"),
            np.packbits(bits, axis=1, bitorder="little"),
            (popcounts.cumsum() - popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, block_count = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        directory, blocks, lows = np.split(
            body, [4 * block_count, (4 + BLOCK_BYTES) * block_count]
        )
        return cls(
            count,
            low_bits,
            lows,
            blocks.reshape(-1, BLOCK_BYTES),
            directory.view("<u4"),
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_bits, len(self.blocks)
        )
        return (
            header
            + self.ones_before.tobytes()
            + self.blocks.tobytes()
            + self.lows.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are only {self.count} values")
        block = (
            np.searchsorted(self.ones_before, indices.astype(np.uint32), "right") - 1
        )
        bits = np.unpackbits(self.blocks[block], axis=1, bitorder="little")
        rank = indices - self.ones_before[block]
        offset_in_block = (bits.cumsum(axis=1, dtype=np.int16) > rank[:, None]).argmax(
            axis=1
        )
        high = (8 * BLOCK_BYTES * block + offset_in_block - indices).astype(np.uint64)
        shifts = np.arange(self.low_bits)
        bit_positions = indices[:, None] * self.low_bits + shifts
        low = (
            ((self.lows[bit_positions >> 3] >> (bit_positions & 7)) & 1) << shifts
        ).sum(axis=1)
        return (high << self.low_bits) | low.astype(np.uint64)
