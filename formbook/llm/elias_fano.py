"""Elias-Fano coding: ``n`` sorted integers below ``u`` in about ``2 + log2(u / n)`` bits each, with random access.

The low bits of all values are bit-packed. The high part of value ``i`` sets bit ``high + i`` of a bit vector, so it
is recovered as the position of the ``i``-th set bit minus ``i``. A cumulative popcount before each block of that
vector lets `select` seek directly to the right block.
"""

import struct
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 64
HEADER = "<IIB"
"""Header format: value count, block count and number of low bits per value."""

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BYTE_BITS.sum(axis=1, dtype=np.int16)
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    ones_before_block: np.ndarray
    high_blocks: np.ndarray
    low_bytes: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned 64-bit integers sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be in rising order")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)[:, :low_width]
        n_blocks = ((max_value >> low_width) + count) // (8 * BLOCK_BYTES) + 1
        high_bits = np.zeros(n_blocks * 8 * BLOCK_BYTES, np.uint8)
        high_bits[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = 1
        high_blocks = np.packbits(high_bits, bitorder="little").reshape(
            n_blocks, BLOCK_BYTES
        )
        popcounts = _BYTE_POPCOUNT[high_blocks].sum(axis=1)
        ones_before_block = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(
            count,
            low_width,
            ones_before_block,
            high_blocks,
            np.packbits(low_bits, bitorder="little"),
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialise the sequence at `offset` and return it with its end offset."""
        count, n_blocks, low_width = struct.unpack_from(HEADER, data, offset)
        offset += struct.calcsize(HEADER)
        arrays = []
        for dtype, length in (
            ("<u4", n_blocks),
            ("u1", n_blocks * BLOCK_BYTES),
            ("u1", (count * low_width + 7) // 8),
        ):
            arrays.append(np.frombuffer(data, dtype, length, offset))
            offset += arrays[-1].nbytes
        return (
            cls(
                count,
                low_width,
                arrays[0],
                arrays[1].reshape(n_blocks, BLOCK_BYTES),
                arrays[2],
            ),
            offset,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER, self.count, len(self.high_blocks), self.low_width)
        return (
            header
            + self.ones_before_block.tobytes()
            + self.high_blocks.tobytes()
            + self.low_bytes.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        high = (self._position_of_one(indices) - indices).astype(np.uint64)
        shifts = np.arange(self.low_width)
        bit_offsets = indices[:, None] * self.low_width + shifts
        low = (
            ((self.low_bytes[bit_offsets >> 3] >> (bit_offsets & 7) & 1) << shifts)
            .sum(axis=1)
            .astype(np.uint64)
        )
        return high << np.uint64(self.low_width) | low

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        block_indices = (
            np.searchsorted(self.ones_before_block, ranks.astype("<u4"), "right") - 1
        )
        rank_in_block = ranks - self.ones_before_block[block_indices]
        cum_popcounts = np.cumsum(
            _BYTE_POPCOUNT[self.high_blocks[block_indices]], axis=1, dtype=np.int16
        )
        byte_indices = np.argmax(cum_popcounts > rank_in_block[:, None], axis=1)
        byte_values = self.high_blocks[block_indices, byte_indices]
        rank_in_byte = (
            rank_in_block
            - cum_popcounts[np.arange(len(ranks)), byte_indices]
            + _BYTE_POPCOUNT[byte_values]
        )
        return (
            8 * (block_indices * BLOCK_BYTES + byte_indices)
            + _SET_BIT_POSITIONS[byte_values, rank_in_byte]
        )
