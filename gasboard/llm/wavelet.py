"""Wavelet matrix: an integer sequence stored as bit planes that support rank and select queries.

Plane 0 holds the most significant bit of every symbol. Each subsequent plane holds the next bit,
with the symbols stably sorted by the previous bit. See Claude, Navarro and Ordóñez, "The wavelet
matrix", Information Systems 47 (2015).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gasboard.llm.arrays import sizes_to_offsets

# Bits per block. Each plane stores one cumulative popcount per block.
BLOCK_BITS = 512

# Symbols reordered per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed in little-endian bit order and padded to at least ``size + 1`` bits."""

    packed: np.ndarray
    size: int

    @staticmethod
    def n_bytes(size: int) -> int:
        return (size // BLOCK_BITS + 1) * BLOCK_BITS // 8

    @cached_property
    def _blocks(self) -> np.ndarray:
        return self.packed.view("<u8").reshape(-1, BLOCK_BITS // 64)

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return sizes_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def n_zeros(self) -> int:
        return self.size - int(self._ones_before_block[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_idx, bit_offsets = np.divmod(positions, BLOCK_BITS)
        n_bits = np.clip(bit_offsets[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64)
        words = np.where(
            n_bits, self._blocks[block_idx] << (-n_bits % 64).astype(np.uint64), 0
        )
        ones = self._ones_before_block[block_idx] + np.bitwise_count(words).sum(
            1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self._ones_before_block
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit, positions: np.ndarray) -> np.ndarray:
        """Map positions that hold ``bit`` to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.n_zeros


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of values, each encoded as its index in ``alphabet``.

    The alphabet contains only the values that occur, by descending frequency. This needs fewer
    planes and keeps the upper ones sparse, so they compress well.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a non-empty array of small non-negative integers."""
        chunks = [
            values[start : start + _CHUNK_SIZE]
            for start in range(0, len(values), _CHUNK_SIZE)
        ]
        n_values = int(values.max()) + 1
        counts = sum(np.bincount(chunk, minlength=n_values) for chunk in chunks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        value_to_code = np.zeros(n_values, np.min_scalar_type(len(alphabet)))
        value_to_code[alphabet] = np.arange(len(alphabet))
        codes = np.concatenate([value_to_code.take(chunk) for chunk in chunks])

        planes = []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            packed = np.zeros(BitPlane.n_bytes(len(codes)), np.uint8)
            zeros = []
            ones = []
            for start in range(0, len(codes), _CHUNK_SIZE):
                chunk = codes[start : start + _CHUNK_SIZE]
                bits = chunk & (1 << shift) != 0
                packed_chunk = np.packbits(bits, bitorder="little")
                packed[start // 8 :][: len(packed_chunk)] = packed_chunk
                zeros.append(chunk.take(np.flatnonzero(~bits)))
                ones.append(chunk.take(np.flatnonzero(bits)))
            planes.append(BitPlane(packed, len(codes)))
            np.concatenate(zeros + ones, out=codes)
        return cls(alphabet.astype("<u4"), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts, starting from the last plane."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        starts = range(0, len(self), _CHUNK_SIZE)
        for shift, plane in enumerate(reversed(self.planes)):
            buckets = [
                codes[: plane.n_zeros].copy(),
                codes[plane.n_zeros :] | (1 << shift),
            ]
            for start in starts:
                chunk = codes[start : start + _CHUNK_SIZE]
                bits = np.unpackbits(
                    plane.packed[start // 8 :], 0, len(chunk), "little"
                )
                for bit, bucket in enumerate(buckets):
                    positions = np.flatnonzero(bits == bit)
                    chunk[positions], buckets[bit] = (
                        bucket[: len(positions)],
                        bucket[len(positions) :],
                    )
        values = np.empty(len(self), self.alphabet.dtype)
        for start in starts:
            values[start : start + _CHUNK_SIZE] = self.alphabet.take(
                codes[start : start + _CHUNK_SIZE]
            )
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions`` without decoding the full sequence."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            codes = codes << 1 | bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def _path(self, value: int) -> list[tuple[BitPlane, int]]:
        """Return the ``(plane, bit)`` pairs that encode ``value``; empty if it never occurs."""
        return [
            (plane, code >> (len(self.planes) - level) & 1)
            for code in np.flatnonzero(self.alphabet == value).tolist()
            for level, plane in enumerate(self.planes, 1)
        ]

    def _sorted_range(self, value: int, stop: int) -> range:
        path = self._path(value)
        bounds = np.array([0, stop if path else 0])
        for plane, bit in path:
            bounds = plane.descend(bit, bounds)
        return range(*bounds)

    def rank(self, value: int, stop: int) -> int:
        """Count the occurrences of ``value`` before position ``stop``."""
        return len(self._sorted_range(value, stop))

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``value`` with the given zero-based ranks."""
        positions = self._sorted_range(value, len(self)).start + ranks
        for plane, bit in reversed(self._path(value)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions
