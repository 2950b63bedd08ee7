"""64-bit SimHash fingerprints of word windows, and an index for Hamming radius search.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np

from gasboard.llm.arrays import concat_ranges


def fingerprints(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash as the bitwise majority of its word ``hashes``."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, dtype=np.int32, out=prefix_sums[1:])
    thresholds = ((stops - starts) // 2).astype(np.int32)
    bit_counts = prefix_sums.take(stops, axis=0) - prefix_sums.take(starts, axis=0)
    return np.packbits(bit_counts > thresholds[:, None]).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints of the same size class within ``radius`` bits of a query.

    The 64 bits are split into ``n_blocks`` blocks. Two fingerprints within the radius differ by at
    most ``radius // n_blocks`` bits in at least one block, so each block is indexed under every
    variant with up to that many bit flips.
    """

    def __init__(
        self, simhashes: np.ndarray, sizes: np.ndarray, radius: int, n_blocks: int
    ):
        if not 3 <= n_blocks <= 64:
            raise ValueError("n_blocks must be between 3 and 64")
        self._stored, self._radius = simhashes, radius
        self._blocks = list(
            pairwise(64 * block // n_blocks for block in range(n_blocks + 1))
        )
        variants = []
        for keys, (low, high) in zip(self._keys(simhashes, sizes), self._blocks):
            flip_masks = [
                sum(1 << bit for bit in flipped_bits)
                for n_flips in range(radius // n_blocks + 1)
                for flipped_bits in combinations(range(high - low), n_flips)
            ]
            variants.append(keys[:, None] ^ np.array(flip_masks))
        variants = np.hstack(variants)
        order = np.argsort(variants, axis=None)
        self._sorted_keys = variants.ravel()[order]
        self._entries = (order // variants.shape[1]).astype(np.int32)

    def _keys(self, simhashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        return [
            sizes << 32
            | low << 24
            | (simhashes >> low & (1 << high - low) - 1).view(np.int64)
            for low, high in self._blocks
        ]

    def near(
        self, queries: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all matches, by ascending Hamming distance."""
        pairs = []
        for keys in self._keys(queries, sizes):
            starts = np.searchsorted(self._sorted_keys, keys)
            counts = np.searchsorted(self._sorted_keys, keys, "right") - starts
            query_indices = np.repeat(np.arange(len(queries)), counts)
            entries = self._entries[concat_ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[query_indices] ^ self._stored[entries])
                <= self._radius
            )
            pairs.append(
                query_indices[is_match] * len(self._stored) + entries[is_match]
            )
        query_indices, entries = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._stored)
        )
        distances = np.bitwise_count(queries[query_indices] ^ self._stored[entries])
        order = np.argsort(distances, kind="stable")
        return query_indices[order], entries[order]
