"""Compute shingle sets, b-bit MinHash signatures and join keys for a multi-index Hamming join."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import mix64, sizes_to_offsets, concat_ranges, reduce_rows
from gasboard.llm.texts import NON_WHITESPACE, hash_ngrams, split_words

# Signatures keep the lowest b = 16 bits of each MinHash value.
SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashScheme:
    """Hashing and indexing scheme for signatures of ``n_chunks * chunk_size`` symbols.

    Two sets differ in a symbol with probability one minus their Jaccard similarity. If the Hamming
    distance between their signatures is at most ``radius``, then by the pigeonhole principle some
    chunk has at most ``chunk_errors`` mismatches. With the defaults, the radius is 47 of 120.
    The false negative rate is 2 in 10,000 at similarity 0.75, and under 1 in a million at 0.8.
    Pairs at similarity 0.5 fall within the radius 1% of the time.
    """

    shingle_words: int = 5
    n_chunks: int = 24
    chunk_size: int = 5
    chunk_errors: int = 1

    @property
    def radius(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets.

        Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
        ``shingle_words`` words yields a single shingle, and a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts), NON_WHITESPACE)
        sizes = np.diff(words.offsets)
        offsets = sizes_to_offsets(np.maximum(sizes, self.shingle_words) * (sizes > 0))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], sizes)] = words.hashes()
        shingles, offsets = hash_ngrams(padded, offsets, self.shingle_words)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_boundary = np.ones(len(shingles) + 1, bool)
        is_boundary[1:-1] = shingles[1:] != shingles[:-1]
        is_boundary[offsets] = True
        distinct_idx = np.flatnonzero(is_boundary[:-1])
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per shingle set. Each odd multiplier defines a permutation."""
        seeds = np.arange(self.n_chunks * self.chunk_size, dtype=np.uint64)
        hashes = shingles.astype(np.uint32)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        min_hashes = [
            reduce_rows(np.minimum, hashes * factor, offsets) for factor in multipliers
        ]
        return np.column_stack(min_hashes).astype(SYMBOL_DTYPE)

    def index_keys(self, signatures_df: DataFrame) -> DataFrame:
        """Explode each ``node`` and ``signature`` into rows of ``node`` and join ``key``.

        For each chunk and each combination of ``chunk_errors`` symbols to omit, the remaining
        symbols are hashed into a key. Signatures within the radius always share a key.
        """
        chunk_bytes = self.chunk_size * SYMBOL_DTYPE.itemsize
        chunk_idx = F.explode(F.sequence(F.lit(0), F.lit(self.n_chunks - 1))).alias(
            "chunk_no"
        )
        chunk = F.substring(
            "signature", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes
        )
        starts = range(1, chunk_bytes, SYMBOL_DTYPE.itemsize)
        symbols = [
            F.substring("chunk", start, SYMBOL_DTYPE.itemsize) for start in starts
        ]
        subsets = combinations(symbols, self.chunk_size - self.chunk_errors)
        keys = [
            F.xxhash64("chunk_no", F.lit(i), *subset)
            for i, subset in enumerate(subsets)
        ]
        return (
            signatures_df.select("node", "signature", chunk_idx)
            .select("node", "chunk_no", chunk.alias("chunk"))
            .select("node", F.explode(F.array(keys)).alias("key"))
        )
