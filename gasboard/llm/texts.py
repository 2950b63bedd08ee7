"""Vectorized word tokenization and hashing for Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_rows,
)

# Bytes of text a task processes at once. Intermediate arrays take about 20x as much memory.
SLICE_BYTES = 1 << 20

WHITESPACE = b" \t\n\v\f\r"

# Lookup tables for ``split_words`` that map each byte to a class. Class 0 marks delimiters.
NON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, LETTERS_AND_DIGITS)))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def _slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, stop_at_limit)
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for rows in _slice_bounds(batch["text"], max_bytes):
            yield batch[rows]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    def apply(texts):
        chunks = [func(texts[rows]) for rows in _slice_bounds(texts, SLICE_BYTES)]
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def fold_case(texts: pa.Array) -> pa.Array:
    """Case-fold texts and replace non-ASCII punctuation with spaces."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, as byte ranges. ``offsets[i:i + 2]`` bounds text ``i``'s words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``prefix_bytes`` bytes, to 64 bits in 8-byte blocks."""
        sizes = self.ends - self.starts
        if prefix_bytes:
            sizes = np.minimum(sizes, prefix_bytes)
        n_blocks = (sizes + 7) >> 3
        block_offsets = concat_ranges(np.zeros_like(n_blocks), n_blocks) << 3
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        blocks = uint64_view[np.repeat(self.starts, n_blocks) + block_offsets]
        remaining = (np.repeat(sizes, n_blocks) - block_offsets).view(np.uint64)
        blocks <<= (8 - np.minimum(remaining, 8)) << 3
        return reduce_rows(
            np.add, mix64(blocks + remaining * GOLDEN_GAMMA), sizes_to_offsets(n_blocks)
        )

    def strings(self) -> pa.LargeBinaryArray:
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_bytes(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))


def split_words(texts: pa.Array, byte_class_table: bytes) -> Words:
    """Split texts into maximal runs of bytes of the same class, dropping delimiters (class 0)."""
    data, offsets = utf8_bytes(texts)
    byte_classes = np.frombuffer(data.translate(byte_class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[bounds[:-1]] != 0)
    starts = bounds[word_runs]
    return Words(data, starts, bounds[word_runs + 1], np.searchsorted(starts, offsets))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams of each text. Return the hashes and their per-text offsets."""
    n_windows = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    sizes = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix64(combined[concat_ranges(offsets[:-1], sizes)]), sizes_to_offsets(sizes)
