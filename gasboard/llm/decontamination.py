"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

Each document is scanned with a sliding window that has the same word count as the item. Windows
whose SimHash is close to that of an item of the same length become candidates, which are then
verified by the weighted Jaccard similarity of their word shingles. Words are runs of letters and
digits, and matching is case-insensitive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gasboard.llm.arrays import sizes_to_offsets, to_list_array
from gasboard.llm.simhash import HammingIndex, fingerprints
from gasboard.llm.stages import search_in_blocks, broadcast_with_classes, stage
from gasboard.llm.texts import (
    LETTERS_AND_DIGITS,
    fold_case,
    select_id_and_text,
    hash_ngrams,
    split_words,
    slice_text_batches,
    sanitize_text,
)
from gasboard.operators.grouping import join_summary

_MATCH_SCHEMA = "doc_id long, item_id long, first_word long, similarity double"
_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching a document window to a benchmark item.

    An exact copy has Hamming distance 0 and similarity 1, so it always matches. Replacing 10% of
    the words flips about nine fingerprint bits and gives a similarity of about 0.55.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    radius: int = 14
    n_blocks: int = 5

    def hashed(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' word hashes, word offsets, shingle hashes and shingle offsets."""
        words = split_words(fold_case(texts), LETTERS_AND_DIGITS)
        hashes = words.hashes()
        return (
            hashes,
            words.offsets,
            *hash_ngrams(hashes, words.offsets, self.shingle_words),
        )


def weighted_similarity(
    item: list[int], window: list[int], weights: dict[int, float]
) -> float:
    """Return the weighted Jaccard similarity of two shingle multisets. Weights default to 1."""
    item_counts = Counter(item)
    window_counts = Counter(window)
    intersection_weight, union_weight = (
        sum(weights.get(shingle, 1) * n for shingle, n in counts.items())
        for counts in (item_counts & window_counts, item_counts | window_counts)
    )
    return intersection_weight / union_weight


def _build_weighted_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return ``item_id``, ``words``, ``shingles``, and IDF ``weights`` for shared shingles."""

    def hash_items(batches):
        for batch in slice_text_batches(batches):
            words, word_offsets, shingles, offsets = settings.hashed(batch["text"])
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_list_array(words.view(np.int64), word_offsets),
                    "shingles": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    items = stage(
        benchmark.select(
            F.col("item_id").cast("long").alias("item_id"),
            sanitize_text().alias("text"),
        )
        .distinct()
        .mapInArrow(hash_items, "item_id long, words array<long>, shingles array<long>")
        .where(F.size("shingles") > 0)
        .withColumn("item_no", F.monotonically_increasing_id())
    )
    item_shingles = items.select(
        "item_no", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    n_items = F.lit(items.count())
    weight = F.log1p(n_items / F.col("count")) / F.log1p(n_items)
    weights = (
        join_summary(
            item_shingles,
            item_shingles.groupBy("shingle").count().where("count > 1"),
            ["shingle"],
        )
        .groupBy("item_no")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", weight))).alias(
                "weights"
            )
        )
    )
    return items.join(weights, "item_no", "left").hint("rebalance")


class _ItemBlock:
    """A block of benchmark items, indexed for matching against texts."""

    def __init__(self, items: list[Row], settings: MatchSettings):
        self._matching = settings
        self._items = [
            (item.item_id, item.shingles, item.weights or {}) for item in items
        ]
        self._shingles = pd.Index(
            np.unique(np.concatenate([item.shingles for item in items]))
        )
        sizes = np.array([len(item.shingles) for item in items])
        words = (np.array(item.words) for item in items)
        simhashes = [
            fingerprints(hashes, np.array([0]), np.array([len(hashes)]))
            for hashes in words
        ]
        self._index = HammingIndex(
            np.hstack(simhashes), sizes, settings.radius, settings.n_blocks
        )
        self._sizes = np.unique(sizes)
        # Minimum number of indexed shingles a window needs in order to match. The bound holds
        # because shingles outside the index have the maximum weight of 1.
        self._needed = np.ceil(self._sizes * settings.min_similarity - 1e-9)

    def _candidates(
        self, words: np.ndarray, hit_cumsum: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the window start and item index for each pair within the Hamming radius."""
        n_shingles = len(hit_cumsum) - 1
        step = max(1, _WINDOW_BATCH_SIZE // len(self._sizes))
        for batch_start in range(0, n_shingles, step):
            starts = np.arange(batch_start, min(batch_start + step, n_shingles))[
                :, None
            ]
            stops = np.minimum(starts + self._sizes, n_shingles)
            is_valid_window = (stops - starts == self._sizes) | (starts == 0)
            can_match = is_valid_window & (
                hit_cumsum[stops] - hit_cumsum[starts] >= self._needed
            )
            rel_starts, size_indices = np.nonzero(can_match)
            if len(rel_starts):
                rel_ends = (
                    stops[can_match] - batch_start + self._matching.shingle_words - 1
                )
                simhashes = fingerprints(
                    words[batch_start : batch_start + rel_ends.max()],
                    rel_starts,
                    rel_ends,
                )
                window_indices, item_indices = self._index.near(
                    simhashes, self._sizes[size_indices]
                )
                yield from zip(
                    (batch_start + rel_starts[window_indices]).tolist(),
                    item_indices.tolist(),
                )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """Yield row index, item id, start word and similarity of the best match per text and item."""
        words, word_offsets, shingles, offsets = self._matching.hashed(texts)
        shingles = shingles.view(np.int64)
        hit_cumsum = sizes_to_offsets(self._shingles.get_indexer(shingles) >= 0)
        for row in np.flatnonzero(
            np.diff(hit_cumsum[offsets]) >= self._needed[0]
        ).tolist():
            doc_words = words[word_offsets[row] : word_offsets[row + 1]]
            doc_shingles = shingles[offsets[row] : offsets[row + 1]]
            doc_hit_cumsum = hit_cumsum[offsets[row] : offsets[row + 1] + 1]
            best_scores, best_starts = Counter(), {}
            for start, item_idx in self._candidates(doc_words, doc_hit_cumsum):
                if best_scores[item_idx] < 1:
                    _, item, weights = self._items[item_idx]
                    window = doc_shingles[start : start + len(item)].tolist()
                    if (
                        similarity := weighted_similarity(item, window, weights)
                    ) > best_scores[item_idx]:
                        best_scores[item_idx], best_starts[item_idx] = similarity, start
            for item_idx, similarity in best_scores.items():
                if similarity >= self._matching.min_similarity:
                    yield row, self._items[item_idx][0], best_starts[
                        item_idx
                    ], similarity


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    block_words: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word`` and ``similarity`` for each row-item match.

    ``benchmark`` has ``item_id`` and ``text``, and is broadcast in blocks of ``block_words``.
    Shingles are IDF-weighted across items, so shared template text contributes little. Windows
    with too few benchmark shingles cannot reach the similarity threshold and are pruned before
    fingerprinting. A document shorter than an item is treated as a single window.

    Texts and items that are null or shorter than one shingle never match. Items are deduplicated.
    Rows with a null or duplicate id are searched individually. An empty table produces no rows.
    """

    def search_block(items: list[Row]) -> DataFrame:
        block = broadcast_with_classes(_ItemBlock(items, matching))

        def scan_batches(batches):
            for batch in slice_text_batches(batches):
                if matches := list(block.value.matches(batch["text"])):
                    rows, item_ids, first_words, similarities = map(list, zip(*matches))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(rows),
                            "item_id": pa.array(item_ids, pa.int64()),
                            "first_word": first_words,
                            "similarity": similarities,
                        }
                    )

        return select_id_and_text(docs).mapInArrow(scan_batches, _MATCH_SCHEMA)

    def estimate_size(item: Row) -> int:
        """Estimate an item's memory use in words, adding about 100 for its index entries."""
        return len(item.words) + 100

    items = _build_weighted_items(benchmark, matching)
    return search_in_blocks(
        items, search_block, _MATCH_SCHEMA, estimate_size, block_words
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop rows matched by ``find_benchmark_items``, preserving all input columns."""
    # Hash id and text into a join key that distinguishes rows with null or duplicate ids.
    join_key = F.xxhash64("doc_id", "text").alias("doc_id")
    keyed_docs = docs.select(join_key, "text", F.struct("*").alias("row"))
    contaminated = (
        find_benchmark_items(keyed_docs, benchmark, **kwargs)
        .select("doc_id")
        .distinct()
    )
    return keyed_docs.join(stage(contaminated), "doc_id", "left_anti").select("row.*")
