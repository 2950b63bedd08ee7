"""Score documents with a word-level language model trained on the corpus.

Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. The
maximum-entropy model predicts a symbol for each token. The most frequent tokens have dedicated
symbols. All others are bucketed by suffix and split their bucket's probability according to their
exact counts, so the vocabulary size is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import sizes_to_offsets, reduce_rows
from gasboard.llm.maxent import MaxEnt, MaxEntSettings, train_maxent
from gasboard.llm.stages import broadcast_with_classes, stage
from gasboard.llm.texts import (
    NON_WHITESPACE,
    select_id_and_text,
    split_words,
    slice_text_batches,
    utf8_bytes,
)
from gasboard.llm.vocabulary import (
    FREQUENT_TERMS,
    RARE_COLUMN,
    add_rare_terms,
    count_terms,
    lookup_terms,
    get_most_frequent_terms,
    rare_frequencies,
)

# The end token is a byte that never occurs in valid UTF-8.
END_TOKEN = b"\xff"

# Additive smoothing constant, so that unseen tokens have a nonzero probability.
SMOOTHING = 0.5

_SUFFIX_BYTES = 2

# Each lookup hashes the whole vocabulary, so amortize that cost over several text slices.
_SLICES_PER_LOOKUP = 4


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    words = split_words(
        pc.binary_join_element_wise(lowercased, END_TOKEN, b" "), NON_WHITESPACE
    )
    return words.strings(), words.offsets


def _iter_token_ranks(
    batches: Iterable[pa.RecordBatch], vocab: pa.ChunkedArray
) -> Iterator[tuple]:
    """Yield the document ids, tokens, offsets and token ranks in ``vocab`` for each text slice."""
    tokenized = (
        (batch["doc_id"], *_tokenize(batch["text"]))
        for batch in slice_text_batches(batches)
    )
    for slices in batched(tokenized, _SLICES_PER_LOOKUP):
        doc_ids, tokens, offsets = zip(*slices)
        split_indices = sizes_to_offsets([len(part) for part in tokens])[1:-1]
        ranks = np.split(lookup_terms(pa.chunked_array(tokens), vocab), split_indices)
        yield from zip(doc_ids, tokens, offsets, ranks)


@dataclass(frozen=True)
class _SymbolTable:
    """Symbols for the top ``n_own`` tokens in ``frequent``, then ``n_endings`` suffix buckets."""

    frequent: pa.Table
    n_own: int
    n_endings: int

    def ending_column(self) -> Column:
        suffix = F.conv(
            F.hex(F.substring("term", -_SUFFIX_BYTES, _SUFFIX_BYTES)), 16, 10
        )
        return self.n_own + suffix.cast("long") % self.n_endings

    def endings(self, tokens: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(tokens)
        octets = np.frombuffer(data, np.uint8)
        suffix = np.zeros(len(tokens), np.int64)
        for distance in range(_SUFFIX_BYTES, 0, -1):
            positions = offsets[1:] - distance
            suffix = suffix << 8 | octets.take(positions, mode="clip") * (
                positions >= offsets[:-1]
            )
        return self.n_own + suffix % self.n_endings

    def of_tokens(self, tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
        return np.where(
            (ranks >= 0) & (ranks < self.n_own), ranks, self.endings(tokens)
        )

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens, offsets = _tokenize(texts)
        ranks = lookup_terms(tokens, self.frequent["term"][: self.n_own])
        return self.of_tokens(tokens, ranks), offsets


@dataclass(frozen=True)
class LanguageModel:
    """Model with all training token ``counts`` and their smoothed sums by symbol (``masses``)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    symbols: _SymbolTable
    masses: np.ndarray
    maxent: MaxEnt

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the text, and ``base_score`` is its smoothed unigram
        baseline. ``n_known`` counts the tokens seen in training. A null or empty text consists of
        the end token only. Rows with a null or duplicate id are scored independently, and empty
        input returns no rows.
        """
        broadcast_model = broadcast_with_classes(
            (self.symbols, np.log10(np.maximum(self.masses, SMOOTHING)), self.maxent)
        )
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))

        def score_frequent_terms(batches):
            symbols, log_masses, maxent = broadcast_model.value
            log_counts = np.append(
                np.log10(symbols.frequent["n"].to_numpy() + SMOOTHING), 0
            )
            for doc_ids, tokens, offsets, ranks in _iter_token_ranks(
                batches, symbols.frequent["term"]
            ):
                symbol_ids = symbols.of_tokens(tokens, ranks)
                context_scores = (
                    maxent.log10_probs(symbol_ids, offsets) - log_masses[symbol_ids]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_tokens": np.diff(offsets),
                        "n_known": reduce_rows(
                            np.add, (ranks >= 0).astype(np.int64), offsets
                        ),
                        "base_score": reduce_rows(
                            np.add, log_counts[ranks] - log_total, offsets
                        ),
                        "score": reduce_rows(
                            np.add, log_counts[ranks] + context_scores, offsets
                        ),
                        "rare": rare_frequencies(tokens, offsets, ranks),
                    }
                )

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        partial_scores = select_id_and_text(docs).mapInArrow(
            score_frequent_terms, f"{schema}, {RARE_COLUMN}"
        )
        log_count = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
        is_known = F.col("n").isNotNull().cast("long")
        return add_rare_terms(
            partial_scores,
            self.counts,
            n_known=is_known,
            base_score=log_count,
            score=log_count,
        )


def train_language_model(
    docs: DataFrame,
    settings: MaxEntSettings = MaxEntSettings(),
    frequent_terms: int = FREQUENT_TERMS,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the maximum-entropy model on them.

    Rows are not deduplicated. With empty input, all suffix buckets are equally likely.
    ``frequent_terms`` limits how many counts are broadcast. The counts are exact. The weights
    vary slightly with partitioning, as with any stochastic gradient descent.
    """
    texts = select_id_and_text(docs).select("text")
    counts = stage(count_terms(texts, lambda batch: _tokenize(batch)[0]))
    n_symbols = settings.width**2
    n_buckets = n_symbols // 4 | 1
    symbols = _SymbolTable(
        get_most_frequent_terms(counts, frequent_terms),
        n_symbols - n_buckets,
        n_buckets,
    )

    suffix_counts = (
        counts.groupBy(symbols.ending_column()).agg(F.sum("n"), F.count("*")).toArrow()
    )
    suffix_ids, n_tokens, n_distinct = (
        column.to_numpy() for column in suffix_counts.columns
    )
    masses = np.repeat([0, SMOOTHING], [symbols.n_own, n_buckets])
    masses[suffix_ids] += n_tokens + SMOOTHING * n_distinct
    top_terms = symbols.frequent[: symbols.n_own]
    masses[: len(top_terms)] = top_masses = top_terms["n"].to_numpy() + SMOOTHING
    np.subtract.at(
        masses, symbols.endings(top_terms["term"].combine_chunks()), top_masses
    )

    broadcast_symbols = broadcast_with_classes(symbols)
    untrained = MaxEnt.untrained(masses, settings)
    maxent = train_maxent(
        untrained, texts, lambda batch: broadcast_symbols.value.of_texts(batch)
    )
    totals = int(n_tokens.sum()), int(n_distinct.sum())
    return LanguageModel(counts, *totals, symbols, masses, maxent)
