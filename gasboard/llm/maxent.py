"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

There are ``width ** 2`` symbols in ``width`` classes. Each symbol takes two ``width``-way
predictions: its class, and its index within the class. For each prediction, every context feature
is hashed to a row of a shared weight table, and those rows are added to the unigram log-priors.
See Goodman, "Classes for fast maximum entropy training", ICASSP 2001, and Mikolov et al.,
"Strategies for training large scale neural network language models", ASRU 2011.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from gasboard.llm.stages import broadcast_with_classes, stage
from gasboard.llm.texts import slice_text_batches

SymbolEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BATCH_SYMBOLS = 2048
_UPDATE_BLOCKS = 64


@dataclass(frozen=True)
class MaxEntSettings:
    """Model and training hyperparameters.

    Each entry of ``contexts`` defines a feature by the lags of its symbols: by default a bigram,
    a trigram and two skip bigrams. A row's learning rate starts at ``rate`` and decays with the
    inverse square root of its update count once that exceeds ``patience``. ``max_step`` caps a
    row's total step per batch. ``max_learners`` caps the number of parallel training tasks.
    """

    width: int = 24
    row_bits: int = 16
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    rounds: int = 3
    rate: float = 0.1
    patience: float = 100
    max_step: float = 4
    max_learners: int = 2048

    def __post_init__(self):
        if self.width < 2 or self.width % 2:
            raise ValueError("width must be a positive even number")
        if 1 << self.row_bits < _UPDATE_BLOCKS:
            raise ValueError(f"the weight table needs at least {_UPDATE_BLOCKS} rows")


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model. ``priors`` has a row of class log-priors, then one row per class."""

    settings: MaxEntSettings
    priors: np.ndarray
    weights: np.ndarray
    n_updates: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, settings: MaxEntSettings) -> MaxEnt:
        """Return a zero-weight model that predicts symbols from their frequencies alone."""
        by_class = np.maximum(frequencies, 1e-9).reshape(settings.width, settings.width)
        counts = np.vstack([by_class.sum(axis=1), by_class])
        priors = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        weights = np.zeros((1 << settings.row_bits, settings.width), np.float32)
        return cls(settings, priors, weights, np.zeros(len(weights), np.float32))

    def _batches(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield strided mini-batches of positions with their prior, target and weight indices."""
        width = self.settings.width
        contexts = self.settings.contexts
        one_based_ids = (symbols + 1).astype(np.min_scalar_type(width**2))
        lagged = {
            lag: _lag_values(one_based_ids, offsets, lag)
            for lag in set().union(*contexts)
        }
        feature_ids = np.arange(len(contexts), dtype=np.uint64)[:, None]

        n_batches = -(-len(symbols) // _BATCH_SYMBOLS)
        for batch_idx in range(n_batches):
            positions = slice(batch_idx, None, n_batches)
            classes, members = np.divmod(one_based_ids[positions] - 1, width)
            # Hash features one batch at a time so that they stay in the CPU cache.
            features = np.zeros((len(contexts), len(classes)), np.uint64)
            for feature, lags in zip(features, contexts):
                for lag in lags:
                    feature *= width**2 + 1
                    feature += lagged[lag][positions]
            prior_idx = np.zeros((2, len(classes)), np.int64)
            prior_idx[1] = classes + 1
            hashes = mix64(features * len(contexts) + feature_ids)[:, None]
            rows = hashes + prior_idx.view(np.uint64) * GOLDEN_GAMMA
            rows >>= 64 - self.settings.row_bits
            targets = np.arange(0, prior_idx.size * width, width) + np.concatenate(
                [classes, members]
            )
            yield positions, prior_idx.ravel(), targets, rows.view(np.int64).reshape(
                -1, prior_idx.size
            )

    def _odds(
        self, prior_idx: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax numerators and denominator for each prediction."""
        scores = self.priors.take(prior_idx, axis=0)
        for feature_rows in rows:
            scores += self.weights.take(feature_rows, axis=0)
        np.exp(scores.clip(-40, 40, out=scores), out=scores)
        return scores, np.einsum("ij->i", scores)

    def log10_probs(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability, given the preceding symbols in its text."""
        log_probs = np.empty(len(symbols))
        for positions, prior_idx, targets, rows in self._batches(symbols, offsets):
            exp_scores, normalizers = self._odds(prior_idx, rows)
            probs = exp_scores.take(targets) / normalizers
            log_probs[positions] = (
                np.log10(probs, dtype=float).reshape(2, -1).sum(axis=0)
            )
        return log_probs

    def learn(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Update the weights in place with one gradient step per mini-batch."""
        settings = self.settings
        # NumPy assigns a row much faster as a single void item than element by element.
        row_dtype = np.dtype((np.void, self.weights[0].nbytes))
        for _, prior_idx, targets, rows in self._batches(symbols, offsets):
            gradient, normalizers = self._odds(prior_idx, rows)
            gradient /= normalizers[:, None]
            gradient.ravel()[targets] -= 1

            layers = _UpdateLayers.of(rows, len(self.weights))
            active_rows = layers.rows
            batch_counts = layers.n_uses.astype(np.float32)
            prev_counts = self.n_updates.take(active_rows)
            self.n_updates[active_rows] = prev_counts + batch_counts
            step_sizes = settings.rate / np.sqrt(1 + prev_counts / settings.patience)
            step_sizes = np.minimum(step_sizes, settings.max_step / batch_counts)

            weights = self.weights.take(active_rows, axis=0)
            n_active = len(active_rows)
            deltas = gradient.take(layers.choices[:n_active], axis=0)
            deltas *= step_sizes[:, None]
            weights -= deltas
            deltas = gradient.take(layers.choices[n_active:], axis=0)
            start = 0
            deltas *= step_sizes.take(layers.places[n_active:])[:, None]
            for size in layers.sizes[1:]:
                layer_weights = weights[:size]
                layer_weights -= deltas[start : start + size]
                start += size
            self.weights.view(row_dtype).put(active_rows, weights.view(row_dtype))


def _lag_values(values: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Shift values by ``lag`` positions within each text, filling the start with zeros."""
    lagged = np.roll(values, lag)
    lagged[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = 0
    return lagged


@dataclass(frozen=True)
class _UpdateLayers:
    """A batch's weight updates, split into layers of distinct rows so each can be vectorized.

    ``rows`` holds distinct rows by descending update count. Layer ``k`` holds update ``k`` of the
    first ``sizes[k]`` rows. For each update, ``places`` is its index into ``rows`` and ``choices``
    is the index of the prediction that produced it.
    """

    rows: np.ndarray
    n_uses: np.ndarray
    sizes: list[int]
    places: np.ndarray
    choices: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, n_rows: int) -> _UpdateLayers:
        # Use the narrowest dtype so that NumPy can use radix sort.
        row_ids = rows.ravel().astype(np.min_scalar_type(n_rows - 1))
        row_order = row_ids.argsort(kind="stable")
        row_ids, is_boundary = row_ids.take(row_order), np.ones(len(row_ids) + 1, bool)
        is_boundary[1:-1] = row_ids[1:] != row_ids[:-1]
        bounds = np.flatnonzero(is_boundary)
        counts = np.diff(bounds)
        count_order = counts.astype(np.min_scalar_type(counts.max())).argsort(
            kind="stable"
        )[::-1]
        starts = bounds.take(count_order)
        sizes = len(counts) - np.bincount(counts).cumsum()[:-1]
        row_ranks = concat_ranges(np.zeros_like(sizes), sizes)
        flat_idx = row_order.take(
            starts.take(row_ranks) + np.arange(len(sizes)).repeat(sizes)
        )
        prediction_idx = flat_idx - flat_idx // rows.shape[1] * rows.shape[1]
        distinct_rows = row_ids.take(starts).astype(np.int64)
        return cls(
            distinct_rows,
            counts.take(count_order),
            sizes.tolist(),
            row_ranks,
            prediction_idx,
        )


def _average_weight_deltas(block: pa.Table) -> pa.Table:
    """Average a block's weight deltas across tasks, weighted by per-row update counts."""
    total_updates, weighted_sum = 0.0, 0.0
    for n_updates, deltas in zip(block["n_updates"], block["moves"]):
        n_updates = np.frombuffer(n_updates.as_buffer(), np.float32).astype(float)[
            :, None
        ]
        deltas = np.frombuffer(deltas.as_buffer(), np.float16).reshape(
            len(n_updates), -1
        )
        total_updates = total_updates + n_updates
        weighted_sum = weighted_sum + n_updates * deltas
    return pa.table(
        {
            "block": block["block"][:1],
            "n_updates": [(total_updates / len(block)).astype(np.float32).tobytes()],
            "moves": [
                (weighted_sum / np.maximum(total_updates, 1))
                .astype(np.float16)
                .tobytes()
            ],
        }
    )


def _train_round(model: MaxEnt, texts: DataFrame, encoder: SymbolEncoder) -> MaxEnt:
    broadcast_model = broadcast_with_classes(model)

    def train_partition(batches):
        initial = broadcast_model.value
        local = replace(
            initial, weights=initial.weights.copy(), n_updates=initial.n_updates.copy()
        )
        for batch in slice_text_batches(batches):
            local.learn(*encoder(batch["text"]))
        n_updates = local.n_updates - initial.n_updates
        if n_updates.any():
            deltas = (local.weights - initial.weights).astype(np.float16)
            yield pa.record_batch(
                {
                    "block": np.arange(_UPDATE_BLOCKS),
                    "n_updates": [
                        part.tobytes() for part in np.split(n_updates, _UPDATE_BLOCKS)
                    ],
                    "moves": [
                        part.tobytes() for part in np.split(deltas, _UPDATE_BLOCKS)
                    ],
                }
            )

    schema = "block long, n_updates binary, moves binary"
    updates = texts.coalesce(model.settings.max_learners).mapInArrow(
        train_partition, schema
    )
    averaged = stage(
        updates.groupBy("block").applyInArrow(_average_weight_deltas, schema)
    ).toArrow()
    broadcast_model.unpersist()
    if not len(averaged):
        return model
    _, n_updates, deltas = averaged.sort_by("block").to_pydict().values()
    deltas = np.frombuffer(b"".join(deltas), np.float16).reshape(model.weights.shape)
    n_updates = np.frombuffer(b"".join(n_updates), np.float32)
    return replace(
        model, weights=model.weights + deltas, n_updates=model.n_updates + n_updates
    )


def train_maxent(model: MaxEnt, texts: DataFrame, encoder: SymbolEncoder) -> MaxEnt:
    """Train for one epoch over the ``text`` column, processing one hash bucket per round.

    In each round, every task runs gradient descent on its own partition. The weight deltas are
    averaged in a shuffle, so only a single weight table is collected and broadcast.
    """
    round_bucket = F.pmod(F.xxhash64("text"), F.lit(model.settings.rounds))
    for round_idx in range(model.settings.rounds):
        model = _train_round(model, texts.filter(round_bucket == round_idx), encoder)
    return model
