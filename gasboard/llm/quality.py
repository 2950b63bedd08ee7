"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches", KDD 2013.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    reduce_rows,
    sigmoid,
    to_list_array,
)
from gasboard.llm.corpus import sample_labelled_docs
from gasboard.llm.stages import broadcast_with_classes, stage
from gasboard.llm.texts import (
    WORDS_AND_PUNCTUATION,
    map_texts,
    hash_ngrams,
    split_words,
    slice_text_batches,
)


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of length 1 to ``max_words``, hashed into ``2 ** bits`` columns.

    Case is preserved and a run of punctuation counts as a word, because both signal text quality.
    A word repeated within ``max_words`` also adds a word-independent repetition feature, "x x" or
    "x . x". Each value is the square root of the relative frequency, to normalize for text length.
    """

    bits: int = 18
    max_words: int = 2

    @property
    def n_columns(self) -> int:
        """The feature count: hashed n-grams, then the bias term, then the repetition features."""
        return (1 << self.bits) + 1 + self.max_words

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the columns, values and row offsets of a CSR matrix with one row per text."""
        words = split_words(texts, WORDS_AND_PUNCTUATION)
        hashes = words.hashes()
        text_indices = offsets_to_row_indices(words.offsets)
        bias_column = 1 << self.bits
        coords = [np.arange(len(texts)) << 32 | bias_column]
        totals = np.zeros(len(texts))
        for n in range(1, self.max_words + 1):
            ngrams, offsets = hash_ngrams(hashes, words.offsets, n)
            coords.append(
                offsets_to_row_indices(offsets) << 32
                | (ngrams >> (64 - self.bits)).view(np.int64)
            )
            is_repeat = (hashes[n:] == hashes[:-n]) & (
                text_indices[n:] == text_indices[:-n]
            )
            coords.append(text_indices[n:][is_repeat] << 32 | bias_column + n)
            totals += np.diff(offsets)
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        rows = coords >> 32
        columns = coords.astype(np.int32)
        values = np.sqrt(counts / np.where(columns == bias_column, 1, totals[rows]))
        return (
            columns,
            values.astype(np.float32),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class Ftrl:
    """The follow-the-regularised-leader optimizer, with its learning-rate schedule and penalties.

    Its state is two accumulators per feature: adjusted gradients ``z`` and squared gradients ``n``.
    """

    alpha: float = 5.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example."""
        z = state[0].take(columns)
        n = state[1].take(columns)
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0][columns] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][columns] = new_n


@dataclass(frozen=True)
class QualityModel:
    features: NgramFeatures
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        columns, values, offsets = self.features.of(texts)
        return pa.array(
            sigmoid(reduce_rows(np.add, self.weights[columns] * values, offsets))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty text is scored on the bias term only."""
        model = broadcast_with_classes(self)
        return map_texts(lambda texts: model.value.probabilities(texts), text, "double")


def _train_and_average(
    examples: DataFrame,
    state: np.ndarray,
    features: NgramFeatures,
    optimizer: Ftrl,
    epochs: int,
) -> np.ndarray:
    """Train each learner on its shard from ``state``, and return the weighted average state."""
    broadcast_state = broadcast_with_classes(state)

    def train_shard(table: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        rows = []
        for batch in slice_text_batches(table.sort_by("draw").to_batches()):
            columns, values, offsets = features.of(batch["text"])
            splits = offsets[1:-1]
            rows += zip(
                np.split(columns, splits),
                np.split(values, splits),
                batch["label"].to_pylist(),
            )
        for row in rows * epochs:
            optimizer.learn(local_state, *row)
        packed = to_list_array(
            local_state.ravel().astype(np.float32), [0, local_state.size]
        )
        return pa.table(
            {"learner": table["learner"][:1], "n_rows": [len(rows)], "state": packed}
        )

    schema = "learner long, n_rows long, state array<float>"
    results = (
        examples.groupBy("learner")
        .applyInArrow(train_shard, schema)
        .toArrow()
        .sort_by("learner")
    )
    broadcast_state.unpersist()
    if not len(results):
        return state
    states = from_list_array(results["state"])[0].reshape(-1, *state.shape)
    return np.average(states, axis=0, weights=results["n_rows"].to_numpy())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    optimizer: Ftrl = Ftrl(),
    max_examples: int = 20_000,
    n_learners: int = 6,
    rounds: int = 2,
    epochs: int = 3,
) -> QualityModel:
    """Fit the classifier to at most ``max_examples`` documents that have a ``label`` in ``labels``.

    The examples are sharded across ``n_learners`` tasks. In each round, every task makes ``epochs``
    passes over its shard with one update per example, and the tasks' states are averaged. Sharding
    and order are determined by the ids, so the model does not depend on partitioning.

    See ``sample_labelled_docs`` for how null and duplicate ids and labels are handled. With no
    examples, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    examples = stage(sample.withColumn("learner", F.pmod("draw", F.lit(n_learners))))
    state = np.zeros((2, features.n_columns))
    for _ in range(rounds):
        state = _train_and_average(examples, state, features, optimizer, epochs)
    return QualityModel(features, optimizer.weights(*state))
