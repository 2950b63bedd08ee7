"""Deobfuscate texts and score them for toxicity.

A lexicon of abusive words and stems is learned from labelled documents. Logistic regression then
maps the total count, distinct count and density of those words in a text to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    reduce_rows,
    sigmoid,
)
from gasboard.llm.corpus import sample_labelled_docs
from gasboard.llm.deobfuscation import Deobfuscator, train_deobfuscator
from gasboard.llm.stages import broadcast_with_classes, stage
from gasboard.llm.texts import (
    LETTERS_AND_DIGITS,
    map_texts,
    hash_ngrams,
    split_words,
    slice_text_batches,
)

# Words are matched in full and by prefixes of these byte lengths, to cover inflected forms.
STEM_BYTES = 6, 8

# Priors: the odds that a term is abusive, how many times more likely toxic documents are to use
# such a term, and the log-odds that a text with no abusive terms is toxic.
ABUSIVE_ODDS = 0.002
ABUSIVE_LIFT = 20
BASE_LOG_ODDS = -3.0

# Features and term counts of longer texts are normalized to this many words. Otherwise spurious
# matches would accumulate in long texts, and a few long texts would dominate the lexicon.
PAGE_WORDS = 400

_N_SIGNALS = 4


class _DocumentTerms:
    """Distinct words per text. ``terms`` has one row of word hashes and one per stem length."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, LETTERS_AND_DIGITS)
        hashes = words.hashes().view(np.int64)
        text_indices = offsets_to_row_indices(words.offsets)
        codes, uniques = pd.factorize(hashes + text_indices)
        unique_indices = np.empty(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        unique_words = replace(
            words, starts=words.starts[unique_indices], ends=words.ends[unique_indices]
        )
        stems = [
            unique_words.hashes(n_bytes).view(np.int64) + n_bytes
            for n_bytes in STEM_BYTES
        ]
        self.terms = np.array([hashes[unique_indices], *stems])
        self.text_nos = text_indices[unique_indices]
        self.frequencies = np.bincount(codes)
        self.n_words = np.diff(words.offsets)
        self.votes = np.minimum(1, PAGE_WORDS / self.n_words[self.text_nos])

    def votes_by_label(self, labels: np.ndarray) -> np.ndarray:
        """Return each word's length-normalized weight by label: toxic in row 0, clean in row 1."""
        return self.votes * (labels[self.text_nos] == [[1], [0]])


def _near_duplicate_hash(texts: pa.Array) -> pa.Array:
    """Return a MinHash of word 5-grams, shared by exact duplicates and most near-duplicates."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    hashes = words.hashes()
    min_hashes = reduce_rows(np.minimum, *hash_ngrams(hashes, words.offsets, 5))
    fallback_hashes = reduce_rows(np.add, hashes, words.offsets)
    return pa.array(np.where(min_hashes, min_hashes, fallback_hashes).view(np.int64))


def _abusive_log_odds(n_toxic, n_clean, toxic_share: float):
    """Return the posterior log-odds that a term is abusive, given its toxic and clean counts."""
    log_normalizer = float(np.log1p((ABUSIVE_LIFT - 1) * toxic_share))
    prior_log_odds = float(np.log(ABUSIVE_ODDS))
    log_lift = float(np.log(ABUSIVE_LIFT))
    return prior_log_odds + n_toxic * log_lift - (n_toxic + n_clean) * log_normalizer


@dataclass(frozen=True)
class Lexicon:
    """Terms, their weighted toxic and clean counts (two rows), and the overall toxic share."""

    terms: pd.Index
    votes: np.ndarray
    toxic_share: float

    def signals(
        self, texts: pa.Array, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one feature row per deobfuscated text.

        The features are an intercept and the total count, distinct count and density of abusive
        words. For texts the lexicon was trained on, pass ``train_labels`` to subtract each word's
        own contribution (leave-one-out), so it is scored as it would be in an unseen text.
        """
        doc_terms = _DocumentTerms(texts)
        weights = np.zeros(len(doc_terms.text_nos))
        for term_hashes in doc_terms.terms:
            term_indices = self.terms.get_indexer(term_hashes)
            matched = np.flatnonzero(term_indices >= 0)
            counts = self.votes[:, term_indices[matched]]
            if train_labels is not None:
                counts = counts - doc_terms.votes_by_label(train_labels)[:, matched]
            p_abusive = sigmoid(_abusive_log_odds(*counts, self.toxic_share))
            weights[matched] = np.maximum(
                weights[matched], p_abusive * counts[0] / counts.sum(axis=0)
            )
        distinct_hits = np.bincount(doc_terms.text_nos, weights, len(texts))
        total_hits = np.bincount(
            doc_terms.text_nos, weights * doc_terms.frequencies, len(texts)
        )
        length_norm = np.maximum(1, doc_terms.n_words / PAGE_WORDS)
        features = [
            total_hits / length_norm,
            distinct_hits / length_norm,
            100 * total_hits / (doc_terms.n_words + 20),
        ]
        return np.column_stack([np.ones(len(texts)), *np.log1p(features)])


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    lexicon: Lexicon
    coefficients: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features = self.lexicon.signals(self.deobfuscator.restore(texts))
        return pa.array(sigmoid((features * self.coefficients).sum(axis=1)))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 (toxic). Null and empty texts score as clean text."""
        model = broadcast_with_classes(self)
        return map_texts(lambda texts: model.value.probabilities(texts), text, "double")


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    def count_terms_by_label(batches):
        for batch in slice_text_batches(batches):
            doc_terms = _DocumentTerms(batch["text"])
            codes, unique_terms = pd.factorize(doc_terms.terms.ravel())
            weights = np.tile(
                doc_terms.votes_by_label(batch["label"].to_numpy()),
                len(doc_terms.terms),
            )
            n_toxic, n_clean = (
                np.bincount(codes, row).astype(float) for row in weights
            )
            yield pa.record_batch(
                {"term": unique_terms, "n_toxic": n_toxic, "n_clean": n_clean}
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
    partial_counts_df = examples.mapInArrow(
        count_terms_by_label, "term long, n_toxic double, n_clean double"
    )
    counts_df = stage(partial_counts_df.groupBy("term").agg(*sum_exprs))
    n_toxic, n_clean = (total or 0 for total in counts_df.agg(*sum_exprs).first())
    toxic_share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    log_odds = _abusive_log_odds(F.col("n_toxic"), F.col("n_clean"), toxic_share)
    candidates_df = counts_df.where((F.col("n_toxic") > 1) & (log_odds > -5))
    top_terms = (
        candidates_df.orderBy(log_odds.desc(), "term").limit(max_terms).toArrow()
    )
    terms, *counts = (column.to_numpy() for column in top_terms.columns)
    return Lexicon(pd.Index(terms), np.array(counts), toxic_share)


def _calibrate(
    examples: DataFrame, lexicon: Lexicon, l2_penalty: float = 0.2
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, collecting only a few features per example."""
    lexicon_bc = broadcast_with_classes(lexicon)

    def extract_features(batches):
        for batch in slice_text_batches(batches):
            features = lexicon_bc.value.signals(
                batch["text"], batch["label"].to_numpy()
            )
            yield batch.select(["draw", "label"]).append_column(
                "signals", features.tolist()
            )

    features_df = examples.mapInArrow(
        extract_features, "draw long, label int, signals array<double>"
    )
    table = features_df.toArrow().sort_by("draw")
    features = from_list_array(table["signals"])[0].reshape(-1, _N_SIGNALS)
    labels = table["label"].to_numpy()
    identity = np.eye(_N_SIGNALS)
    prior = BASE_LOG_ODDS * identity[0]
    coefficients = np.zeros(_N_SIGNALS)
    for _ in range(30):
        p = sigmoid(features @ coefficients)
        gradient = (p - labels) @ features + l2_penalty * (coefficients - prior)
        hessian = features.T * (p * (1 - p)) @ features + l2_penalty * identity
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train the deobfuscator on all ``docs`` and the classifier on a labelled sample.

    ``labels`` has columns ``doc_id`` and ``label``; see ``sample_labelled_docs`` for how nulls and
    duplicates are handled. At most ``max_examples`` documents are sampled. They are deduplicated,
    because otherwise every word in a heavily duplicated toxic text would look abusive. The lexicon
    has at most ``max_terms`` terms. With no training examples, every text scores 0.05.
    """
    deobfuscator = train_deobfuscator(docs)
    deobfuscator_bc = broadcast_with_classes(deobfuscator)

    def deobfuscate_partition(batches):
        for batch in slice_text_batches(batches):
            deobfuscated = deobfuscator_bc.value.restore(batch["text"])
            columns = [
                batch["draw"],
                batch["label"],
                deobfuscated,
                _near_duplicate_hash(deobfuscated),
            ]
            yield pa.record_batch(columns, ["draw", "label", "text", "family"])

    examples = stage(
        sample_labelled_docs(docs, labels, max_examples)
        .mapInArrow(
            deobfuscate_partition, "draw long, label int, text string, family long"
        )
        .groupBy("family", "label")
        .agg(F.min("draw").alias("draw"), F.min_by("text", "draw").alias("text"))
    )
    lexicon = _learn_lexicon(examples, max_terms)
    return ToxicityModel(deobfuscator, lexicon, _calibrate(examples, lexicon))
