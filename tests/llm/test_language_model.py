"""Tests for the maximum-entropy language model and its exact-count unigram baseline."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from gasboard.llm import queries
from gasboard.llm.language_model import train_language_model
from gasboard.llm.maxent import MaxEnt, MaxEntSettings
from tests.llm.samples import edge_case_rows, column, documents, random_words

SMALL_SETTINGS = MaxEntSettings(width=8, row_bits=12, rounds=2)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def count_based_stats(text, counts, total):
    doc_tokens = tokens(text)
    base_score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), base_score


def test_trained_model_is_normalized_and_uses_skip_gram_features():
    rng = np.random.default_rng(0)
    sequences = rng.integers(64, size=(40_000, 3))
    sequences[:, 2] = (sequences[:, 0] + 1) % 64
    model = MaxEnt.untrained(np.ones(64), SMALL_SETTINGS)
    model.learn(sequences.ravel(), np.arange(0, sequences.size + 1, 3))
    probes = np.column_stack([np.full(64, 5), np.full(64, 40), np.arange(64)])
    probabilities = (
        10 ** model.log10_probs(probes.ravel(), np.arange(0, probes.size + 1, 3))[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[6] > 0.5


def test_gradient_step_updates_weight_row_once_per_occurrence():
    symbols = np.random.default_rng(0).zipf(1.5, 900) % 64
    offsets = np.array([0, 1, 1, 500, 900])
    model = MaxEnt.untrained(np.ones(64), SMALL_SETTINGS)
    ((_, _, _, rows),) = model._batches(symbols, offsets)
    gradient = 1 / 8 - np.eye(8)[np.concatenate(np.divmod(symbols, 8))]
    n_uses = np.bincount(rows.ravel(), minlength=4096)
    expected = np.zeros((4096, 8))
    for (_, target_idx), row in np.ndenumerate(rows):
        expected[row] -= gradient[target_idx] * min(
            SMALL_SETTINGS.rate, SMALL_SETTINGS.max_step / n_uses[row]
        )
    model.learn(symbols, offsets)
    assert np.array_equal(model.n_updates, n_uses)
    assert np.allclose(model.weights, expected, atol=1e-4)


def test_training_on_long_text_has_bounded_peak_memory():
    symbols = np.random.default_rng(0).integers(64, size=500_000)
    model = MaxEnt.untrained(np.ones(64), SMALL_SETTINGS)
    tracemalloc.start()
    try:
        model.learn(symbols, np.array([0, len(symbols)]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * symbols.nbytes


@pytest.mark.parametrize("shape", [{"width": 7}, {"width": 0}, {"row_bits": 5}])
def test_settings_reject_invalid_shapes(shape):
    with pytest.raises(ValueError):
        MaxEntSettings(**shape)


def test_model_counts_edge_case_rows_exactly_and_learns_word_order(spark):
    rng = random.Random(0)
    phrases = [random_words(i, 4) for i in range(8)]

    def generate_words():
        return [word for phrase in rng.choices(phrases, k=20) for word in phrase]

    train_rows = [
        *((i, " ".join(generate_words())) for i in range(200)),
        *edge_case_rows()[:6],
    ]
    model = train_language_model(
        documents(spark, train_rows), SMALL_SETTINGS, frequent_terms=36
    )
    ordered_words = generate_words()
    rows = [
        *edge_case_rows(),
        (-1, " ".join(ordered_words)),
        (-2, " ".join(rng.sample(ordered_words, 80))),
    ]
    scored = model.score(documents(spark, rows)).collect()

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    expected = sorted(
        count_based_stats(text, counts, counts.total()) for _, text in rows
    )
    assert np.array(sorted(row[1:4] for row in scored)) == pytest.approx(
        np.array(expected)
    )
    by_id = {row.doc_id: row for row in scored}
    assert all(-math.inf < row.score < 0 for row in scored)
    assert by_id[-1].score > 0.5 * by_id[-1].base_score > 0.5 * by_id[-2].score


def test_model_trained_on_empty_input_scores_documents(spark):
    model = train_language_model(documents(spark, []), SMALL_SETTINGS)
    (row,) = model.score(documents(spark, [(1, "a b")])).collect()
    assert row == pytest.approx((1, 3, 0, 0, -3 * math.log10(model.symbols.n_endings)))
    assert model.score(documents(spark, [])).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    texts = column(small_dir, "documents", "text")
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in tokens(text)
    )
    total = counts.total()
    scored = queries.document_likelihood(spark, small_dir).collect()
    assert {(row.doc_id, row.held_out) for row in scored} == held_out.items()
    for row in scored:
        actual = row.n_tokens, row.n_known, row.base_score, row.train_tokens
        assert actual == pytest.approx(
            (*count_based_stats(texts[row.doc_id], counts, total), total)
        )
    held_out_rows = [row for row in scored if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
