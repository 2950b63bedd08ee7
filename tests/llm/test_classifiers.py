"""Tests for the quality and toxicity classifiers, using synthetic insults and obfuscations."""

import itertools
import math
import random

import numpy as np
import pytest

from gasboard.llm import queries
from gasboard.llm.deobfuscation import readings, train_deobfuscator
from gasboard.llm.quality import Ftrl, train_quality_model
from gasboard.llm.toxicity import train_toxicity_model
from tests.llm.samples import (
    edge_case_rows,
    column,
    documents,
    held_out_error_rates,
    random_words,
    strings,
    table,
    text,
)

INSULTS = ["dimwit", "blockhead", "stinker", "buffoon"]


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, label int", rows)


def text_with_words(seed, extra_words):
    words = random_words(seed, 60)
    for i, word in enumerate(extra_words, start=1):
        words.insert(15 * i, word)
    return " ".join(words)


def assert_scores_edge_case_rows(spark, model):
    rows = edge_case_rows()
    scored = documents(spark, rows).select("text", model.score()).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and len(set(scored)) == len(scores)
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(0)
    rows = [
        (i, text_with_words(i, rng.sample(INSULTS, 3 * (i % 5 == 0))))
        for i in range(400)
    ]
    labels_df = make_labels_df(spark, [(i, int(i % 5 == 0)) for i, _ in rows])
    return train_toxicity_model(documents(spark, rows), labels_df)


def test_ftrl_matches_published_per_coordinate_update():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(50):
        indices, values, label = rng.permutation(6)[:3], rng.random(3), rng.integers(2)
        optimizer.learn(state, indices, values, label)
        weights = [
            (abs(z[i]) > 0.3)
            * (math.copysign(0.3, z[i]) - z[i])
            / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
            for i in indices
        ]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, weight, gradient in zip(indices, weights, error * values):
            z[i] += (
                gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * weight
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_quality_model_learns_independently_of_partitioning(spark):
    def make_repetitive_text(seed):
        return " ".join(word for word in random_words(seed, 6) for _ in range(10))

    rows = [
        *((i, (text if i % 4 else make_repetitive_text)(i)) for i in range(200, 400)),
        (7, None),
    ]
    labels_df = make_labels_df(spark, [(i, int(i % 4 > 0)) for i, _ in rows])
    model, repartitioned_model = (
        train_quality_model(documents(spark, rows, n), labels_df) for n in (1, 5)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    clean_score, repetitive_score = model.probabilities(
        strings(text(999), make_repetitive_text(999))
    ).to_pylist()
    assert clean_score > 0.9 and repetitive_score < 0.1
    assert_scores_edge_case_rows(spark, model)


def test_viterbi_matches_exhaustive_search(toxicity_model):
    decoder = toxicity_model.deobfuscator
    span = "a d1 mmw!7 b3"
    ambiguity_flags = bytes([0, 2, 0, 1, 2, 0, 2, 0, 1, 3, 2, 0, 1])

    def score_path(path):
        context, total = 0, 0.0
        for candidate, penalty in path:
            context, log_prob = decoder.advance(context, candidate)
            total += penalty + log_prob
        return total

    best_path = max(
        itertools.product(*map(readings, span, ambiguity_flags)), key=score_path
    )
    assert decoder.best_path(span, ambiguity_flags) == "".join(
        candidate for candidate, _ in best_path
    )


def test_deobfuscator_restores_obfuscated_text_and_preserves_plain_text(toxicity_model):
    cases = {
        "so D1MW1T!": "so dimwit!",
        "$tink3r, bl0ckh3@d": "stinker, blockhead",
        "be d i m w i t no s.t.1.n.k.e.r": "be dimwit no stinker",
        "buuuuffffooooon": "buffoon",
        "paid $1000 | in 2013 a b (go!!)": "paid $1000 | in 2013 a b (go!!)",
        "": "",
    }
    assert toxicity_model.deobfuscator.restore(strings(*cases)).to_pylist() == [
        *cases.values()
    ]


def test_obfuscated_and_plain_insults_score_the_same(spark, toxicity_model):
    variants = [[], INSULTS[:3], ["d1mw!t", "b-l-o-c-k-h-e-a-d", "STIIIINK3R"]]
    texts = strings(*(text_with_words(999, words) for words in variants))
    clean_score, plain_score, obfuscated_score = toxicity_model.probabilities(
        texts
    ).to_pylist()
    assert (
        clean_score < 0.1
        and plain_score > 0.9
        and obfuscated_score == pytest.approx(plain_score)
    )
    assert_scores_edge_case_rows(spark, toxicity_model)


def test_deobfuscator_trains_on_edge_case_rows(spark):
    restored_col = train_deobfuscator(documents(spark, edge_case_rows())).restored()
    result_df = documents(spark, [(1, "3nd"), (2, None)]).select("doc_id", restored_col)
    assert dict(result_df.collect()) == {1: "end", 2: ""}


def test_models_trained_on_empty_input_reject_nothing(spark):
    empty_dfs = documents(spark, []), make_labels_df(spark, [])
    quality = train_quality_model(*empty_dfs)
    toxicity = train_toxicity_model(*empty_dfs)
    assert quality.probabilities(strings("a b")).to_pylist() == [0.5]
    assert toxicity.probabilities(strings("a b")).to_pylist() == [
        pytest.approx(0.05, abs=0.01)
    ]
    assert empty_dfs[0].select(quality.score(), toxicity.score()).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "most_errors"),
    [
        (queries.document_quality, "quality", (0.1, 0.02)),
        (queries.document_toxicity, "toxic", (0.03, 0.1)),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_error_rates_are_within_limits(
    spark, sample_dir, query, label, most_errors
):
    predictions = query(spark, sample_dir).collect()
    texts = column(sample_dir, "documents", "text")
    assert sorted(row.doc_id for row in predictions) == sorted(texts)
    error_rates = held_out_error_rates(predictions, column(sample_dir, "labels", label))
    assert error_rates[0] <= most_errors[0] and error_rates[1] <= most_errors[1]
