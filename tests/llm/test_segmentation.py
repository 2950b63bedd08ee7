"""Test segmentation sampling against exhaustive enumeration and the sentencepiece library."""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gasboard.llm import queries
from gasboard.llm.arrays import mix64
from gasboard.llm.corpus import tokenizer_file
from gasboard.llm.pieces import PieceModel
from gasboard.llm.segmentation import decode_pieces, sample_batch, sample_segmentations
from tests.builders import assert_same_rows, evaluate
from tests.llm.samples import edge_case_rows, column, documents


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path, sharpness=0.2)


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """Write a unigram model with synthetic pieces and scores and no byte fallback."""
    normal, unknown = 1, 2
    pieces = "▁ a b ab ▁a ba ▁ab é aba ▁b bé".split()
    scored = [(piece, -1.5 - math.sqrt(i), normal) for i, piece in enumerate(pieces)]

    def encode_field(payload):
        return bytes([0x0A, len(payload)]) + payload

    # A model is a protobuf message listing pieces, each with a text, a score and a type.
    model_proto = b"".join(
        encode_field(
            encode_field(piece.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        )
        for piece, score, kind in [("<unk>", 0, unknown), *scored]
    )
    model_path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    model_path.write_bytes(model_proto)
    return str(model_path)


def all_segmentations(processor, model, text):
    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:size]):
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[size:])
                )

    segmentations = list(iter_segmentations(processor.normalize(text)))
    weights = np.exp([model.log_probs[list(ids)].sum() for ids in segmentations])
    return dict(zip(segmentations, weights / weights.sum()))


def collect_samples(model, texts, n_samples):
    """Return each text's samples as (ids, probability, inclusion probability)."""
    samples = defaultdict(list)
    seeds = mix64(np.arange(len(texts), dtype=np.uint64))
    for rows, columns in sample_batch(model, texts, seeds, n_samples):
        probs = np.exp(columns["log_prob"]), np.exp(columns["log_inclusion"])
        for row, ids, *sample_probs in zip(rows, columns["ids"].to_pylist(), *probs):
            samples[row].append((tuple(ids), *sample_probs))
    return [samples[row] for row in range(len(texts))]


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    library, model
):
    texts = ["the cat", "", "a", "in  it"]
    for text, samples in zip(texts, collect_samples(model, texts, 70)):
        expected = all_segmentations(library, model, text)
        assert len(samples) == len(expected)
        assert {ids: p for ids, p, _ in samples} == pytest.approx(expected)
        assert {inclusion_prob for _, _, inclusion_prob in samples} == {1}


def test_samples_without_replacement_with_unbiased_weights(library, model):
    expected = all_segmentations(library, model, "the cat")
    n_runs = 30_000
    runs = collect_samples(model, ["the cat"] * n_runs, 3)
    first_counts, second_counts = (
        Counter(samples[i][0] for samples in runs) for i in (0, 1)
    )
    weights = Counter()
    for ids, p, inclusion_prob in (sample for samples in runs for sample in samples):
        weights[ids] += p / inclusion_prob / n_runs

    def approx_prob(prob):
        return pytest.approx(prob, abs=4 * math.sqrt(prob / n_runs) + 1e-4)

    for ids, p in expected.items():
        second_prob = sum(
            q * p / (1 - q) for other_ids, q in expected.items() if other_ids != ids
        )
        assert first_counts[ids] / n_runs == approx_prob(p)
        assert second_counts[ids] / n_runs == approx_prob(second_prob)
        assert weights[ids] == approx_prob(p)


@settings(deadline=None)
@given(texts=st.lists(st.text(max_size=30) | st.text("ab \n▁"), min_size=1, max_size=4))
def test_decoded_samples_match_sentencepiece_round_trip(library, model, texts):
    for text, samples in zip(texts, collect_samples(model, texts, 3)):
        assert len({ids for ids, _, _ in samples}) == len(samples) > 0
        for ids, _, _ in samples:
            (decoded,) = model.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
            assert (
                decoded
                == library.decode(list(ids))
                == library.decode(library.encode(text))
            )


def test_unigram_segmentations_and_scores_match_sentencepiece(unigram_path):
    processor = SentencePieceProcessor(model_file=unigram_path)
    texts = ["abab", " aba  bé ", "b"]
    for text, samples in zip(
        texts, collect_samples(PieceModel(unigram_path), texts, 100)
    ):
        nbest = processor.nbest_encode_as_ids(text, 100)
        weights = np.exp([sum(processor.get_score(ids)) for ids in nbest])
        expected = dict(zip(map(tuple, nbest), weights / weights.sum()))
        assert {ids: p for ids, p, _ in samples} == pytest.approx(expected)


@settings(deadline=None)
@given(texts=st.lists(st.text("abé x日🙂", max_size=12), min_size=1, max_size=4))
def test_out_of_vocabulary_handling_matches_sentencepiece(unigram_path, texts):
    processor = SentencePieceProcessor(model_file=unigram_path)
    model = PieceModel(unigram_path)
    for text, samples in zip(texts, collect_samples(model, texts, 3)):
        assert len({ids for ids, _, _ in samples}) == len(samples) > 0
        for ids, _, _ in samples:
            (decoded,) = model.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
            assert (
                decoded
                == processor.decode(list(ids))
                == processor.decode(processor.encode(text))
            )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, path):
    rows = edge_case_rows()
    df, repartitioned_df = (
        sample_segmentations(documents(spark, rows, n), path, 2) for n in (1, 4)
    )
    actual = df.select("*", decode_pieces("ids", path).alias("decoded")).toArrow()
    assert_same_rows(actual.drop_columns("decoded"), repartitioned_df)
    expected = [
        (doc_id, n, text or "", True)
        for doc_id, text in rows
        for n in range(2 if text else 1)
    ]
    assert_same_rows(
        actual.select(["doc_id", "sample_no", "decoded", "round_trip"]), expected
    )
    assert sample_segmentations(documents(spark, []), path, 2).collect() == []


def test_invalid_ids_decode_to_placeholders(spark, path, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    unknown = library.decode([0])[1:]
    cases = [None, [], [1, 2], [lead_byte_id], [None], [10**6]]
    decoded = evaluate(
        spark, "ids array<int>", [(ids,) for ids in cases], decode_pieces("ids", path)
    )
    assert decoded == ["", "", "", "\N{REPLACEMENT CHARACTER}", unknown, unknown]


def test_sentencepiece_decodes_both_segmentations_of_each_document(
    spark, small_dir, library
):
    texts = column(small_dir, "documents", "text")
    actual = queries.document_segmentations(spark, small_dir).toArrow().to_pydict()
    assert len(set(zip(actual["doc_id"], map(tuple, actual["ids"])))) == 2 * len(texts)
    assert library.decode(actual["ids"]) == [
        texts[doc_id] for doc_id in actual["doc_id"]
    ]
