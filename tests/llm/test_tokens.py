"""Test token counts and the token store against the tokenizers library."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gasboard.llm import byte_bpe, queries
from gasboard.llm.byte_bpe import ByteBpe
from gasboard.llm.corpus import tokenizer_file
from gasboard.llm.token_counts import count_tokens
from gasboard.llm.token_shards import TokenStore, write_token_store
from gasboard.llm.wavelet import WaveletMatrix
from tests.builders import assert_same_rows
from tests.llm.samples import edge_case_rows, column, documents, strings, text

FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0\u3000'stmd1½é!_日🙂",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
]
TRICKY_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def ours(path):
    return ByteBpe(path)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda doc_text: tokenizer.encode(
        doc_text or "", add_special_tokens=False
    ).ids


@settings(deadline=None, max_examples=600)
@given(texts=st.lists(TRICKY_TEXT, min_size=1, max_size=5))
def test_two_step_encoding_matches_reference_tokenizer(ours, encode, texts):
    ids, offsets = ours.encode(strings(*texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_pre_token_cache_eviction_does_not_change_ids(path, encode, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_BYTES", 500)
    tokenizer = ByteBpe(path)
    for seed in range(5):
        assert tokenizer.encode(strings(text(seed)))[0].tolist() == encode(text(seed))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe(tokenizer_file("word_bpe_49k.json"))


def test_counts_edge_case_rows_through_both_join_branches(spark, path, encode):
    rows = edge_case_rows()
    expected = [
        (doc_id, len((doc or "").encode()), len(encode(doc))) for doc_id, doc in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), path, frequent_terms=20), expected
    )


def test_counts_and_stores_tokens_of_sample_documents(spark, small_dir, encode):
    texts = dict(sorted(column(small_dir, "documents", "text").items()))
    token_ids = {doc_id: encode(doc_text) for doc_id, doc_text in texts.items()}
    assert_same_rows(
        queries.document_token_counts(spark, small_dir),
        [
            (i, len(texts[i].encode()), len(ids), len(ids) > 1024)
            for i, ids in token_ids.items()
        ],
    )
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in token_ids.values()]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        token_ids, starts, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos)
    )
    assert_same_rows(queries.stored_token_ids(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("size", "n_values"), [(1, 1), (512, 2), (1500, 256), (140_000, 70_000)]
)
def test_wavelet_matrix_queries_match_plain_array(size, n_values):
    rng = np.random.default_rng(size)
    values = rng.integers(n_values, size=size).astype(np.int32)
    matrix = WaveletMatrix.of(values)
    assert np.array_equal(matrix.values(), values)
    positions = rng.integers(size, size=200)
    assert np.array_equal(matrix.access(positions), values[positions])
    for value in [*values[positions[:5]], n_values + 1]:
        occurrences = np.flatnonzero(values == value)
        assert np.array_equal(
            matrix.select(value, np.arange(len(occurrences))), occurrences
        )
        for stop in (0, size // 3, size):
            assert matrix.rank(value, stop) == (occurrences < stop).sum()


def test_store_round_trips_edge_case_rows_and_supports_lookups(
    spark, path, encode, tmp_path
):
    rows = edge_case_rows()
    store_dir = str(tmp_path / "tokens")
    write_token_store(
        documents(spark, rows), store_dir, path, end_id=7, shard_tokens=100
    )
    (tmp_path / "tokens" / "shards" / "left-by-a-lost-task.wavelet").write_bytes(
        b"half"
    )
    store = TokenStore(spark, store_dir)
    docs = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in docs] == [None, *range(7), 100, 100, 101, 101]
    assert [row.start for row in docs[1:]] == list(
        accumulate(row.n_tokens for row in docs[:-1])
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in docs],
        [(doc_id, [*encode(doc_text), 7]) for doc_id, doc_text in rows],
    )

    tokens = np.frombuffer(b"".join(row.ids for row in docs), "<u4").tolist()
    assert sum(
        map(os.path.getsize, (tmp_path / "tokens" / "shards").iterdir())
    ) < 2 * len(tokens)
    start = len(tokens) - 400
    assert_same_rows(store.tokens(start, start + 999), enumerate(tokens[start:], start))
    assert_same_rows(
        store.counts([7, 50256, 60000]), [(7, len(rows)), (50256, 1), (60000, 0)]
    )
    eos_occurrences = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in docs
    ]
    assert_same_rows(store.occurrences(7), eos_occurrences)


def test_empty_input_has_no_tokens_and_existing_store_is_not_overwritten(
    spark, path, tmp_path
):
    empty_df = documents(spark, [])
    store_dir = str(tmp_path / "tokens")
    assert count_tokens(empty_df, path).collect() == []
    assert (
        write_token_store(empty_df, store_dir, path, end_id=2).documents().collect()
        == []
    )
    with pytest.raises(FileExistsError, match="already holds a token store"):
        write_token_store(documents(spark, [(1, text(1))]), store_dir, path, end_id=2)
    assert list((tmp_path / "tokens" / "shards").iterdir()) == []
