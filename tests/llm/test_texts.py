"""Test word splitting, word hashing and training data sampling."""

import re
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gasboard.llm.corpus import in_fold, sample_labelled_docs
from gasboard.llm.texts import (
    NON_WHITESPACE,
    hash_ngrams,
    split_words,
    slice_text_batches,
)
from tests.builders import assert_same_rows
from tests.llm.samples import documents, strings, table


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é\x85 \n\v", max_size=40), min_size=1, max_size=6))
def test_splits_words_and_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", text.encode()) for text in texts]
    words = split_words(strings("skipped", *texts)[1:], NON_WHITESPACE)
    flat_words = words.strings().to_pylist()
    assert flat_words == [word for doc_words in expected for word in doc_words]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))

    pairs = [pair for doc_words in expected for pair in zip(doc_words, doc_words[1:])]
    pair_hashes, _ = hash_ngrams(hashes, words.offsets, 2)
    assert (
        len(set(pairs))
        == len(set(pair_hashes))
        == len(set(zip(pairs, pair_hashes, strict=True)))
    )


def test_slices_respect_max_bytes_without_splitting_a_text():
    batch = pa.record_batch({"text": ["ab", "cd", "a longer one", "", "e"]})
    slices = [
        part["text"].to_pylist() for part in slice_text_batches([batch], max_bytes=4)
    ]
    assert slices == [["ab", "cd"], ["a longer one"], ["", "e"]]


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    ids = [-7, 0, 1, 2, 3, 10**15]
    docs_df = documents(spark, [(doc_id, "") for doc_id in [*ids, None]])
    expected = [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in ids]
    assert_same_rows(
        docs_df.select("doc_id", in_fold(3, 1)), [*expected, (None, False)]
    )


def test_labelled_sample_respects_limit_and_deduplicates_valid_ids(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    labels_df = table(spark, "doc_id long, label int", label_rows)
    assert_same_rows(
        sample_labelled_docs(docs_df, labels_df, 2).drop("draw"), [(1, "a"), (0, "")]
    )
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1
