"""Tests for benchmark decontamination, checked against a brute-force sliding window search."""

import numpy as np
import pytest

from gasboard.llm import queries
from gasboard.llm.decontamination import drop_contaminated, find_benchmark_items
from gasboard.llm.simhash import HammingIndex, fingerprints
from tests.builders import assert_same_rows
from tests.llm.samples import (
    edge_case_rows,
    column,
    documents,
    random_words,
    table,
    text,
)


def make_benchmark_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


def max_window_similarity(item, words):
    """Return the highest Jaccard similarity between the item and any window, with unit shingle weights."""
    item_shingles = set(zip(item, item[1:], item[2:]))
    starts = range(max(len(words) - len(item), 0) + 1)
    windows = (words[start : start + len(item)] for start in starts)
    window_shingles = (set(zip(window, window[1:], window[2:])) for window in windows)
    return max(
        len(item_shingles & shingles) / len(item_shingles | shingles)
        for shingles in window_shingles
    )


def test_fingerprint_is_bitwise_majority_of_word_hashes():
    hashes = np.random.default_rng(0).integers(2**64, size=600, dtype=np.uint64)
    starts = np.array([0, 5, 9])
    stops = np.array([600, 6, 19])
    for start, stop, actual in zip(
        starts, stops, fingerprints(hashes, starts, stops).tolist()
    ):
        votes = [
            sum(word_hash >> bit & 1 for word_hash in hashes[start:stop].tolist())
            for bit in range(64)
        ]
        assert actual == sum(
            1 << bit for bit, n in enumerate(votes) if 2 * n > stop - start
        )


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 3), (3, 4), (14, 5)])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius, n_blocks):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=50, dtype=np.uint64)
    sizes = rng.integers(2, size=50)
    bit_flips = (
        rng.choice(64, radius + i % 2, replace=False).tolist() for i in range(2000)
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    probes = np.tile(indexed, 40) ^ flip_masks
    probe_sizes = rng.integers(2, size=2000)
    is_match = (np.bitwise_count(probes[:, None] ^ indexed) <= radius) & (
        probe_sizes[:, None] == sizes
    )
    actual = HammingIndex(indexed, sizes, radius, n_blocks).near(probes, probe_sizes)
    assert is_match.sum() > 400
    assert sorted(zip(*actual)) == sorted(zip(*np.nonzero(is_match)))


def test_finds_exact_reformatted_edited_and_truncated_items_in_any_block(spark):
    items = [
        random_words(100, 15),
        random_words(101, 40),
        [*random_words(102, 20), "größe"],
        random_words(103, 300),
    ]
    edited_item = [*items[1][:12], "other", *items[1][13:30], "added", *items[1][30:]]
    texts = [
        [*random_words(0, 5000), *items[0]],
        [*random_words(1, 30), *edited_item, *random_words(2, 30), *items[3]],
        items[1][:33],
        [*random_words(3, 50), *items[1][:12], *random_words(4, 50)],
        random_words(5, 80),
    ]
    similarities = [
        (doc_id, item_id, max_window_similarity(item, words))
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    reformatted_item = "“" + ",\n".join(items[2]).upper() + "”!!"
    docs_df = documents(spark, enumerate([*map(" ".join, texts), reformatted_item]))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_items(docs_df, benchmark_df, block_words=300)
    expected = (match for match in similarities if match[2] >= 0.5)
    assert_same_rows(matches_df.drop("first_word"), [*expected, (5, 2, 1)])
    assert (
        matches_df.count() == 5
        and matches_df.filter("doc_id = 0").first().first_word == 5000
    )


def test_shared_template_alone_does_not_match(spark):
    template = text(0, 30)
    benchmark_df = make_benchmark_df(
        spark, [(i, f"{template} {text(i, 12)}") for i in range(1, 200)]
    )
    docs_df = documents(
        spark, [(1, f"{template} {text(999, 12)}"), (2, f"{template} {text(7, 12)}")]
    )
    assert_same_rows(find_benchmark_items(docs_df, benchmark_df), [(2, 7, 0, 1.0)])


def test_drops_edge_case_rows_only_if_their_own_text_is_contaminated(spark):
    rows = edge_case_rows()
    docs_df = documents(spark, rows)
    items = [(1, text(3)), (1, text(3)), (None, text(1)), (2, None), (3, ""), (4, "x")]
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    expected = [row for row in rows if row[1] not in (text(1), text(3))]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_empty_documents_or_benchmark_yield_no_matches(spark):
    rows = [(1, text(1))]
    assert (
        find_benchmark_items(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )


def test_flags_contaminated_sample_documents(spark, sample_dir):
    items = column(sample_dir, "benchmark", "text", "item_id")
    texts = column(sample_dir, "documents", "text")
    item_ids_by_doc = {
        doc_id: [
            item_id
            for item_id, item in sorted(items.items())
            if item.casefold() in casefolded
        ]
        for doc_id, casefolded in zip(texts, map(str.casefold, texts.values()))
    }
    result_df = queries.benchmark_contamination(spark, sample_dir).drop("similarity")
    assert_same_rows(
        result_df, [(doc_id, bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()]
    )
