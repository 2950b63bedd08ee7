"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from gasboard.llm import near_duplicates, queries
from gasboard.llm.minhash import SYMBOL_DTYPE, MinHashScheme
from gasboard.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gasboard.operators.grouping import join_summary
from tests.builders import assert_matches_sql, assert_same_rows
from tests.llm.samples import edge_case_rows, documents, random_words, strings, text


def shingles(given_text):
    words = (given_text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts):
    shingle_sets = list(map(shingles, texts))
    groups = list(range(len(texts)))
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def test_signatures_within_radius_share_a_key_for_any_error_positions(spark):
    scheme = MinHashScheme(n_chunks=3, chunk_size=6, chunk_errors=2)
    rng = random.Random(0)
    balanced_errors = [0, 1, 2, 6, 7, 8, 12, 13, 14]
    random_errors = (rng.sample(range(18), scheme.radius) for _ in range(99))
    errors = [[], balanced_errors, balanced_errors[:-1], *random_errors]
    signatures = np.tile(np.arange(18, dtype=SYMBOL_DTYPE), (len(errors), 1))
    for node, positions in enumerate(errors):
        signatures[node, positions] += 100
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    keys = scheme.index_keys(
        spark.createDataFrame(rows, "node long, signature binary")
    ).collect()
    reference_keys = {key for node, key in keys if node == 0}
    assert {node for node, key in keys if key in reference_keys} == set(
        range(len(errors))
    ) - {1}


def test_signature_distance_estimates_jaccard_distance_with_binomial_variance():
    scheme = MinHashScheme()
    pairs = strings(
        *(text(seed, n_words) for seed in range(400) for n_words in (304, 404))
    )
    signatures = scheme.signatures(*scheme.shingle_sets(pairs))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.25, abs=1)
    assert distances.var() == pytest.approx(120 * 0.25 * 0.75, rel=0.25)


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    rng = random.Random(0)
    cluster = [
        apply_random_edits(random_words(0, 150), rng.randint(0, 7), rng)
        for _ in range(150)
    ]
    chain = [random_words(1, 400)[start : start + 100] for start in range(0, 300, 10)]
    same_passage = [random_words(2, 70) + random_words(10 + i, 25) for i in range(40)]
    borderline = [
        random_words(3, 104),
        random_words(3, 79),
        random_words(4, 104),
        random_words(4, 78),
    ]
    texts = [
        " ".join(words) for words in (*cluster, *chain, *same_passage, *borderline)
    ]
    texts += ["One  Two", "one\ntwo", "one two three", "É", "é", "", "", " ", None]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), block_shingles=12_000
    )
    assert_same_rows(groups_df.drop("text_hash"), brute_force_groups(texts))


@pytest.fixture
def sets_sent(spark, monkeypatch):
    """Count the full shingle sets sent to the tasks that verify candidate pairs."""
    accumulator = spark.sparkContext.accumulator(0)
    link_tile = near_duplicates._link_tile

    def count_and_link(tile, *args):
        accumulator.add(len(tile))
        return link_tile(tile, *args)

    monkeypatch.setattr(near_duplicates, "_link_tile", count_and_link)
    return accumulator


def test_near_duplicates_and_shared_passage_texts_are_sent_about_once(spark, sets_sent):
    rng = random.Random(0)
    cluster = [apply_random_edits(random_words(0, 150), 1, rng) for _ in range(300)]
    same_passage = [random_words(1, 40) + random_words(10 + i, 40) for i in range(300)]
    texts = [" ".join(words) for words in (*cluster, *same_passage)]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), block_shingles=30_000
    )
    assert_same_rows(groups_df.drop("text_hash"), brute_force_groups(texts))
    assert len(cluster) <= sets_sent.value < 1.5 * len(texts)


def test_large_cluster_outliers_match_brute_force(spark, monkeypatch):
    straggler_tiles_spy = Mock(wraps=near_duplicates._straggler_tiles)
    rng = random.Random(0)
    monkeypatch.setattr(near_duplicates, "_straggler_tiles", straggler_tiles_spy)
    texts = [
        " ".join(apply_random_edits(random_words(0, 150), n, rng))
        for n in [1] * 300 + [4, 5, 6] * 8
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), block_shingles=30_000
    )
    assert_same_rows(groups_df.drop("text_hash"), brute_force_groups(texts))
    straggler_tiles_spy.assert_called_once()


@pytest.fixture
def signatures_sent(spark, monkeypatch):
    """Count the signatures sent to the tasks that prefilter the remaining tiles."""
    accumulator = spark.sparkContext.accumulator(0)
    screen_tile = near_duplicates._screen_tile

    def count_and_screen(tile, *args):
        accumulator.add(len(tile))
        return screen_tile(tile, *args)

    monkeypatch.setattr(near_duplicates, "_screen_tile", count_and_screen)
    return accumulator


def test_similar_texts_below_threshold_do_not_cause_row_explosion(
    spark, monkeypatch, signatures_sent
):
    join_spy = Mock(wraps=join_summary)
    rng = random.Random(0)
    monkeypatch.setattr(near_duplicates, "join_summary", join_spy)
    cluster = [
        apply_random_edits(random_words(0, 150), n, rng) for n in [0] + [1, 6, 7] * 200
    ]
    texts = [" ".join(words) for words in (*cluster, random_words(0, 150)[:120])]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), block_shingles=30_000
    )
    assert_same_rows(groups_df.drop("text_hash"), brute_force_groups(texts))
    assert signatures_sent.value < 5 * len(texts)
    bucket_join_args = [
        call.args for call in join_spy.call_args_list if call.args[2] == ["leader"]
    ]
    assert sum(join_summary(*args).count() for args in bucket_join_args) < 25 * len(
        texts
    )


@pytest.mark.parametrize("min_percent", [50, 75, 90])
def test_every_cross_group_edge_has_a_host_in_a_shared_prefix_bucket(
    spark, min_percent
):
    rng = random.Random(min_percent)
    shingle_sets = [
        {*rng.sample(range(n), rng.randint(n * 2 // 3, n)), rng.randrange(-30, 30)}
        for n in [3, 12, 40, 200] * 60
    ]
    rows = [
        (node, node // 2, sorted(shingle_set))
        for node, shingle_set in enumerate(shingle_sets)
    ]
    pending_df = spark.createDataFrame(
        rows, "node long, group long, shingles array<long>"
    )
    prefix_df = near_duplicates._find_prefix_shingles(pending_df, min_percent)
    buckets = defaultdict(set)
    host_buckets = defaultdict(set)
    for leader, node, is_host in near_duplicates._build_prefix_buckets(
        prefix_df, min_percent
    ).collect():
        buckets[node].add(leader)
        host_buckets[node].update([leader] * is_host)
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if left // 2 != right // 2 and 100 * len(a & b) >= min_percent * len(a | b)
    ]
    assert len(edges) > 100
    assert all(
        host_buckets[left] & buckets[right] or host_buckets[right] & buckets[left]
        for left, right in edges
    )


def test_remaining_tiles_of_one_bucket_are_spread_across_partitions(spark):
    unresolved_df = spark.range(200).selectExpr(
        "id DIV 200 AS leader",
        "id AS node",
        "id AS group",
        "100L AS n_shingles",
        "X'0000' AS signature",
        "true AS host",
        "200L AS n_nodes",
        "200L AS n_hosts",
        "1L AS n_largest",
        "id > 0 AS open",
    )
    tiles_df = near_duplicates._build_remaining_tiles(
        unresolved_df.hint("merge"), 12_000, radius=0
    )
    assert len(set(tiles_df.selectExpr("spark_partition_id()").collect())) == 4


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = edge_case_rows()
    duplicates = [(None, text(3).upper()), (200, rows[6][1] + " more"), (300, text(4))]
    docs_df = documents(spark, [*rows, *duplicates])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        {(*row, "extra") for row in rows},
    )


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.near_duplicate_documents, sample_dir)
