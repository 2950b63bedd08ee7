"""Test exact top-k vector search against a brute-force scan."""

import math

import numpy as np
import pytest

from gasboard.llm import queries
from gasboard.llm.vector_search import build_approximation_index, top_k
from tests.builders import assert_matches_sql, assert_same_rows
from tests.llm.samples import table


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(x * y for x, y in zip(query, vec)), i)
            for i, vec in rows
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("bits", [1, 6])
def test_ranking_matches_brute_force_with_ties_and_many_duplicates(spark, bits):
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-3, 4, size=(600, 8))
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(600).tolist(), vectors.tolist()))
    df = table(spark, "vec_id long, vector array<int>", rows)
    result_df = top_k(
        build_approximation_index(df, bits, page_rows=70),
        df.filter("vec_id < 40"),
        7,
        500,
    )
    assert_same_rows(
        result_df, brute_force_top_k(rows, [row for row in rows if row[0] < 40], 7)
    )


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.5, 2.0, -1.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1e100, 1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    df = table(spark, "vec_id long, vector array<double>", valid_rows + invalid_rows)
    result_df = top_k(build_approximation_index(df), df, k=9)
    assert_same_rows(
        result_df, brute_force_top_k(valid_rows, dict(valid_rows).items(), 9)
    )
    assert top_k(build_approximation_index(df.limit(0)), df, k=2).collect() == []
    assert top_k(build_approximation_index(df), df.limit(0), k=2).collect() == []


def test_nearest_embeddings_match_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(spark, queries.nearest_embeddings, sample_dir)
