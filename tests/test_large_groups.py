"""Tests that operators which partition large groups match naive reference implementations."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gasboard.analytics.networks import count_neighbours
from gasboard.operators.graphs import find_best_routes, connected_components
from gasboard.operators.grouping import join_summary
from gasboard.operators.ordering import (
    RANGE_PARTITION_ID,
    with_range_partition_id,
    with_prefix_max,
    with_prefix_sum,
    with_preceding,
)
from gasboard.operators.similarity import find_similar_sets
from gasboard.quality.reruns import near_duplicate_files
from tests import expected
from tests.builders import DAY, assert_same_rows, write_tables


@pytest.fixture
def configure(spark):
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_large_group_is_split_into_balanced_range_partitions(spark):
    df = spark.range(20_000).withColumn("key", F.lit(1))
    sizes = (
        with_range_partition_id(df, ["key", "id"])
        .groupBy(RANGE_PARTITION_ID)
        .count()
        .collect()
    )
    assert len(sizes) == 4
    assert max(size for _, size in sizes) < 7_000


def test_window_operators_handle_frames_spanning_multiple_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(-9, 50))
        for position in range(60)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    args = df, ["key"], ["place"], "result", F.col("value")

    def iter_expected(agg_fn):
        for key, position, value in rows:
            yield key, position, value, agg_fn(
                [row[2] for row in rows[:position] if row[0] == key]
            )

    assert_same_rows(with_prefix_sum(*args), iter_expected(sum))
    assert_same_rows(
        with_prefix_max(*args), iter_expected(lambda values: max(values, default=None))
    )
    assert_same_rows(
        with_preceding(*args, depth=7), iter_expected(lambda values: values[-7:])
    )


def test_join_summary_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000).withColumn("key", F.least("id", F.lit(1_000)))
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [int, "é{}".format], ids=["numbers", "text"])
def test_connected_components_handles_long_chains_across_partitions(spark, name):
    nodes = [name(i) for i in random.Random(0).sample(range(900), 900)]
    chain = nodes[:500]
    star = nodes[500:850]
    ring = nodes[850:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += itertools.pairwise([*ring, *ring])
    edges_df = spark.createDataFrame(sorted(edges), ["a", "b"])
    components = defaultdict(list)
    for node, component in connected_components(edges_df, share=40).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, ring))
    )


def test_best_routes_match_iterative_edge_relaxation(spark):
    randrange = random.Random(0).randrange
    edges = [(randrange(25), randrange(30), randrange(1, 99)) for _ in range(70)]
    bottlenecks, hops = {0: 2**63 - 1}, {0: 0}
    for node, target, capacity in edges * len(edges):
        if node in hops:
            bottlenecks[target] = max(
                bottlenecks.get(target, 0), min(bottlenecks[node], capacity)
            )
            hops[target] = min(hops.get(target, 99), hops[node] + 1)
    edges_df = spark.createDataFrame(edges, "node long, target long, capacity long")
    assert len(hops) > 15
    assert_same_rows(
        find_best_routes(edges_df, 0, 1),
        [(dst, bottlenecks[dst], hops[dst]) for dst in hops],
    )


def test_neighbour_counts_are_exact_for_large_and_small_hubs(spark):
    rng = random.Random(0)
    sizes = [40, 30, 12, 6, 5, 4, 3, 3, 2, 2, 1]
    hubs = {
        str(hub): set(rng.sample(range(70), size)) for hub, size in enumerate(sizes)
    }
    memberships = [(line, hub) for hub, lines in hubs.items() for line in lines]
    memberships_df = spark.createDataFrame(memberships, "line_id long, hub_code string")
    assert_same_rows(
        count_neighbours(memberships_df, small_hub=5),
        {
            (
                line,
                len(set().union(*(lines for lines in hubs.values() if line in lines)))
                - 1,
            )
            for line, _ in memberships
        },
    )


@pytest.mark.parametrize("threshold", [0.8, 2 / 3])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    sets = list(
        {frozenset(rng.sample(range(15), rng.randint(1, 15))) for _ in range(300)}
    )
    sets_df = spark.createDataFrame(
        [*enumerate(map(list, sets))], "set_id int, items array<int>"
    )
    similar_df = find_similar_sets(sets_df, threshold).select(
        F.least("set_a", "set_b"), F.greatest("set_a", "set_b"), "similarity"
    )
    pairs = itertools.combinations(enumerate(sets), 2)
    scored_pairs = (
        (id_a, id_b, len(a & b) / len(a | b)) for (id_a, a), (id_b, b) in pairs
    )
    assert_same_rows(
        similar_df, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


def test_near_duplicate_pairs_are_complete_with_many_identical_files(spark, tmp_path):
    csv_texts = ["A\n1\n2\n3\n4"] * 250 + ["A\n1\n2\n3\n4\n5"] * 120
    files = [
        {"file_name": f"a_data_{DAY}_{i}.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]
    data_dir = write_tables(tmp_path, saved_files=files)
    assert_same_rows(
        near_duplicate_files(spark, data_dir), expected.near_duplicate_files(data_dir)
    )
