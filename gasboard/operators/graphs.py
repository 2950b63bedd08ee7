"""Connected components and widest/shortest path search over edge DataFrames.

Both are iterative and materialize each iteration to shared storage to truncate the lineage.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.operators.grouping import join_summary
from gasboard.workspace import materialize

# Number of edges a task contracts locally at a time before the shuffle.
EDGES_PER_CHUNK = 500_000

# The route search merges its accumulated update DataFrames once their count exceeds this limit.
_IMPROVEMENTS_PER_MERGE = 8


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of ``size`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within ``edges``."""
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = nodes.dictionary_encode()
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    sorted_nodes = encoded.dictionary.take(rank_order)
    return pa.record_batch({"node": sorted_nodes, "root": sorted_nodes.take(root)})


def connected_components(edges: DataFrame, share: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return ``(node, component)`` for each node of the undirected edges ``(a, b)``.

    The label is an arbitrary node of the component. Each iteration merges every node into the
    nearby node with the lowest random rank (randomised contraction, Bögeholz et al. 2020). This
    removes a constant fraction of the nodes, so even a long chain takes O(log n) iterations.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    for iteration in itertools.count():
        ranks = {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(iteration))
            for endpoint in ("a", "b")
        }
        star_edges = materialize(
            edges.select("a", "b")
            .withColumns(ranks)
            .mapInArrow(
                lambda batches: map(_build_star_edges, _rebatch(batches, share)),
                f"node {node_type}, root {node_type}",
            )
        )
        min_rank_root = F.min(F.struct(F.xxhash64("root", F.lit(iteration)), "root"))[
            "root"
        ]
        mapping = materialize(
            star_edges.groupBy("node").agg(
                min_rank_root.alias("component"),
                (F.min("root") != F.max("root")).alias("torn"),
            )
        )
        mappings.append(mapping.drop("torn"))
        if mapping.filter("torn").isEmpty():
            break
        edges = (
            star_edges.join(mappings[-1].toDF("node", "a"), "node")
            .join(mappings[-1].toDF("root", "b"), "root")
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def with_component(
    members: DataFrame, member_col: str, links: DataFrame, share: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a ``component`` label that groups members transitively connected by shared links.

    ``links`` contains ``member_col`` and the non-null key columns that identify a link.
    Each member is connected to the link's smallest member, which avoids pairwise edges.
    """
    link_keys = [column for column in links.columns if column != member_col]
    shared_links = (
        links.groupBy(*link_keys)
        .agg(F.min(member_col).alias("a"), F.max(member_col).alias("last"))
        .filter(F.col("a") != F.col("last"))
    )
    edges = (
        join_summary(links, shared_links, link_keys)
        .select("a", F.col(member_col).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    labels = connected_components(edges, share).withColumnRenamed("node", member_col)
    return members.join(labels, member_col, "left").withColumn(
        "component", F.coalesce("component", member_col)
    )


def _merge_best_routes(routes: list[DataFrame]) -> DataFrame:
    agg_exprs = F.max("width").alias("width"), F.min("hops").alias("hops")
    return reduce(DataFrame.union, routes).groupBy("node").agg(*agg_exprs)


def find_best_routes(
    edges: DataFrame, origin: str | int, hops_per_iteration: int = 4
) -> DataFrame:
    """Traverse directed edges ``(node, target, capacity)`` from the node ``origin``.

    Returns ``(node, width, hops)`` for each reachable node. ``width`` is the maximum bottleneck
    (smallest edge) capacity of any route, and ``hops`` is the minimum edge count of any route.

    Each iteration expands the frontier of improved routes by up to ``hops_per_iteration`` joins
    and materializes only the nodes whose width or hop count improves.
    """
    edges = materialize(edges.select("node", "target", "capacity"))
    frontier = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(origin).cast(edges.schema["node"].dataType).alias("node"),
        F.lit(np.iinfo(np.int64).max).alias("width"),
        F.lit(0).alias("hops"),
    )
    next_hop_cols = [
        F.col("target").alias("node"),
        F.least("width", "capacity").alias("width"),
        (F.col("hops") + 1).alias("hops"),
    ]
    updates = []
    while not frontier.isEmpty():
        updates.append(frontier)
        if len(updates) > _IMPROVEMENTS_PER_MERGE:
            updates = [materialize(_merge_best_routes(updates))]
        reached = [frontier]
        for _ in range(hops_per_iteration):
            reached.append(
                _merge_best_routes(
                    [reached[-1].join(edges, "node").select(*next_hop_cols)]
                )
            )
        known_routes = _merge_best_routes(updates).toDF(
            "node", "known_width", "known_hops"
        )
        frontier = materialize(
            _merge_best_routes(reached[1:])
            .join(known_routes, "node", "left")
            .filter("known_hops IS NULL OR width > known_width OR hops < known_hops")
            .select(
                "node",
                F.greatest("width", "known_width"),
                F.least("hops", "known_hops"),
            )
            .toDF("node", "width", "hops")
        )
    return _merge_best_routes(updates)
