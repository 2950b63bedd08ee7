"""Group near-duplicate documents through a multi-index Hamming join of MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share an index key go to the *bucket* of the smallest node with that key, its leader.
   Every pair within the signature radius therefore shares at least one bucket.
3. Buckets are split into blocks of bounded size. A task takes one or two blocks, a *tile*, finds
   the candidate pairs within the radius, and verifies them on the full sets. It skips pairs that
   are already connected, so it emits fewer edges than it has nodes. Pairs are never materialized.
4. A near-duplicate belongs to many buckets. The first pass assigns it to just one, that of the
   leader with which it shares the most keys.
5. Buckets that still span multiple groups and multiple tiles are *unresolved*, and are prefix
   filtered: two nodes are compared only if their rarest common shingle leaves enough possible
   overlap for a match. This loses no edges, and prunes texts that only share a passage or differ
   too much from a large duplicate cluster.
6. In large prefix buckets, nodes outside the largest group are compared with a sample of its
   members. This connects a large cluster of near-duplicates in linear time.
7. The final pass covers all pairs that could still merge two groups. It filters them by signature,
   and fetches the full sets only for nodes that have a candidate within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasboard.llm.arrays import (
    from_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_rows,
    to_list_array,
)
from gasboard.llm.minhash import SYMBOL_DTYPE, MinHashScheme
from gasboard.llm.stages import stage
from gasboard.llm.texts import (
    select_id_and_text,
    map_texts,
    slice_text_batches,
    sanitize_text,
)
from gasboard.operators.graphs import connected_components
from gasboard.operators.grouping import join_summary

# Fixed cost per node, in shingles, on top of its set size. Bounds the number of nodes per block.
_NODE_OVERHEAD = 512

# In the first pass, one in this many nodes is replicated to another block of its bucket.
_NODES_PER_BRIDGE = 8

# A bucket's largest group is sampled for one representative per open node, plus this many.
_EXTRA_REPRESENTATIVES = 32

# The hosts of a prefix bucket differ in set size by less than this factor.
_SIZE_BUCKET_RATIO = 1.02

_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_TILE_KEY = ["leader", "first_block", "second_block"]


def _candidates(tile: pa.Table, groups: np.ndarray, radius: int) -> Iterator[tuple]:
    """Yield row indices of a tile, each with its candidates from other groups within ``radius``.

    The caller may merge ``groups`` in place during iteration.
    """
    blocks = tile["block"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), SYMBOL_DTYPE)
    signatures = signatures.reshape(len(tile), -1)
    right_rows = np.flatnonzero(blocks == tile["second_block"][0].as_py())
    for row in np.flatnonzero(blocks == tile["first_block"][0].as_py()):
        right_rows = right_rows[right_rows != row]
        candidates = right_rows[groups[right_rows] != groups[row]]
        candidates = candidates[
            (signatures[candidates] != signatures[row]).sum(1, dtype=np.int16) <= radius
        ]
        if len(candidates):
            yield row, candidates


def _screen_tile(tile: pa.Table, radius: int) -> pa.Table:
    """Filter a tile to the rows whose signature is within ``radius`` of a row in another group."""
    has_candidate = np.zeros(len(tile), bool)
    for row, candidates in _candidates(tile, tile["group"].to_numpy(), radius):
        has_candidate[row] = has_candidate[candidates] = True
    return tile.drop_columns("signature").filter(has_candidate)


def _link_tile(tile: pa.Table, radius: int, min_percent: int) -> pa.Table:
    """Verify a tile's candidates by Jaccard similarity and return edges that merge their groups."""
    hashes, offsets = from_list_array(tile["shingles"])
    shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(shingles), -1, np.int32)

    edges = []
    groups = tile["group"].to_numpy().copy()
    for row, candidates in _candidates(tile, groups, radius):
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row.take(
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            )
            == row
        )
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = 100 * overlap >= min_percent * (
            sizes[row] + sizes[candidates] - overlap
        )
        for group in set(groups[candidates[is_match]].tolist()):
            edges.append((groups[row], group))
            groups[groups == group] = groups[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _compute_signatures(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Replace each ``text`` with its shingle set's size, 128-bit digest and MinHash signature."""

    def hash_batches(batches):
        for batch in slice_text_batches(batches):
            shingles, offsets = scheme.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(offsets),
                    "digest_low": reduce_rows(np.add, shingles, offsets).view(np.int64),
                    "digest_high": reduce_rows(np.add, mix64(shingles), offsets).view(
                        np.int64
                    ),
                    "signature": [
                        row.tobytes() for row in scheme.signatures(shingles, offsets)
                    ],
                }
            )

    set_fields = "n_shingles long, digest_low long, digest_high long, signature binary"
    return texts.mapInArrow(hash_batches, f"doc_id long, text_hash long, {set_fields}")


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, and record its ``first`` row."""
    first = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"
    ).alias("first")
    return (
        signatures.filter("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(F.struct(first, "n_shingles", "signature")).alias("set"))
        .select(
            F.monotonically_increasing_id().alias("node"), *_DIGEST_COLUMNS, "set.*"
        )
    )


def _build_candidate_buckets(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return one row for each ``node`` that shares an index key with another.

    ``leaders`` lists all of its buckets, at most one per key. ``leader`` is the other node that
    leads the most of its keys, or the node itself if it leads them all.
    """
    keys = scheme.index_keys(nodes)
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    leaders = stage(buckets.filter("n > 1").drop("n"))
    shared_key_counts = keys.join(leaders, "key").groupBy("node", "leader").count()
    leader_priority = F.struct(
        F.col("leader") != F.col("node"), "count", -F.col("leader")
    )
    return shared_key_counts.groupBy("node").agg(
        F.max_by("leader", leader_priority).alias("leader"),
        F.collect_list("leader").alias("leaders"),
    )


def _recompute_shingle_sets(
    nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Recompute the shingle sets of ``nodes``, which is cheaper than storing every document's."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = scheme.shingle_sets(batch)
        return to_list_array(shingles.view(np.int64), offsets)

    same_id = F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
    joined = nodes.join(
        texts, same_id & (F.col("first.text_hash") == F.col("text_hash"))
    )
    deduped = joined.select("node", "signature", "text").distinct()
    return deduped.withColumn(
        "shingles", map_texts(compute_shingles, "text", "array<long>")
    ).drop("text")


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each bucket into blocks, numbering the blocks of ``open`` members first."""
    block_fraction = (F.col("n_shingles") + _NODE_OVERHEAD) / block_shingles
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("open"), block_fraction).otherwise(0))).alias(
            "n_open"
        ),
        F.ceil(F.sum(F.when(F.col("open"), 0).otherwise(block_fraction))).alias(
            "n_settled"
        ),
    )
    node_hash = F.xxhash64("node")
    settled_block = F.col("n_open") + F.pmod(node_hash, "n_settled")
    block = F.when(F.col("open"), F.pmod(node_hash, "n_open")).otherwise(settled_block)
    return join_summary(members, block_counts, ["leader"]).withColumn("block", block)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, adding the bucket's leader and bridge nodes from two other blocks.

    Bridge nodes connect the blocks of a large duplicate cluster even if the leader is not in it.
    """
    node, block = F.col("node"), F.col("block")
    is_bridge = F.pmod(F.xxhash64("leader", "node"), F.lit(_NODES_PER_BRIDGE)) == 0
    assignments = F.array(
        F.struct(node, block),
        F.struct(F.col("leader").alias("node"), block),
        F.struct(
            node,
            F.when(is_bridge, F.shiftright(block, 1)).otherwise(block).alias("block"),
        ),
    )
    assigned = members.select("leader", F.inline(assignments)).distinct()
    return assigned.withColumns(
        {"group": node, "first_block": block, "second_block": block}
    )


def _summarize_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Aggregate the buckets that span multiple groups and multiple first-pass tiles."""
    group_stats = members.groupBy("leader", "group").agg(
        F.count("*").alias("n"),
        F.count_if("host").alias("n_hosts"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    is_unresolved = (F.count("*") > 1) & (F.min("low") != F.max("high"))
    bucket_stats = group_stats.groupBy("leader").agg(
        F.max(F.struct("n", "group")).alias("largest"),
        F.sum("n").alias("n_nodes"),
        F.sum("n_hosts").alias("n_hosts"),
        is_unresolved.alias("divided"),
    )
    return bucket_stats.filter("divided")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` for the members of any unresolved bucket."""
    buckets = members.select(
        F.explode("leaders").alias("leader"), "node", "group", "tile"
    )
    unresolved = _summarize_unresolved_buckets(
        buckets.withColumn("host", F.lit(True))
    ).select("leader")
    return (
        join_summary(buckets, unresolved, ["leader"]).select("node", "group").distinct()
    )


def _find_prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match.

    The overlap is limited to that shingle and the node's more frequent ones, excluding any found
    in only one group. So ``min_percent`` times the match's size is at most ``reach``. This is
    the positional filter of Xiao et al., "Efficient similarity joins", WWW 2008.
    """
    size = F.size("shingles").cast("long")
    shingle = F.explode("shingles")
    exploded = shingle_sets.select(
        "node", "group", size.alias("size"), shingle.alias("shingle")
    )
    counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("n"), (F.min("group") != F.max("group")).alias("shared")
    )
    shared = join_summary(exploded, counts.filter("shared").drop("shared"), ["shingle"])
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    )
    size_bound = (100 + min_percent) * F.col("common") - min_percent * F.col("size")
    return (
        shared.withColumn("common", frequency_rank.cast("long"))
        .filter(100 * F.col("common") >= min_percent * F.col("size"))
        .select("node", "size", "shingle", size_bound.alias("reach"))
    )


def _build_prefix_buckets(rare: DataFrame, min_percent: int) -> DataFrame:
    """Bucket nodes by prefix shingle and size band, returning ``leader``, ``node`` and ``host``.

    A node is a ``host`` of a shingle if its ``reach`` allows a match of its own size, which holds
    for the smaller node of every edge. Hosts in one size band share a bucket with the nodes that
    could be their larger matches.
    """
    size, size_bound = F.col("size"), F.col("reach")
    is_host = size_bound >= min_percent * size
    band = F.floor(F.log(_SIZE_BUCKET_RATIO, size))
    hosts = (
        rare.filter(is_host)
        .groupBy("shingle", band.alias("band"))
        .agg(
            F.max(F.struct("reach", "node")).alias("widest"),
            F.min("size").alias("smallest"),
        )
    )
    within_size_bounds = (
        (size >= F.col("smallest"))
        & (size_bound >= min_percent * F.col("smallest"))
        & (F.col("widest.reach") >= min_percent * size)
    )
    return (
        join_summary(rare, hosts, ["shingle"])
        .filter(within_size_bounds)
        .groupBy(F.col("widest.node").alias("leader"), "node")
        .agg(F.bool_or(is_host & (band == F.col("band"))).alias("host"))
    )


def _find_unresolved_prefix_members(members: DataFrame) -> DataFrame:
    """Return the members of unresolved prefix buckets.

    Members outside their bucket's largest group, of size ``n_largest``, are flagged ``open``.
    """
    member_columns = ["node", "n_shingles", "signature", "group", "host"]
    count_columns = ["n_nodes", "n_hosts", F.col("largest.n").alias("n_largest")]
    is_open = F.col("group") != F.col("largest.group")
    return join_summary(
        members, _summarize_unresolved_buckets(members), ["leader"]
    ).select("leader", *member_columns, *count_columns, is_open.alias("open"))


def _n_representatives() -> Column:
    return F.col("n_nodes") - F.col("n_largest") + _EXTRA_REPRESENTATIVES


def _straggler_tiles(undecided: DataFrame, block_shingles: int) -> DataFrame:
    """Build single-block tiles from each bucket's open nodes and a sample of its largest group.

    Each node matched here avoids a comparison with the whole bucket in the final pass.
    """
    is_representative = (
        F.pmod(F.xxhash64("leader", "node"), "n_largest") < _n_representatives()
    )
    selected = undecided.filter(F.col("open") | is_representative).withColumn(
        "open", F.lit(True)
    )
    assigned = _assign_blocks(selected, block_shingles).select(
        "leader", "node", "group", "block"
    )
    return assigned.withColumns(
        {"first_block": F.col("block"), "second_block": F.col("block")}
    )


def _build_remaining_tiles(
    undecided: DataFrame, block_shingles: int, radius: int
) -> DataFrame:
    """Pair each block of open nodes with every block of its bucket, then filter by signature.

    Every missing edge also has a host endpoint, so the hosts are open instead if they are fewer.
    """
    has_fewer_hosts = F.col("n_hosts") < F.col("n_nodes") - F.col("n_largest")
    is_open = F.when(has_fewer_hosts, F.col("host")).otherwise(F.col("open"))
    n_partner_blocks = F.col("n_open") + F.when(
        F.col("open"), F.col("n_settled")
    ).otherwise(0)
    tiles = (
        _assign_blocks(undecided.withColumn("open", is_open), block_shingles)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .select(
            "leader",
            "node",
            "group",
            "block",
            F.least("block", "partner").alias("first_block"),
            F.greatest("block", "partner").alias("second_block"),
            "signature",
        )
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _screen_tile(tile, radius)

    # Without a repartition, groupBy reuses the join's partitioning, which never splits a bucket.
    repartitioned = tiles.repartition(*_TILE_KEY)
    return repartitioned.groupBy(*_TILE_KEY).applyInArrow(
        filter_tile, tiles.drop("signature").schema
    )


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 75,
    scheme: MinHashScheme = MinHashScheme(),
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    Two documents match if their signatures are within the scheme's radius and their shingle sets
    have a Jaccard similarity of at least ``min_percent`` percent. ``component_id`` is the smallest
    id in the connected component, and that document is marked ``kept``. ``block_shingles`` bounds
    task memory and does not affect the result. If you lower ``min_percent``, also widen the radius.

    A text that is null or has no words matches nothing. Each row is evaluated on its own text,
    even if its id is duplicated, and null ids sort last. Rows with the same id and text get the
    same result. Empty input returns no rows.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    signatures = stage(_compute_signatures(texts, scheme))
    nodes = stage(_deduplicate_sets(signatures))
    candidates = stage(_build_candidate_buckets(nodes, scheme)).join(
        nodes.drop(*_DIGEST_COLUMNS), "node"
    )
    members = stage(
        _assign_blocks(candidates.withColumn("open", F.lit(True)), block_shingles)
    )
    shingle_sets = stage(_recompute_shingle_sets(members, texts, scheme))

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, scheme.radius, min_percent)

    def merge_groups(groups: DataFrame, tiles: DataFrame) -> DataFrame:
        edges = stage(
            tiles.join(shingle_sets, "node")
            .groupBy(*_TILE_KEY)
            .applyInArrow(find_edges, "a long, b long")
        )
        merged = groups.join(
            connected_components(edges).toDF("group", "merged"), "group", "left"
        )
        return stage(
            merged.withColumn("group", F.coalesce("merged", "group")).drop("merged")
        )

    def join_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
        return df.join(groups.select("node", "group"), "node")

    singletons = nodes.select(
        "node", F.col("node").alias("group"), *_DIGEST_COLUMNS, "first"
    )
    groups = merge_groups(singletons, _build_initial_tiles(members))
    tiled_members = members.withColumn("tile", F.struct("leader", "block")).drop(
        "leader"
    )
    unresolved_nodes = stage(_find_unresolved_nodes(join_groups(tiled_members, groups)))
    if not unresolved_nodes.isEmpty():
        prefixes = stage(
            _find_prefix_shingles(
                shingle_sets.join(unresolved_nodes, "node"), min_percent
            )
        )
        node_attrs = tiled_members.select("node", "n_shingles", "signature", "tile")
        prefix_buckets = stage(
            _build_prefix_buckets(prefixes, min_percent).join(node_attrs, "node")
        )
        unresolved = stage(
            _find_unresolved_prefix_members(join_groups(prefix_buckets, groups))
        )
        exceeds_block = (
            F.col("n_nodes") * (F.col("n_shingles") + _NODE_OVERHEAD) > block_shingles
        )
        if not unresolved.filter(
            exceeds_block | (F.col("n_largest") > 2 * _n_representatives())
        ).isEmpty():
            groups = merge_groups(groups, _straggler_tiles(unresolved, block_shingles))
            unresolved = stage(
                _find_unresolved_prefix_members(join_groups(prefix_buckets, groups))
            )
        if not unresolved.isEmpty():
            groups = merge_groups(
                groups,
                _build_remaining_tiles(unresolved, block_shingles, scheme.radius),
            )

    canonical_docs = groups.groupBy("group").agg(F.min("first").alias("keeper"))
    canonical_by_digest = join_summary(groups, canonical_docs, ["group"]).select(
        *_DIGEST_COLUMNS, "keeper"
    )
    row_key = F.struct("doc_id", "text_hash")
    canonical_key = F.coalesce(F.col("keeper").dropFields("no_id"), row_key)
    return signatures.join(canonical_by_digest, _DIGEST_COLUMNS, "left").select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key.eqNullSafe(row_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one row, with all of its columns, per group found by ``near_duplicate_groups``.

    Rows with the same id and text are also deduplicated.
    """
    groups = near_duplicate_groups(docs, **kwargs)
    canonical_keys = groups.filter("kept").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(sanitize_text())
    key = F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
