"""Exact maximum inner product search using a vector-approximation file (VA-file).

Each component is quantised to a cell of a few bits, which is enough to bound a vector's score
against a query. Exact vectors are then scored in descending order of their upper bound (the
lower bound on distance, taken as the negative inner product) until no remaining candidate can
enter the top k. See Weber, Schek and Blott, VLDB 1998.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gasboard.llm.arrays import from_list_array, places, to_list_array
from gasboard.llm.stages import search_in_blocks, broadcast_with_classes

_QUERY_BATCH_SIZE = 256
_NO_ID = np.iinfo(np.int64).max


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, str]:
    """Return rows with a non-null id and a finite vector, and the element type (long or double)."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    element_type = "long" if "int" in dict(vectors.dtypes)["vector"] else "double"
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return (
        valid_df.withColumn("vector", F.col("vector").cast(f"array<{element_type}>")),
        element_type,
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding the shorter ones."""
    values, offsets = from_list_array(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), max(1, sizes.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def build_approximation_index(
    vectors: DataFrame, bits: int = 6, page_rows: int = 4096
) -> DataFrame:
    """Build a VA-file index from ``vec_id`` and ``vector``, as a DataFrame that can be saved.

    Each row is a page of up to ``page_rows`` vectors: their ids, quantised ``cells``, ``exact``
    components, and a per-dimension grid of ``2 ** bits`` cells of equal ``width``. Rows with a
    null id, a null vector, or a null or non-finite component are dropped.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    valid_df, element_type = _filter_valid_vectors(vectors)

    def build_pages(batches):
        for batch in batches:
            for start in range(0, len(batch), page_rows):
                page = batch.slice(start, page_rows)
                exact = _to_padded_matrix(page["vector"])
                origin = exact.min(axis=0).astype(float)
                width = (exact.max(axis=0) - origin) / 2**bits
                cells = np.minimum(
                    (exact - origin) / np.where(width, width, 1), 2**bits - 1
                )
                arrays = {"ids": page["vec_id"], "origin": origin, "width": width}
                arrays["exact"] = exact.ravel()
                columns = {
                    name: to_list_array(x, [0, len(x)]) for name, x in arrays.items()
                }
                yield pa.record_batch(
                    columns | {"cells": [cells.astype(np.uint8).tobytes()]}
                )

    grid_schema = "origin array<double>, width array<double>"
    schema = (
        f"ids array<long>, {grid_schema}, exact array<{element_type}>, cells binary"
    )
    return valid_df.mapInArrow(build_pages, schema)


class _IndexPage:
    """One page of the index, truncated to the query dimensionality."""

    def __init__(self, row: pa.StructScalar, n_dimensions: int):
        origin, width = (
            row[name].values.to_numpy()[:n_dimensions] for name in ("origin", "width")
        )
        self.ids = row["ids"].values.to_numpy()
        self.exact = (
            row["exact"].values.to_numpy().reshape(len(self.ids), -1)[:, :n_dimensions]
        )
        cells = np.frombuffer(row["cells"].as_buffer(), np.uint8).reshape(
            len(self.ids), -1
        )
        self.centres = origin + (cells[:, :n_dimensions] + 0.5) * width
        # Add a small tolerance so the bounds hold despite floating-point rounding.
        self.radius = width / 2 + 1e-9 * (np.abs(self.centres).max(axis=0) + width)


class _TopKCandidates:
    """The running top ``k`` vectors for each query in a batch."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._no_score = -np.inf if queries.dtype.kind == "f" else -_NO_ID
        self._scores = np.full((len(queries), k), self._no_score, queries.dtype)
        self._ids = np.full((len(queries), k), _NO_ID)

    def visit(self, page: _IndexPage) -> None:
        queries = self._queries[:, : len(page.radius)]
        k = self._k
        estimates = queries @ page.centres.T
        max_error = np.abs(queries) @ page.radius
        not_self = self._query_ids[:, None] != page.ids
        threshold = self._scores[:, -1].astype(float)
        if len(page.ids) >= k:
            kth_estimate = np.partition(
                np.where(not_self, estimates, -np.inf), -k, axis=1
            )[:, -k]
            threshold = np.maximum(threshold, kth_estimate - max_error)
        query_idx, row_idx = np.nonzero(
            not_self & (estimates >= (threshold - max_error)[:, None])
        )
        upper_bounds = estimates[query_idx, row_idx] + max_error[query_idx]

        pending = np.lexsort((-upper_bounds, query_idx))
        n_reads = k
        while len(pending):
            in_batch = places(query_idx[pending]) < n_reads
            batch_query_idx = query_idx[pending[in_batch]]
            batch_row_idx = row_idx[pending[in_batch]]
            scores = np.einsum(
                "ij,ij->i", queries[batch_query_idx], page.exact[batch_row_idx]
            )
            self._admit(batch_query_idx, page.ids[batch_row_idx], scores)
            pending = pending[
                ~in_batch
                & (upper_bounds[pending] >= self._scores[query_idx[pending], -1])
            ]
            n_reads = min(2 * n_reads, max(k, 64))

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        query_idx = np.append(np.repeat(np.arange(len(self._ids)), self._k), query_idx)
        ids = np.append(self._ids, ids)
        scores = np.append(self._scores, scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[places(query_idx[order]) < self._k].reshape(-1, self._k)
        self._ids, self._scores = ids[top_idx], scores[top_idx]

    def found(self) -> pa.RecordBatch:
        valid_idx = np.nonzero(self._scores != self._no_score)
        columns = [
            self._query_ids[valid_idx[0]],
            self._ids[valid_idx],
            self._scores[valid_idx],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def top_k(
    index: DataFrame, queries: DataFrame, k: int, max_block_values: int = 1 << 21
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    ``index`` comes from ``build_approximation_index``. ``queries`` has ``vec_id`` and ``vector``,
    and is broadcast in blocks of at most ``max_block_values`` values. Invalid queries are dropped
    by the same rules as for the index.

    Scores are integers if both inputs are, and must then fit in 64 bits. Ties go to the smaller
    id, and a query never matches its own id. Shorter vectors are zero-padded. Duplicate index
    rows are ranked separately, and queries with the same id share one ranking. If there are
    fewer than ``k`` other vectors, all are returned. If either input is empty, so is the result.
    """
    queries, score_type = _filter_valid_vectors(queries)
    score_type = score_type if "bigint" in dict(index.dtypes)["exact"] else "double"
    schema = f"query_id long, vec_id long, score {score_type}"

    def search_block(block: list[Row]) -> DataFrame:
        ids, vectors = zip(*block)
        arrow_type = pa.int64() if score_type == "long" else pa.float64()
        queries_bc = broadcast_with_classes(
            (np.array(ids), _to_padded_matrix(pa.array(vectors, pa.list_(arrow_type))))
        )

        def scan_partition(batches):
            query_ids, matrix = queries_bc.value
            split_points = range(_QUERY_BATCH_SIZE, len(matrix), _QUERY_BATCH_SIZE)
            query_batches = zip(
                np.split(query_ids, split_points), np.split(matrix, split_points)
            )
            collectors = [
                _TopKCandidates(*query_batch, k) for query_batch in query_batches
            ]
            for batch in batches:
                for row in batch.to_struct_array():
                    page = _IndexPage(row, matrix.shape[1])
                    for collector in collectors:
                        collector.visit(page)
            yield from (collector.found() for collector in collectors)

        return index.mapInArrow(scan_partition, schema)

    candidates = search_in_blocks(
        queries.distinct(),
        search_block,
        schema,
        lambda row: len(row.vector) + 2 * k,
        max_block_values,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
