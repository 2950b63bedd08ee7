"""Count the distinct terms in a corpus and join per-term statistics back to the documents.

The vocabulary grows with the corpus and term frequencies are heavily skewed, so the join is
split in two. A bounded table of the most frequent terms is broadcast. The remaining terms go
through a shuffle join, where none is frequent enough to overload a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import to_list_array
from gasboard.llm.stages import stage
from gasboard.llm.texts import slice_text_batches, sanitize_text

# Limits for the broadcast vocabulary: maximum number of terms and maximum bytes per term.
FREQUENT_TERMS = 1 << 17
FREQUENT_TERM_BYTES = 64

RARE_COLUMN = "rare array<struct<term: binary, frequency: long>>"

_COUNT_BUFFER_BYTES = 24 << 20


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by("values", use_threads=False)
    totals = grouped.aggregate([("counts", "sum")])
    columns = {"term": totals["values"].cast(pa.binary()), "n": totals["counts_sum"]}
    return pa.table(columns).to_batches()


def count_terms(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return each distinct ``term`` in the documents, as bytes, with its occurrence count ``n``."""

    def count_partition(batches):
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(
                pa.RecordBatch.from_struct_array(tokenize(batch["text"]).value_counts())
            )
            if sum(counts.nbytes for counts in buffer) > _COUNT_BUFFER_BYTES:
                yield from _merge_counts(buffer)
                buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "term binary, n long"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def get_most_frequent_terms(vocabulary: DataFrame, n_terms: int) -> pa.Table:
    """Return the top ``n_terms`` terms short enough to broadcast, by descending frequency."""
    short_terms = vocabulary.filter(F.length("term") <= FREQUENT_TERM_BYTES)
    return (
        short_terms.orderBy(F.desc("n"), "term")
        .limit(n_terms)
        .toArrow()
        .combine_chunks()
    )


def lookup_terms(terms: pa.Array, known_terms: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each term in ``known_terms``, or -1 if it is not found."""
    return (
        pc.index_in(terms, value_set=known_terms.cast(terms.type))
        .fill_null(-1)
        .to_numpy()
    )


def rare_frequencies(
    terms: pa.Array, offsets: np.ndarray, vocab_idx: np.ndarray
) -> pa.ListArray:
    """Return per-document frequencies of the terms that ``lookup_terms`` did not find."""
    unmatched_idx = np.flatnonzero(vocab_idx < 0)
    encoded = terms.take(unmatched_idx).dictionary_encode()
    doc_idx = np.searchsorted(offsets, unmatched_idx, "right") - 1
    pairs, frequencies = np.unique(
        doc_idx << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rare_terms = encoded.dictionary.take(pairs & 0xFFFFFFFF).cast(pa.binary())
    entries = pa.StructArray.from_arrays(
        [rare_terms, frequencies], ["term", "frequency"]
    )
    return to_list_array(entries, np.searchsorted(pairs >> 32, np.arange(len(offsets))))


def add_rare_terms(
    partial_sums: DataFrame, vocabulary: DataFrame, **term_exprs: Column
) -> DataFrame:
    """Add rare-term contributions to per-row sums that cover only the frequent terms.

    ``partial_sums`` must have a ``rare`` column. Each keyword maps one of its sum columns to the
    contribution of a single term occurrence, as an expression over the ``vocabulary`` columns.
    Those columns are null for out-of-vocabulary terms.
    """
    staged_df = stage(
        partial_sums.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_sums = (
        staged_df.select("row_no", F.inline("rare"))
        .join(vocabulary, "term", "left")
        .groupBy("row_no")
        .agg(
            *(
                F.sum(F.col("frequency") * x).alias(f"rare_{name}")
                for name, x in term_exprs.items()
            )
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in term_exprs
    }
    totals_df = (
        staged_df.drop("rare").join(rare_sums, "row_no", "left").withColumns(totals)
    )
    return totals_df.select(*partial_sums.drop("rare").columns)
