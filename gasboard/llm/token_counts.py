"""Count tokens per document without materializing each document's token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import reduce_rows
from gasboard.llm.byte_bpe import ByteBpe
from gasboard.llm.stages import broadcast_with_classes, stage
from gasboard.llm.texts import select_id_and_text, slice_text_batches
from gasboard.llm.vocabulary import (
    FREQUENT_TERMS,
    RARE_COLUMN,
    add_rare_terms,
    count_terms,
    lookup_terms,
    get_most_frequent_terms,
    rare_frequencies,
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent_terms: int = FREQUENT_TERMS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a byte-level BPE tokenizer.

    Each distinct pre-token in the corpus is tokenized once. The piece counts are then joined to
    the per-document pre-token frequencies and summed. ``frequent_terms`` limits the broadcast
    part of that join and does not affect the result.

    Special tokens are not added, but one that appears literally in a text counts as one token.
    Null and empty texts have zero tokens. Rows with null or duplicate ids are counted
    independently, and an empty input returns no rows.
    """
    tokenizer = broadcast_with_classes(ByteBpe(tokenizer_path))

    @F.arrow_udf("int")
    def count_pieces(pre_tokens):
        return tokenizer.value.pieces(pre_tokens).value_lengths()

    term_counts_df = count_terms(
        docs, lambda texts: tokenizer.value.pre_tokens(texts)[0]
    )
    piece_counts_df = stage(term_counts_df.withColumn("n_pieces", count_pieces("term")))
    frequent_bc = broadcast_with_classes(
        get_most_frequent_terms(piece_counts_df, frequent_terms)
    )

    def sum_frequent_pieces(batches):
        n_pieces = np.append(frequent_bc.value["n_pieces"].to_numpy(), 0)
        for batch in slice_text_batches(batches):
            pre_tokens, offsets = tokenizer.value.pre_tokens(batch["text"])
            term_indices = lookup_terms(pre_tokens, frequent_bc.value["term"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "n_tokens": reduce_rows(np.add, n_pieces[term_indices], offsets),
                    "rare": rare_frequencies(pre_tokens, offsets, term_indices),
                }
            )

    texts_df = select_id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    schema = f"doc_id long, n_bytes long, n_tokens long, {RARE_COLUMN}"
    partial_counts_df = texts_df.mapInArrow(sum_frequent_pieces, schema)
    return add_rare_terms(
        partial_counts_df, piece_counts_df, n_tokens=F.col("n_pieces")
    )
