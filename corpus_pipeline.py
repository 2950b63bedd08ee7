"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and evaluates each row of ``docs``. ``sf_dir`` is the
data directory holding the classifiers' labelled documents and the decontamination benchmark.
All stages but the last return rows of ``docs`` unchanged, including any extra columns.

Null text is treated as empty, and nulls in other columns have no effect. Duplicate rows are
treated identically until the near-duplicate stage keeps one. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasboard.llm import queries
from gasboard.llm.corpus import read_corpus, tokenizer_file
from gasboard.llm.decontamination import drop_contaminated
from gasboard.llm.near_duplicates import drop_near_duplicates
from gasboard.llm.segmentation import sample_segmentations
from gasboard.llm.stages import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including empty ones."""
    return docs.filter(
        queries.toxicity_score(spark, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, or all of them if there are no labels."""
    return docs.filter(
        queries.quality_score(spark, sf_dir) >= queries.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and all documents with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return distinct SentencePiece segmentations of each document, one per row."""
    model_path = tokenizer_file(queries.SENTENCEPIECE_FILE)
    return sample_segmentations(docs, model_path, queries.SEGMENTATIONS_PER_DOCUMENT)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
