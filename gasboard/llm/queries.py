"""Queries that run each operator with production settings on the full tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.llm.corpus import in_fold, read_corpus, tokenizer_file
from gasboard.llm.decontamination import find_benchmark_items
from gasboard.llm.language_model import train_language_model
from gasboard.llm.near_duplicates import near_duplicate_groups
from gasboard.llm.quality import train_quality_model
from gasboard.llm.segmentation import sample_segmentations
from gasboard.llm.stages import stage
from gasboard.llm.token_counts import count_tokens
from gasboard.llm.token_shards import write_token_store
from gasboard.llm.toxicity import train_toxicity_model
from gasboard.llm.urls import Rule, label_by_rules, train_url_model
from gasboard.llm.vector_search import build_approximation_index, top_k
from gasboard.workspace import new_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 1024
SEGMENTATIONS_PER_DOCUMENT = 2

# Minimum scores for classifying a document as high quality or as toxic.
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

# Holdout sets excluded from training, as (number of folds, held-out fold).
QUALITY_HOLDOUT = 3, 1
TOXICITY_HOLDOUT = 4, 2
LANGUAGE_MODEL_HOLDOUT = 5, 1

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _build_predictions(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Train on the ``quality`` labels in ``data_dir``, and return a column that scores ``text``."""
    labels = _read_training_labels(
        spark, data_dir, "quality", in_fold(*QUALITY_HOLDOUT)
    )
    return train_quality_model(
        read_corpus(spark, data_dir, "documents"), labels
    ).score()


def toxicity_score(spark: SparkSession, data_dir: str) -> Column:
    """Train on the ``toxic`` labels in ``data_dir``, and return a column that scores ``text``."""
    labels = _read_training_labels(spark, data_dir, "toxic", in_fold(*TOXICITY_HOLDOUT))
    return train_toxicity_model(
        read_corpus(spark, data_dir, "documents"), labels
    ).score()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity.

    Rows with the same id, including null, get the same result.
    """
    docs = read_corpus(spark, data_dir, "documents")
    matches = (
        find_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"))
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.collect_set("item_id").alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("found_in"))
    return (
        docs.select("doc_id")
        .join(matches, same_id, "left")
        .select(
            "doc_id",
            F.col("similarity").isNotNull().alias("contaminated"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One third are ``held_out`` from training."""
    docs = read_corpus(spark, data_dir, "documents")
    return _build_predictions(
        docs,
        quality_score(spark, data_dir),
        in_fold(*QUALITY_HOLDOUT),
        QUALITY_THRESHOLD,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a tree model trained on them."""
    pages = read_corpus(spark, data_dir, "pages")
    return train_url_model(label_by_rules(pages, URL_RULES)).judge(pages, URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the labels are ``held_out`` from training."""
    docs = read_corpus(spark, data_dir, "documents")
    score = toxicity_score(spark, data_dir)
    return _build_predictions(
        docs, score, in_fold(*TOXICITY_HOLDOUT), TOXICITY_THRESHOLD
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other embeddings by inner product.

    Components are floored to fixed-point integers in steps of 1/256, so scores are exact.
    """

    def to_fixed_point(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * 256))

    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("vector")
    )
    return top_k(
        stage(build_approximation_index(vectors)),
        vectors.filter(F.col("vec_id") % 50 == 0),
        k=5,
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model. One fifth are ``held_out`` from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations per document, and check that each decodes to its text."""
    docs = read_corpus(spark, data_dir, "documents")
    model_path = tokenizer_file(SENTENCEPIECE_FILE, tokenizer_dir)
    return sample_segmentations(docs, model_path, SEGMENTATIONS_PER_DOCUMENT)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back their offsets, lengths and checksums."""
    store = write_token_store(
        read_corpus(spark, data_dir, "documents"),
        destination or new_folder(spark, "tokens"),
        tokenizer_file(BYTE_BPE_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)
