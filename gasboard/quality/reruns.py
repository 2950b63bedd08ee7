"""Compare saved files to find what reruns changed and which reruns were redundant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.operators.grouping import join_summary
from gasboard.operators.ordering import with_previous
from gasboard.operators.replies import split_failures
from gasboard.operators.saved_files import (
    SAVE_ORDER,
    SITE_DAY_KEY,
    parse_saved_files,
    row_digests,
)
from gasboard.operators.similarity import find_similar_sets
from gasboard.sources.tables import read_table
from gasboard.workspace import get_target_parallelism, materialize

_FILES_PER_BLOCK = 100


def _digest_files(saved_files: DataFrame) -> DataFrame:
    parsed_files = split_failures(parse_saved_files(saved_files)).succeeded
    return parsed_files.select(
        *SITE_DAY_KEY, *SAVE_ORDER, row_digests().alias("digests")
    )


def compare_reruns(saved_files: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows against the previous file for each site and day."""
    files = materialize(_digest_files(saved_files))
    pair_key = ["file_name", "previous_file"]
    pairs = with_previous(
        files.drop("digests"),
        SITE_DAY_KEY,
        SAVE_ORDER,
        "previous_file",
        F.col("file_name"),
    ).filter("previous_file IS NOT NULL")
    is_newer = F.col("member") == F.col("file_name")
    digest_counts = (
        pairs.select(*pair_key, F.explode(F.array(*pair_key)).alias("member"))
        .join(files.select(F.col("file_name").alias("member"), "digests"), "member")
        .withColumn("digest", F.explode_outer("digests"))
        .groupBy(*pair_key, "digest")
        .agg(
            F.count(F.when(is_newer, F.col("digest"))).alias("n_new"),
            F.count(F.when(~is_newer, F.col("digest"))).alias("n_old"),
        )
    )
    n_unchanged = F.least("n_new", "n_old")
    return digest_counts.groupBy(*pair_key).agg(
        F.sum(n_unchanged).alias("n_same"),
        F.sum(F.col("n_new") - n_unchanged).alias("n_added"),
        F.sum(F.col("n_old") - n_unchanged).alias("n_removed"),
    )


def rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row changes for each rerun in the saved files."""
    return compare_reruns(read_table(spark, data_dir, "saved_files"))


def _expand_to_file_pairs(matches: DataFrame, files: DataFrame) -> DataFrame:
    """Expand matches between row sets into pairs of file names.

    Files with the same row set are salted into blocks to spread large groups across tasks.
    """
    counts = files.groupBy("set_id").agg(
        F.ceil(F.count("*") / _FILES_PER_BLOCK).alias("n_blocks")
    )
    salted_files = join_summary(files, counts, ["set_id"]).select(
        "set_id", "file_name", F.pmod(F.xxhash64("file_name"), "n_blocks") + 1
    )
    return (
        matches.join(counts.withColumnRenamed("set_id", "set_b"), "set_b")
        .withColumn("block", F.explode(F.sequence(F.lit(1), "n_blocks")))
        .repartition(get_target_parallelism(files.sparkSession), "set_b", "block")
        .join(files.toDF("set_a", "one"), "set_a")
        .join(salted_files.toDF("set_b", "other", "block"), ["set_b", "block"])
        .filter("set_a != set_b OR one < other")
        .select(
            F.least("one", "other").alias("file_a"),
            F.greatest("one", "other").alias("file_b"),
            "similarity",
        )
    )


def find_similar_files(saved_files: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find file pairs across all sites and days with row similarity of at least ``threshold``.

    Identical row sets are deduplicated for the search, then expanded back to individual files.
    """
    files = materialize(
        _digest_files(saved_files)
        .select("file_name", F.sort_array(F.array_distinct("digests")).alias("items"))
        .withColumn("set_id", F.sha2(F.array_join("items", ""), 256))
    ).filter(F.size("items") > 0)
    row_sets = files.drop("file_name").dropDuplicates(["set_id"])
    self_matches = files.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
    ).distinct()
    matches = find_similar_sets(row_sets, threshold).unionByName(self_matches)
    return _expand_to_file_pairs(matches, files.select("set_id", "file_name"))


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of saved files that share at least 80% of their rows."""
    return find_similar_files(read_table(spark, data_dir, "saved_files"))
