"""Suggest a canonical field for each report label, based on labels that already have an alias.

Each label has several feature groups (the ``angle`` column): its spelling, its text values,
its value patterns, and the rank of its numbers within their rows. Each group is an
L2-normalized TF-IDF vector, and the suggestion is the field whose known labels have the
highest mean cosine similarity. The mean is computed from a sum, so a known label's own
contribution can be subtracted exactly. Its suggestion is then a leave-one-out estimate of
how well the method performs on unseen labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.binding import expand
from gasboard.functions.cells import normalize_label, is_value, parse_quantity
from gasboard.operators.grouping import join_summary
from gasboard.operators.harmonizing import label_usage
from gasboard.operators.reports import explode_report_rows, explode_row_cells
from gasboard.sinks.store import Replace, Store
from gasboard.sources.tables import read_table
from gasboard.workspace import materialize

# Minimum similarity (0 to 1) required to suggest a field.
MIN_SIMILARITY = 0.2

_FEATURE_KEY = ["angle", "feature"]
# Values are hashed into this many buckets to bound the size of a label's vector.
_N_HASHED_FEATURES = 1024
# Weights are fixed-point integers with this scale, so sums do not depend on row order.
_WEIGHT_SCALE = 100_000


def _feature_struct(feature_group: str, feature: Column) -> Column:
    return F.struct(
        F.lit(feature_group).alias("angle"), feature.cast("string").alias("feature")
    )


def _hash_feature(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), _N_HASHED_FEATURES)


def _spelling_features(labels: DataFrame) -> DataFrame:
    words = F.regexp_replace(
        F.concat(F.lit(" "), "label_key", F.lit(" ")), r"[^\p{L}]+", " "
    )
    trigrams = F.regexp_extract_all(words, F.lit("(?=(...))"), 1)
    features = F.transform(
        trigrams, lambda trigram: _feature_struct("spelling", trigram)
    )
    return labels.select("label_key", F.inline(features))


def _value_pattern(cell: Column) -> Column:
    """Map a value to its character-class pattern: ``Zone 12`` becomes ``Aa 99``."""
    for pattern, symbol in (
        (r"\p{Ll}+", "a"),
        (r"\p{Lu}+", "A"),
        ("(?!^0)[0-9]", "9"),
        (",", ""),
    ):
        cell = F.regexp_replace(cell, pattern, symbol)
    return cell


def _value_features(reports: DataFrame) -> DataFrame:
    label_keys = F.transform("col_names", lambda label: normalize_label(label)).alias(
        "col_names"
    )
    # A leading zero marks a code, not a quantity.
    numbers = F.transform(
        "cells", lambda cell: F.when(~cell.like("0_%"), parse_quantity(cell))
    )
    rows = expand(
        explode_report_rows(reports, label_keys), F.struct(numbers.alias("numbers"))
    )
    descending = F.sort_array(F.array_compact("numbers"), asc=False)
    cells = explode_row_cells(rows.withColumn("descending", descending)).filter(
        is_value(F.col("cell"))
    )
    number = F.get("numbers", F.col("col_pos"))
    features = F.array(
        _feature_struct("shapes", _hash_feature(_value_pattern(F.col("cell")))),
        _feature_struct("texts", F.when(number.isNull(), _hash_feature(F.col("cell")))),
        _feature_struct("numbers", F.array_position("descending", number)),
        _feature_struct(
            "numbers", F.when((number != 0) & (number % 1000 == 0), "thousands")
        ),
    )
    return cells.select(
        F.col("col_name").alias("label_key"), F.inline(features)
    ).dropna()


def _build_unit_vectors(features: DataFrame, n_labels: int) -> DataFrame:
    """Convert ``(label_key, angle, feature)`` rows to TF-IDF weights, L2-normalized per group."""
    counts = materialize(features.groupBy("label_key", *_FEATURE_KEY).count())
    idf = counts.groupBy(*_FEATURE_KEY).agg(
        F.log(1 + n_labels / F.count("*")).alias("rarity")
    )
    tf_idf = F.sqrt("count") * F.col("rarity")
    raw = join_summary(counts, idf, _FEATURE_KEY).withColumn("raw", tf_idf)
    vector_key = ["label_key", "angle"]
    norms = raw.groupBy(*vector_key).agg(
        F.sqrt(F.sum(F.col("raw") ** 2)).alias("length")
    )
    weight = F.round(F.col("raw") / F.col("length") * _WEIGHT_SCALE).cast("long")
    return join_summary(raw, norms, vector_key).select(
        "label_key", *_FEATURE_KEY, weight.alias("weight")
    )


def _compute_similarities(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(label_key, field, likeness)``, excluding each known label from its own field."""
    vectors = materialize(
        vectors.join(labels.select("label_key", "known_field"), "label_key")
    )
    field = F.col("known_field").alias("field")
    field_sums = (
        vectors.dropna()
        .groupBy(field, *_FEATURE_KEY)
        .agg(F.sum("weight").alias("total"))
    )
    label_counts = labels.dropna().groupBy(field).agg(F.count("*").alias("n_known"))
    group_counts = vectors.groupBy("label_key").agg(
        F.count_distinct("angle").alias("n_angles")
    )
    is_own_field = F.col("known_field").eqNullSafe(F.col("field")).cast("int")
    dot_product = F.sum(
        F.col("weight") * (F.col("total") - is_own_field * F.col("weight"))
    )
    max_dot_product = (
        (F.col("n_known") - is_own_field) * F.col("n_angles") * _WEIGHT_SCALE**2
    )
    return (
        join_summary(vectors, field_sums, _FEATURE_KEY)
        .groupBy("label_key", "known_field", "field")
        .agg(dot_product.alias("overlap"))
        .filter("overlap > 0")
        .join(label_counts, "field")
        .join(group_counts, "label_key")
        .select(
            "label_key",
            "field",
            F.try_divide("overlap", max_dot_product).alias("likeness"),
        )
    )


def suggest_fields(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each label in use with its known field, suggested field and ``confidence``.

    The confidence is the similarity margin between the best and second-best fields.
    """
    usage = label_usage(reports, aliases).withColumnRenamed("field_name", "known_field")
    labels = materialize(usage)
    features = _spelling_features(labels).unionByName(_value_features(reports))
    ranked = F.sort_array(F.collect_list(F.struct("likeness", "field")), asc=False)
    rankings = (
        _compute_similarities(_build_unit_vectors(features, labels.count()), labels)
        .groupBy("label_key")
        .agg(ranked.alias("ranked"))
    )
    best = F.get("ranked", 0)
    second_best = F.get("ranked", 1)
    meets_threshold = best["likeness"] >= MIN_SIMILARITY
    margin = best["likeness"] - F.zeroifnull(second_best["likeness"])
    return labels.join(rankings, "label_key", "left").select(
        "label_key",
        "n_reports",
        "known_field",
        F.when(meets_threshold, best["field"]).alias("suggested_field"),
        F.when(meets_threshold, F.round(margin, 4)).otherwise(0.0).alias("confidence"),
    )


def match_unknown_labels(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Suggest a field for every label, and write the rows for unknown labels to ``suggestions``.

    The alias table is not modified; suggestions require manual approval.
    """
    reports = read_table(spark, data_dir, "parsed_reports")
    matches = materialize(
        suggest_fields(reports, read_table(spark, data_dir, "label_aliases"))
    )
    unknown_labels = matches.filter("known_field IS NULL").drop("known_field")
    Store(spark, destination).commit(Replace("suggestions", unknown_labels))
    return matches
