"""Training, scoring and publishing helpers shared by the supervised models."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.sinks.store import Replace, Store


def build_training_set(
    examples: DataFrame, n_features: int, prior_labels: tuple[float, float]
) -> DataFrame:
    """Prepare ``(inputs, label)`` examples for Spark ML, with a weak prior toward zero weights.

    The prior adds two synthetic examples per feature with the opposing ``prior_labels``.
    They have little effect given enough data, but keep the fit well-defined and regularized
    when data is scarce.
    """
    indices = F.sequence(F.lit(0), F.lit(n_features - 1))
    one_hot = F.transform(indices, lambda idx: (idx == F.col("id")).cast("double"))
    prior = examples.sparkSession.range(n_features, numPartitions=1).select(
        one_hot.alias("inputs"), F.explode(F.lit(list(prior_labels))).alias("label")
    )
    augmented = examples.select("inputs", "label").unionByName(prior)
    return augmented.select(array_to_vector(F.col("inputs")).alias("features"), "label")


def linear_score(model: Model) -> Column:
    """Apply a fitted linear model to ``inputs`` as a native expression, avoiding a UDF."""
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("inputs")[idx] * weight for idx, weight in enumerate(weights))
    return sum(terms, F.lit(model.intercept))


def publish_model(model: Model, metrics: DataFrame, destination: Store) -> None:
    """Save a model and overwrite the ``evaluation`` table with its metrics and ``model_path``."""
    path = destination.new_path("models")
    model.save(path)
    destination.commit(
        Replace("evaluation", metrics.withColumn("model_path", F.lit(path)))
    )
