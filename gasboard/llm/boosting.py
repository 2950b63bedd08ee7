"""Gradient-boosted trees for binary classification, using only DataFrame aggregations and SQL.

A single aggregation computes the gradient histograms for an entire tree level. The fitted model
is a sum of CASE expressions, so scoring runs in the query's generated code.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gasboard.llm.stages import stage


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size, learning rate and the L2 penalty on leaf values."""

    n_trees: int = 10
    depth: int = 3
    n_bins: int = 16
    learning_rate: float = 0.5
    l2: float = 1.0


@dataclass
class Tree:
    """A binary decision tree rooted at node 1. Node ``n`` has children ``2n`` and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"CASE WHEN `{feature}` <= {threshold!r}D THEN {left} ELSE {right} END"

    def value_sql(self) -> str:
        return self.sql(lambda node: f"{self.values[node]!r}D")


@dataclass(frozen=True)
class BoostedTrees:
    base_margin: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the probability of label 1. Requires the feature columns used in training."""
        margin = " + ".join(
            [f"{self.base_margin!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def _bin_features(examples: DataFrame, features: list[str], n_bins: int) -> DataFrame:
    """Map features to quantile bin upper bounds, and count rows and positives per combination."""
    fractions = [step / n_bins for step in range(1, n_bins)]
    # Rounding bounds the number of distinct values that the exact percentile keeps in memory.
    quantiles = examples.agg(
        *(F.percentile(F.round(name, 2), fractions) for name in features)
    ).first()

    def bin_upper_bound(name: str, bounds: list[float] | None) -> Column:
        cases = (
            f"WHEN `{name}` <= {bound!r}D THEN {bound!r}D"
            for bound in sorted(set(bounds or [0.0]))
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE double('inf') END").alias(name)

    return examples.groupBy(*map(bin_upper_bound, features, quantiles)).agg(
        F.count("*").alias("n"), F.sum("label").alias("n_positive")
    )


def _compute_histograms(
    binned: DataFrame, model: BoostedTrees, tree: Tree, level: int
) -> list[Row]:
    """Sum gradients and Hessians by node, feature and bin. The result is bounded by model size."""
    features = binned.drop("n", "n_positive").columns
    p = F.col("p")
    # Decimal sums are exact, so the trees do not depend on row order.
    decimal_type = "decimal(18, 6)"
    return sorted(
        binned.withColumns({"node": F.expr(tree.sql(str)), "p": model.probability()})
        .filter(F.col("node") >= 2**level)
        .withColumn(
            "gradient", (F.col("n") * p - F.col("n_positive")).cast(decimal_type)
        )
        .withColumn("curvature", (F.col("n") * p * (1 - p)).cast(decimal_type))
        .select("node", F.posexplode(F.array(features)), "gradient", "curvature")
        .groupBy("node", F.col("pos").alias("feature_no"), F.col("col").alias("bound"))
        .agg(
            *(
                F.sum(name).cast("double").alias(name)
                for name in ("gradient", "curvature")
            )
        )
        .collect()
    )


def _candidate_splits(bins: list[Row], l2: float) -> Iterator[tuple]:
    """Yield the gain, feature index, threshold and both leaf values for each split of a node."""
    for feature_idx, rows in groupby(bins, lambda row: row.feature_no):
        rows = list(rows)
        gradient = sum(r.gradient for r in rows)
        hessian = sum(r.curvature for r in rows)
        left_gradient = left_hessian = 0.0
        for row in rows[:-1]:
            left_gradient = left_gradient + row.gradient
            left_hessian = left_hessian + row.curvature
            right_gradient = gradient - left_gradient
            left = -left_gradient / (left_hessian + l2)
            right = -right_gradient / (hessian - left_hessian + l2)
            gain = (
                -left * left_gradient
                - right * right_gradient
                - gradient**2 / (hessian + l2)
            )
            yield gain, feature_idx, row.bound, left, right


def fit_boosted_trees(
    examples: DataFrame, features: list[str], settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees to all ``examples``, which have numeric ``features`` and a ``label`` of 0 or 1.

    Boosting stops early when no split reduces the logistic loss. If the input is empty or has
    only one class, the model predicts a constant: the smoothed label mean.
    """
    binned = stage(_bin_features(examples, features, settings.n_bins))
    n, n_positive = (
        total or 0 for total in binned.agg(F.sum("n"), F.sum("n_positive")).first()
    )
    model = BoostedTrees(math.log((n_positive + 0.5) / (n - n_positive + 0.5)), [])
    for _ in range(settings.n_trees):
        tree = Tree()
        for level in range(settings.depth):
            for node, bins in groupby(
                _compute_histograms(binned, model, tree, level), lambda row: row.node
            ):
                best_split = max(
                    _candidate_splits(list(bins), settings.l2), default=None
                )
                if best_split and best_split[0] > 1e-6:
                    _, feature_idx, threshold, left, right = best_split
                    tree.splits[node] = features[feature_idx], threshold
                    tree.values[2 * node] = settings.learning_rate * left
                    tree.values[2 * node + 1] = settings.learning_rate * right
        if not tree.splits:
            break
        model.trees.append(tree)
    return model
