"""Decompose a random forest's churn scores into exact per-feature Shapley values.

As in Lundberg, Erion and Lee (2018), splits on an omitted feature weight each branch by its fraction
of the training rows. A leaf's contribution then depends only on which of a customer's features fall
within its bounds. There are 64 such patterns, so each leaf's contributions are precomputed and
tasks only look them up.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.marts.customer_features import FEATURES
from tillroll.models.churn import ChurnModel, log_scaled_features

CONTRIBUTION_COLUMNS = tuple(f"{name}_contribution" for name in FEATURES)


@dataclass(frozen=True)
class ForestLeaves:
    """Each leaf's contribution to the forest's score, with its per-feature bounds and fractions of training rows."""

    values: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray

    @property
    def base_score(self) -> float:
        """The expected score when no feature is known."""
        return float(self.values @ self.shares.prod(axis=1))

    def effects_by_pattern(self) -> np.ndarray:
        """Return Shapley values by leaf, pattern and feature. Bit f of a pattern is set if feature f is in bounds.

        A leaf's weight is a product over features, so a Shapley value is the integral of a polynomial
        (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
        """
        num_features = self.shares.shape[1]
        in_bounds = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
        shares = self.shares[:, None, :]
        deltas = in_bounds - shares
        integrals = np.zeros_like(deltas)
        for node, weight in zip(
            *np.polynomial.legendre.leggauss(num_features), strict=True
        ):
            interpolated = shares + deltas * (node + 1) / 2
            for feature in range(num_features):
                integrals[..., feature] += (
                    weight / 2 * np.delete(interpolated, feature, axis=2).prod(axis=2)
                )
        return self.values[:, None, None] * deltas * integrals


def read_leaves(spark: SparkSession, location: str) -> ForestLeaves:
    """Collect the leaves of a saved forest. Their number is bounded by the hyperparameters, not the data size."""
    node_rows = (
        spark.read.parquet(f"{location}/classifier/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    tree_ids = sorted({tree_id for tree_id, _ in nodes})
    root_region = np.array([[-np.inf], [np.inf], [1.0]]).repeat(len(FEATURES), axis=1)
    values, regions = [], []
    stack = [(nodes[tree_id, 0], root_region) for tree_id in tree_ids]
    while stack:
        node, region = stack.pop()
        if node.leftChild < 0:
            values.append(
                node.impurityStats[1] / (sum(node.impurityStats) or 1) / len(tree_ids)
            )
            regions.append(region)
            continue
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        for child_id, bound_index, tighten in (
            (node.leftChild, 1, min),
            (node.rightChild, 0, max),
        ):
            child = nodes[node.treeID, child_id]
            child_region = region.copy()
            child_region[bound_index, feature] = tighten(
                region[bound_index, feature], threshold
            )
            child_region[2, feature] *= sum(child.impurityStats) / sum(
                node.impurityStats
            )
            stack.append((child, child_region))
    return ForestLeaves(np.array(values), *np.stack(regions, axis=1))


def explain(features: DataFrame, location: str) -> DataFrame:
    """Score ``features`` with the forest saved at ``location`` and return per-feature contributions.

    ``churn_score`` is ``base_score`` plus the six contributions. ``main_reason`` is the feature with the
    largest absolute contribution and ``direction`` gives its sign; both are null if all contributions are zero.
    """
    model = ChurnModel.load(features.sparkSession, location)
    if model.family != "forest":
        raise ValueError(f"Only forests can be explained, not a {model.family} model")
    if model.classifier is None:
        base_score = model.churn_share
        contributions = F.struct(
            *(F.lit(0.0).alias(name) for name in CONTRIBUTION_COLUMNS)
        )
    else:
        leaves = read_leaves(features.sparkSession, location)
        base_score = leaves.base_score
        contributions = _feature_contributions(leaves)

    contribution_structs = (
        F.struct(
            F.abs(column).alias("size"),
            F.lit(name).alias("name"),
            F.col(column).alias("effect"),
        )
        for name, column in zip(FEATURES, CONTRIBUTION_COLUMNS, strict=True)
    )
    largest = F.array_max(F.array(*contribution_structs))
    return (
        model.score(features)
        .withColumns({"base_score": F.lit(base_score), "effects": contributions})
        .select(
            "customer_id",
            "snapshot_date",
            F.col("score").alias("churn_score"),
            "base_score",
            "effects.*",
        )
        .withColumn("main_reason", F.when(largest["size"] > 0, largest["name"]))
        .withColumn(
            "direction",
            F.when(largest["effect"] > 0, "raises").when(
                largest["effect"] < 0, "lowers"
            ),
        )
    )


def _feature_contributions(leaves: ForestLeaves) -> Column:
    regions = list(
        zip(leaves.above, leaves.up_to, leaves.effects_by_pattern(), strict=True)
    )
    feature_bits = 1 << np.arange(len(FEATURES))

    @F.pandas_udf(", ".join(f"{name} DOUBLE" for name in CONTRIBUTION_COLUMNS))
    def look_up_contributions(features: pd.Series) -> pd.DataFrame:
        points = np.array(features.tolist()).reshape(-1, len(feature_bits))
        contributions = np.zeros_like(points)
        for lower, upper, lookup_table in regions:
            contributions += lookup_table[
                ((points > lower) & (points <= upper)) @ feature_bits
            ]
        return pd.DataFrame(contributions, columns=CONTRIBUTION_COLUMNS)

    return look_up_contributions(log_scaled_features())
