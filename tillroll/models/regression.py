"""Robust ridge regression on a small number of features, using normal equations aggregated in Spark."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ridge penalty towards the prior: a fraction of the Gram matrix diagonal, plus a constant for when data is sparse.
_RIDGE_SHARE = 0.002
_RIDGE = 10.0


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns."""
    return sum(weight * F.col(name) for name, weight in weights.items())


def fit_huber_regression(
    examples: DataFrame,
    target: Column,
    prior: Mapping[str, float],
    sample_weight: Column,
    delta: Column,
    num_iterations: int = 4,
) -> dict[str, float]:
    """Fit weights for the columns in ``prior`` to predict ``target``, regularised towards the prior weights.

    Huber loss is linear rather than quadratic for residuals beyond ``delta``, so a single mistyped quantity
    cannot dominate the fit. It is minimised by iteratively reweighted least squares (IRLS).
    Empty input returns the prior. Rounding removes floating-point noise caused by summation order.
    """
    columns = [*map(F.col, prior), target]
    prior_vector = np.array(list(prior.values()))
    weights = dict(prior)
    row_idx, col_idx = np.triu_indices(len(prior), m=len(columns))
    cross_products = [
        F.sum(F.col("_pull") * columns[i] * columns[j])
        for i, j in zip(row_idx, col_idx, strict=True)
    ]
    gram = np.zeros((len(columns), len(columns)))
    for _ in range(num_iterations):
        weighted_df = examples.withColumn(
            "_pull",
            sample_weight
            * delta
            / F.greatest(delta, F.abs(target - weighted_sum(weights))),
        )
        gram[row_idx, col_idx] = gram[col_idx, row_idx] = [
            total or 0 for total in weighted_df.agg(*cross_products).first()
        ]
        penalty = _RIDGE_SHARE * gram.diagonal()[:-1] + _RIDGE
        solution = np.linalg.solve(
            gram[:-1, :-1] + np.diag(penalty), gram[:-1, -1] + penalty * prior_vector
        )
        weights = dict(zip(prior, solution.round(6).tolist(), strict=True))
    return weights
