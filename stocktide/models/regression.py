"""Linear and logistic regression fitted with Newton's method, with gradients and Hessians aggregated in Spark.

Each weight is regularized toward a prior value with about the strength of one example. The same fit therefore
works for any sample size: with no examples it returns the prior, and with many the prior is negligible. Unlike
tree or gradient methods, the result doesn't depend on how the examples are partitioned. The examples are scanned
several times and should be materialized.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_PRECISION = 1.0
MAX_ITERATIONS = 25
TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        """Return the weighted sum of a row's features plus the intercept."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


def fit_ridge_regression(
    examples: DataFrame, prior: LinearModel, label: str, noise_scale: Column
) -> LinearModel:
    """Fit a ridge regression on the features of ``prior``. ``noise_scale`` is each example's expected error magnitude."""
    return _fit_weighted(examples, prior, label, 1 / noise_scale**2)


def fit_median_regression(
    examples: DataFrame,
    prior: LinearModel,
    label: str,
    noise_scale: Column,
    *,
    passes: int = 4,
) -> LinearModel:
    """Approximate a least absolute deviations fit with ``passes`` rounds of iteratively reweighted least squares."""
    model = fit_ridge_regression(examples, prior, label, noise_scale)
    for _ in range(passes):
        abs_residual = F.greatest(F.abs(F.col(label) - model.score()), noise_scale / 10)
        model = _fit_weighted(examples, prior, label, 1 / abs_residual)
    return model


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression on a boolean label, with coefficients regularized toward zero."""
    examples = examples.withColumn("_one", F.lit(1.0))
    model = LinearModel({})
    coefficients = np.zeros(len(features) + 1)
    for _ in range(MAX_ITERATIONS):
        probability = model.probability()
        outcome = F.col(label).cast("double")
        step = _newton_step(
            examples,
            [*features, "_one"],
            outcome - probability,
            probability * (1 - probability),
            coefficients,
        )
        coefficients += step
        model = LinearModel(
            dict(zip(features, coefficients.tolist())), float(coefficients[-1])
        )
        if np.abs(step).max() < TOLERANCE:
            break
    return model


def _fit_weighted(
    examples: DataFrame, prior: LinearModel, label: str, sample_weight: Column
) -> LinearModel:
    features = list(prior.weights)
    step = _newton_step(
        examples,
        features,
        sample_weight * (F.col(label) - prior.score()),
        sample_weight,
        np.zeros(len(features)),
    )
    weights = {
        name: prior.weights[name] + delta
        for name, delta in zip(features, step.tolist())
    }
    return LinearModel(weights, prior.intercept)


def _newton_step(
    examples: DataFrame,
    features: Sequence[str],
    gradient: Column,
    curvature: Column,
    offset_from_prior: np.ndarray,
) -> np.ndarray:
    """Compute the weight update from the gradient and curvature of each example's log-likelihood with respect to its score."""
    num_features = len(features)
    terms = [f"_slope * {name}" for name in features]
    terms += [
        f"_curvature * {left} * {right}"
        for left, right in combinations_with_replacement(features, 2)
    ]
    scored = examples.withColumns({"_slope": gradient, "_curvature": curvature})
    sums = np.array(
        scored.selectExpr(*(f"coalesce(sum({term}), 0)" for term in terms)).first()
    )
    upper = np.zeros((num_features, num_features))
    upper[np.triu_indices(num_features)] = sums[num_features:]
    hessian = upper + np.triu(upper, 1).T + PRIOR_PRECISION * np.eye(num_features)
    return np.linalg.lstsq(
        hessian, sums[:num_features] - PRIOR_PRECISION * offset_from_prior, rcond=None
    )[0]
