"""Positive-unlabelled (PU) learning: train a linear classifier from trusted positives and unlabelled rows.

The unlabelled rows are a mixture of positives and negatives, and the fraction of positives is the class *prior*. The
loss on negatives can therefore be estimated without negative labels: it is the negative-class loss on the unlabelled
rows minus the prior times the negative-class loss on the trusted positives. Overfitting drives this estimate below
zero, so it is clamped at zero. See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

With logistic loss, the risk is the maximum of two convex functions, and Newton's method minimises it in under ten
passes. Each pass scans all rows, and each task returns fixed-size partial sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.shipping import ship_package

MAX_PASSES, TOLERANCE = 40, 1e-4
SCORE_BINS = 1024

# Lower the estimated prior by this many standard errors. Underestimating it only reduces confidence slightly, whereas
# overestimating it causes false positives.
CONFIDENCE_Z_SCORE = 3.0
MIN_PRIOR = 0.01


@dataclass(frozen=True)
class PuModel:
    """A fitted linear classifier. ``weights`` holds the feature coefficients followed by the intercept."""

    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        return _sigmoid(_margin(features, self.weights))


@dataclass(frozen=True)
class Loss:
    """A mean loss with its gradient and Hessian, evaluated at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, factor: float, other: Loss) -> Loss:
        return Loss(
            *(
                left + factor * right
                for left, right in zip(vars(self).values(), vars(other).values())
            )
        )


def fit_pu_model(
    examples: DataFrame,
    n_features: int,
    prior: float | None = None,
    penalty: float = 1e-5,
) -> PuModel:
    """Fit a model on non-null ``features`` and ``trusted`` columns, using all rows as the unlabelled sample.

    ``examples`` is scanned once per pass, so it should be materialized. ``prior`` is estimated if not provided.
    ``penalty`` is the L2 regularisation strength. If there are no trusted rows, the model always predicts 0.5.
    """
    ship_package(examples.sparkSession)
    losses_at_zero = negative_class_losses(examples, np.zeros(n_features + 1))
    if losses_at_zero is None:
        return PuModel((0.0,) * (n_features + 1), 0.5)
    prior = estimate_prior(examples, *losses_at_zero) if prior is None else prior
    weights = minimise_risk(
        lambda weights: negative_class_losses(examples, weights),
        losses_at_zero,
        prior,
        penalty,
    )
    return PuModel(tuple(weights.tolist()), prior)


def estimate_prior(
    examples: DataFrame, trusted_loss: Loss, unlabelled_loss: Loss
) -> float:
    """Estimate the class prior with the best bin method of Garg et al., "Mixture Proportion Estimation" (2021).

    Rows are scored along the Fisher discriminant between trusted rows and all rows, derived from the losses at zero
    weights. Above any threshold, the fraction of all rows divided by the fraction of trusted rows is an upper bound on
    the prior, which is tight if no negatives exceed the threshold. The chosen threshold minimises the upper confidence
    bound of that ratio.
    """
    mean = 2 * trusted_loss.gradient[:-1]
    overall_mean = 2 * unlabelled_loss.gradient[:-1]
    covariance = 4 * trusted_loss.hessian[:-1, :-1] - np.outer(mean, mean)
    covariance += np.eye(len(mean)) * (0.1 * np.trace(covariance) / len(mean) + 1e-9)
    direction = np.linalg.solve(covariance, mean - overall_mean)
    direction /= np.sqrt(direction @ covariance @ direction) or 1.0
    score = _sigmoid(
        _margin(F.col("features"), (*direction.tolist(), float(-direction @ mean)))
    )
    bins = (
        examples.groupBy(F.floor(score * SCORE_BINS).alias("bin"))
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )

    _, n_above, n_trusted_above = np.array(sorted(bins, reverse=True)).cumsum(axis=0).T
    frac = n_above / n_above[-1]
    trusted_frac = np.maximum(n_trusted_above, 1e-9) / n_trusted_above[-1]
    ratio = frac / trusted_frac
    std_error = (
        _standard_error(frac, n_above[-1])
        + ratio * _standard_error(trusted_frac, n_trusted_above[-1])
    ) / trusted_frac
    best_bin = np.argmin(ratio + CONFIDENCE_Z_SCORE * std_error)
    return float(
        max(
            MIN_PRIOR,
            ratio[best_bin] ** 2
            / (ratio[best_bin] + CONFIDENCE_Z_SCORE * std_error[best_bin]),
        )
    )


def minimise_risk(
    loss_fn: Callable[[np.ndarray], tuple[Loss, Loss]],
    losses_at_zero: tuple[Loss, Loss],
    prior: float,
    penalty: float,
) -> np.ndarray:
    """Find the weights that minimise the non-negative risk, using Newton's method with step halving."""
    identity = np.eye(len(losses_at_zero[0].gradient))
    trusted_mean = 2 * losses_at_zero[0].gradient

    def compute_risks(
        weights: np.ndarray, trusted_loss: Loss, unlabelled_loss: Loss
    ) -> tuple[Loss, Loss]:
        # A row's positive-class loss equals its negative-class loss minus its margin.
        positive_loss = trusted_loss.plus(
            -1, Loss(trusted_mean @ weights, trusted_mean, 0 * identity)
        )
        ridge = Loss(
            penalty * weights @ weights / 2, penalty * weights, penalty * identity
        )
        return ridge.plus(prior, positive_loss), unlabelled_loss.plus(
            -prior, trusted_loss
        )

    def total_risk(positive_risk: Loss, negative_risk: Loss) -> float:
        return positive_risk.value + max(0.0, negative_risk.value)

    weights = np.zeros(len(identity))
    current_risks = compute_risks(weights, *losses_at_zero)
    step, predicted_risk = _newton_step(*current_risks)
    for _ in range(MAX_PASSES):
        if total_risk(*current_risks) - predicted_risk < TOLERANCE:
            break
        trial_risks = compute_risks(weights + step, *loss_fn(weights + step))
        if total_risk(*trial_risks) < total_risk(*current_risks):
            weights, current_risks = weights + step, trial_risks
            step, predicted_risk = _newton_step(*current_risks)
        else:
            step = step / 2
    return weights


def negative_class_losses(
    examples: DataFrame, weights: np.ndarray
) -> tuple[Loss, Loss] | None:
    """Return the mean negative-class logistic loss for trusted rows and for all rows, or None if no row is trusted."""
    n = len(weights)

    def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2 + n + n * n))
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, n - 1)
            sums += [
                loss_sums(features[batch["trusted"].to_numpy(False)], weights),
                loss_sums(features, weights),
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = examples.select("features", "trusted").mapInArrow(
        sum_losses, "cell bigint, amount double"
    )
    totals = np.array(
        [
            amount
            for _, amount in sorted(
                partial_sums.groupBy("cell").sum("amount").collect()
            )
        ]
    )
    if not len(totals) or not totals[0]:
        return None
    trusted, unlabelled = (sums[1:] / sums[0] for sums in totals.reshape(2, -1))
    return tuple(
        Loss(mean[0], mean[1 : n + 1], mean[n + 1 :].reshape(n, n))
        for mean in (trusted, unlabelled)
    )


def loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count and the summed negative-class loss, gradient and Hessian as one flat array."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    margins = design_matrix @ weights
    losses = np.logaddexp(0, margins)
    probs = np.exp(margins - losses)
    hessian = design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
    return np.concatenate(
        [[len(design_matrix), losses.sum()], probs @ design_matrix, hessian.ravel()]
    )


def _newton_step(positive_risk: Loss, negative_risk: Loss) -> tuple[np.ndarray, float]:
    """Return the step that minimises the quadratic approximation of the risk, and the predicted risk after it.

    Clamping the negative-class risk at zero is equivalent to weighting it by a factor in [0, 1]. A ternary search finds
    the factor that maximises the minimum risk.
    """

    def solve(factor: float) -> tuple[np.ndarray, float]:
        combined_risk = positive_risk.plus(factor, negative_risk)
        step = -np.linalg.solve(combined_risk.hessian, combined_risk.gradient)
        return step, combined_risk.value + combined_risk.gradient @ step / 2

    low, high = 0.0, 1.0
    while high - low > 1e-6:
        third = (high - low) / 3
        low, high = (
            (low + third, high)
            if solve(low + third)[1] < solve(high - third)[1]
            else (low, high - third)
        )
    return solve(high)


def _standard_error(proportion: np.ndarray, n: int) -> np.ndarray:
    """Return the standard error of a sample proportion, adjusted to stay positive at proportions of 0 and 1."""
    return np.sqrt(proportion * (1 - proportion) / n + 0.25 / n**2)


def _margin(features: Column, weights: tuple[float, ...]) -> Column:
    return sum(
        (features[i].cast("double") * weight for i, weight in enumerate(weights[:-1])),
        F.lit(weights[-1]),
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
