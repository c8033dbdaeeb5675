"""Huber regression (Huber, 1964) as a custom model family, robust to outliers such as outage months.

The loss for a residual e is e^2 when |e| <= `delta`, and delta * (2|e| - delta) otherwise. The objective is the total
loss plus `alpha` times the sum of squared coefficients; the intercept is not penalised. It is piecewise quadratic, so
Newton's method reaches the exact minimiser as soon as the set of outliers is identified.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import sqrt

import numpy as np

from galeray.errors import InputError
from galeray.models.custom import FitProcedure, aggregation_family
from galeray.models.design import Design
from galeray.models.families import grid
from galeray.models.linear import LinearModel
from galeray.models.preprocessing import FeatureBlock

MAX_ITERATIONS = 200

# Limit the input count because the Hessian is dense.
MAX_INPUTS = 4_096

# Stop when a step's expected loss reduction is below this fraction of the target's total sum of squares.
TOLERANCE = 1e-17

# Outliers have zero curvature. A small floor keeps the Newton step defined even if every row is an outlier.
_MIN_CURVATURE = 1e-6
_STEP_SIZES = 2.0 ** (np.arange(-60, 5) / 2)


def _predict_block(weights: np.ndarray, block: FeatureBlock) -> np.ndarray:
    """Return linear predictions for a block. The last weight is the intercept."""
    return block.inputs @ weights[block.columns] + weights[-1]


def _hessian_and_gradient(
    weights: np.ndarray, delta: float, blocks: Iterator[FeatureBlock]
) -> np.ndarray:
    """Return half the Hessian of the total loss, with half the gradient as an extra row. Mutates the blocks."""
    derivatives = np.zeros((len(weights) + 1, len(weights)))
    # Consecutive blocks usually share columns, so sum them before indexing into the full matrix.
    for _, block_group in groupby(blocks, lambda block: block.columns.tobytes()):
        gram = input_sums = intercept_sums = 0
        for block in block_group:
            residuals = _predict_block(weights, block) - block.targets
            is_outlier = np.abs(residuals) > delta
            row_derivatives = np.array(
                [np.where(is_outlier, _MIN_CURVATURE, 1), residuals.clip(-delta, delta)]
            )
            input_sums += row_derivatives @ block.inputs
            intercept_sums += row_derivatives.sum(axis=1)
            # Scale in place so the product is X.T @ X, which costs half as much as a general matrix product.
            block.inputs[is_outlier] *= sqrt(_MIN_CURVATURE)
            gram += block.inputs.T @ block.inputs
        derivatives[np.ix_(block.columns, block.columns)] += gram
        derivatives[-2:, block.columns] += input_sums
        derivatives[block.columns, -1] += input_sums[0]
        derivatives[-2:, -1] += intercept_sums
    return derivatives


def _directional_derivatives(
    weights: np.ndarray,
    direction: np.ndarray,
    delta: float,
    blocks: Iterator[FeatureBlock],
) -> np.ndarray:
    """Return half the directional derivative of the total loss at each candidate step size."""
    slopes = np.zeros(len(_STEP_SIZES))
    for block in blocks:
        residuals = _STEP_SIZES[:, None] * (
            prediction_change := _predict_block(direction, block)
        )
        residuals += _predict_block(weights, block) - block.targets
        slopes += residuals.clip(-delta, delta, out=residuals) @ prediction_change
    return slopes


def fit_huber(design: Design, delta: float, alpha: float) -> FitProcedure:
    """Fit by Newton's method with line search, using two passes per step. The first step gives the ridge solution."""
    if design.encoder.width > MAX_INPUTS:
        raise InputError(
            f"Huber regression takes up to {MAX_INPUTS} inputs, not {design.encoder.width}"
        )
    penalties = np.append(np.full(design.encoder.width, alpha), 0)
    weights = np.zeros(len(penalties))
    min_improvement = TOLERANCE * design.target.count * (design.target.variance or 1)
    for threshold in (np.inf, *[delta] * MAX_ITERATIONS):
        derivatives = yield partial(_hessian_and_gradient, weights, threshold)
        gradient = derivatives[-1] + penalties * weights
        direction = -np.linalg.lstsq(derivatives[:-1] + np.diag(penalties), gradient)[0]
        if threshold == delta and -gradient @ direction <= min_improvement:
            break
        slopes = yield partial(_directional_derivatives, weights, direction, threshold)
        slopes = slopes + (weights + _STEP_SIZES[:, None] * direction) @ (
            penalties * direction
        )
        weights = (
            weights
            + np.interp(0, [gradient @ direction, *slopes], [0, *_STEP_SIZES])
            * direction
        )
    return LinearModel(float(weights[-1]), weights[:-1])


HUBER = aggregation_family(
    "Huber", fit_huber, grid(delta=[0.005, 0.02], alpha=[1.0, 100.0])
)
