"""Multinomial logistic regression using Newton's method, in about ten passes over the examples.

MLlib's ``LogisticRegression`` is unsuitable for raw prices. The prices within a bar are nearly
collinear, so its gradient steps need a hundred passes or more. A single bad tick can also make a
probability underflow, which stops its search well short of the optimum. Newton's method handles
correlated features, and this implementation computes the loss entirely in log space.

An extreme price would still dominate the Hessian and cause false convergence at the starting point.
The fit therefore starts with outlier rows *damped*: scaled down to a limit, which preserves their
predicted class and reduces their loss when misclassified. The limit is raised until the undamped
loss matches the damped loss. That never happens if the outliers have different labels: their classes
then need identical weights, which no step would reach exactly, so nearly equal weights are tied.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, exp, greatest, lit, log

from barwright.models.passes import sum_over_batches
from barwright.workspace import materialize

# Each pass evaluates these multiples of the Newton step at once, instead of a line search.
_STRIDES = np.array([0.2, 0.5, 1.0, 2.0, 5.0])
# Backtracking factor applied to the step for the next pass if none of them lowers the loss.
_RETREAT = 0.02
_CONVERGED = 1e-7
_MAX_PASSES = 200
# Damping limits, as multiples of a typical row's largest feature.
_DAMPING_LIMITS = 10.0 ** np.arange(4, 13)
_SAME_LOSS = 1e-6
# Two weights are treated as equal if their scores for a typical row differ by less than this.
_SAME_SCORE = 1e-9


class LogisticFit(NamedTuple):
    """The best weights found, and the lowest loss so far at the start and after each pass.

    Losses are the undamped mean log loss plus any penalty. The last one corresponds to ``weights``.
    """

    weights: np.ndarray
    losses: list[float]


class _Iterate(NamedTuple):
    """The weights and loss at the end of a pass."""

    weights: np.ndarray
    loss: float


def fit_logistic(
    examples: DataFrame, counts: Sequence[int], penalty: float = 0.0
) -> LogisticFit:
    """Fit an intercept and feature weights for each class by minimizing the mean log loss.

    ``examples`` has the zero-based class index followed by the features; ``counts`` has the class
    sizes. The first class is the baseline, with zero weights. ``penalty`` is the L2 (ridge) penalty.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    initial_weights = np.zeros((len(counts), len(examples.columns)))
    initial_weights[:, 0] = np.log(np.divide(counts, counts[0]))
    if len(counts) == 1:
        return LogisticFit(initial_weights, [0.0])
    magnitudes = [lit(1.0), *map(F.abs, examples.columns[1:])]
    typical_scale, *largest = examples.agg(
        exp(avg(log(greatest(*magnitudes)))), *map(F.max, magnitudes)
    ).first()
    blocks = materialize(examples.mapInArrow(_pack_batches, "block binary"))
    minimize = partial(
        _minimize_loss, blocks, sum(counts), np.maximum(largest, 1.0), penalty
    )

    priors = np.divide(counts, sum(counts))
    history = [_Iterate(initial_weights[1:], -priors @ np.log(priors))]
    for limit in typical_scale * _DAMPING_LIMITS:
        iterates, damped_loss = minimize(history[-1].weights, limit)
        history += iterates
        if abs(history[-1].loss - damped_loss) < _SAME_LOSS:
            break
    else:
        history += minimize(
            _tie_close_weights(history[-1].weights, _SAME_SCORE / typical_scale), limit
        )[0]
        # Conflicting outliers force their features' weights to zero, so retry from the initial weights.
        history += minimize(initial_weights[1:], np.inf)[0]
    losses = [iterate.loss for iterate in history]
    best = history[np.nanargmin(losses)]
    return LogisticFit(
        np.vstack([initial_weights[0], best.weights]),
        np.fmin.accumulate(losses).tolist(),
    )


def _tie_close_weights(weights: np.ndarray, tolerance: float) -> np.ndarray:
    """Replace each weight with that of the first class that matches it within ``tolerance``."""
    with_baseline = np.pad(weights, ((1, 0), (0, 0)))
    first_match = (np.abs(with_baseline[:, None] - weights) < tolerance).argmax(axis=0)
    return np.take_along_axis(with_baseline, first_match, axis=0)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as one matrix to avoid row-by-row conversion on every pass."""
    for batch in batches:
        matrix = np.array([column.to_numpy() for column in batch.columns], dtype=float)
        yield pa.record_batch({"block": [matrix.tobytes()]})


def _minimize_loss(
    blocks: DataFrame,
    examples: int,
    largest: np.ndarray,
    penalty: float,
    weights: np.ndarray,
    limit: float,
) -> tuple[list[_Iterate], float]:
    """Fit rows damped to ``limit`` from ``weights``; return the iterates and final damped loss."""
    # Scale features by their maximum absolute value so that their squares cannot overflow.
    units = np.minimum(largest, limit)
    ridge = np.full_like(weights, penalty) / units / units
    ridge[:, 0] = 0
    ridge, size = ridge.ravel(), weights.size

    best_loss = np.inf
    true_loss = np.inf
    gradient = np.zeros(size)
    step = np.zeros(size)
    trials, iterates = (weights * units)[None], []
    for passes in range(1, _MAX_PASSES + 1):
        results = (
            sum_over_batches(blocks, partial(_evaluate_objective, trials, units, limit))
            / examples
        )
        flat_trials = trials.reshape(-1, size)
        true_losses, losses = results[:, :2].T + (
            flat_trials * ridge * flat_trials
        ).sum(axis=1)
        losses[~np.isfinite(results[:, 1:]).all(axis=1)] = np.inf
        best = losses.argmin()
        if losses[best] < best_loss:
            best_loss = losses[best]
            true_loss = true_losses[best]
            weights = trials[best]
            gradient = results[best, 2 : 2 + size] + ridge * weights.ravel()
            step = _newton_step(
                results[best, 2 + size :].reshape(size, size) + np.diag(ridge), gradient
            )
        elif best_loss == np.inf:
            break
        else:
            step = step * _RETREAT
        iterates.append(_Iterate(weights / units, true_loss))
        if gradient @ step < _CONVERGED:
            return iterates, best_loss
        trials = weights - _STRIDES[:, None, None] * step.reshape(weights.shape)
    raise ArithmeticError(
        f"the logistic regression did not converge in {passes} passes"
    )


def _newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Compute the Newton step, tolerating collinear or badly scaled features."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(hessian / scale / scale[:, None], gradient / scale)[0] / scale
    )


def _evaluate_objective(
    trials: np.ndarray, units: np.ndarray, limit: float, blocks: pa.RecordBatch
) -> np.ndarray:
    """Return one row per trial: the undamped loss, the damped loss, its gradient and Hessian."""
    matrices = (
        np.frombuffer(block.as_py()).reshape(len(units), -1)
        for block in blocks["block"]
    )
    with np.errstate(over="ignore", invalid="ignore"):
        return sum(_evaluate_block(trials, units, limit, matrix) for matrix in matrices)


def _evaluate_block(
    trials: np.ndarray, units: np.ndarray, limit: float, block: np.ndarray
) -> np.ndarray:
    one_hot = block[0] == np.arange(trials.shape[1] + 1)[:, None]
    x = np.vstack([np.ones_like(block[0]), block[1:]])
    damping = np.maximum(np.abs(x).max(axis=0) / limit, 1)
    x = x / damping / units[:, None]

    # The axes are (trial, class, example). The baseline class has a score of 0.
    scores = np.pad(trials, ((0, 0), (1, 0), (0, 0))) @ x
    scores -= scores.max(axis=1, keepdims=True)
    p, losses = _softmax(scores, one_hot)
    is_damped = damping > 1
    undamped_losses = _softmax(
        scores[..., is_damped] * damping[is_damped], one_hot[:, is_damped]
    )[1]
    true_loss = losses.sum(axis=1, where=~is_damped) + undamped_losses.sum(axis=1)

    p = p[:, 1:]
    gradient = (p - one_hot[1:]) @ x.T
    curvature = p[:, :, None] * (np.eye(p.shape[1])[:, :, None] - p[:, None])
    hessian = np.tensordot(curvature, x[:, None] * x, axes=(-1, -1)).swapaxes(2, 3)
    parts = true_loss, losses.sum(axis=1), gradient, hessian
    return np.column_stack([part.reshape(len(trials), -1) for part in parts])


def _softmax(scores: np.ndarray, one_hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return probabilities and per-example log loss from scores shifted to a maximum of 0."""
    exp_scores = np.exp(scores)
    total = exp_scores.sum(axis=1)
    return exp_scores / total[:, None], np.log(total) - np.where(
        one_hot, scores, 0
    ).sum(axis=1)
