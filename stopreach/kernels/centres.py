"""Fit centres to a bounded, weighted summary of one area. Spark then validates them against all rows."""

from collections.abc import Callable

import numpy as np

# Maps rows of coordinates into a space where Euclidean distance applies.
Embedding = Callable[[np.ndarray], np.ndarray]

# Both solvers iterate until the cost stops decreasing. At this limit they raise instead of returning unconverged.
MAX_STEPS = 100_000


class ConvergenceError(RuntimeError):
    """Raised when a solver has not converged after ``MAX_STEPS`` iterations."""


def group_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of each non-empty group. ``points`` has one row per point."""
    total_weights = np.bincount(labels, weights)
    weighted_sums = np.array(
        [np.bincount(labels, weights * column) for column in points.T]
    ).T
    return weighted_sums[total_weights > 0] / total_weights[total_weights > 0, None]


def k_means(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    k: int,
    min_gain: float,
    embed: Embedding,
) -> np.ndarray:
    """Refine ``centres``, then add more, up to ``k``, while the relative error reduction exceeds ``min_gain``."""
    centres, errors = _lloyd(points, weights, centres, embed)
    while len(centres) < min(k, len(points)):
        new_centres, new_errors = _lloyd(
            points, weights, np.vstack([centres, points[errors.argmax()]]), embed
        )
        if new_errors.sum() >= (1 - min_gain) * errors.sum():
            break
        centres, errors = new_centres, new_errors
    return centres


def spherical_median(
    vectors: np.ndarray, weights: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the unit vector that minimises the weighted mean angle to the columns of ``vectors``, and that angle.

    Uses Weiszfeld's algorithm. Each step is doubled while the cost decreases, which speeds up progress in
    flat regions and avoids stalling when the estimate coincides with a data point.
    """
    normalised_weights = weights / weights.sum()

    def evaluate(position: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        position = position / np.linalg.norm(position)
        angles = 2 * np.arcsin(
            np.minimum(np.linalg.norm(vectors - position[:, None], axis=0) / 2, 1)
        )
        return position, angles, float((normalised_weights * angles).sum())

    centre, angles, cost = evaluate(start)
    for _ in range(MAX_STEPS):
        weighted_sum = (
            vectors * (normalised_weights / np.maximum(np.sin(angles), 1e-9))
        ).sum(axis=1)
        prev_centre = centre
        step = weighted_sum / np.linalg.norm(weighted_sum) - centre
        prev_cost = cost
        centre, angles, cost = evaluate(prev_centre + step)
        while (candidate := evaluate(prev_centre + 2 * step))[2] < cost:
            centre, angles, cost = candidate
            step = 2 * step
        if cost >= prev_cost * (1 - 1e-9):
            return centre, cost
    raise ConvergenceError(f"The median still moves after {MAX_STEPS} steps.")


def _lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, embed: Embedding
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centres and each point's weighted squared distance to its centre."""
    # Use one of the points as the origin to avoid precision loss in the dot products below.
    origin = embed(points[:1])
    embedded_points = embed(points) - origin
    prev_error = np.inf
    for _ in range(MAX_STEPS):
        embedded_centres = embed(centres) - origin
        labels = (
            np.square(embedded_centres).sum(axis=1) / 2
            - embedded_points @ embedded_centres.T
        ).argmin(axis=1)
        errors = weights * np.square(embedded_points - embedded_centres[labels]).sum(
            axis=1
        )
        centres = group_means(points, weights, labels)
        if errors.sum() >= prev_error:
            return centres, errors
        prev_error = errors.sum()
    raise ConvergenceError(f"The centres still move after {MAX_STEPS} steps.")
