"""Numerical solvers with no Spark built-in equivalent. Each takes a batch of problems as an Arrow array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Search bounds for the annual internal rate of return (IRR).
MIN_RATE, MAX_RATE = -0.95, 10.0
_BISECTION_STEPS = 32


def internal_rates(cash_flows: pa.Array) -> pa.Array:
    """Compute the annual IRR, a rate at which net present value (NPV) is 0, for each list of (`day`, `amount`).

    The result is null unless the NPVs at `MIN_RATE` and `MAX_RATE` have opposite signs. Uses bisection on
    log(1 + rate), vectorized across the batch.
    """
    flows = cash_flows.flatten()
    amount = flows.field("amount").to_numpy()
    is_nonzero = amount != 0
    row_index = cash_flows.value_parent_indices().to_numpy()[is_nonzero]
    amount, years = amount[is_nonzero], flows.field("day").to_numpy()[is_nonzero] / 365
    num_rows = len(cash_flows)
    min_years = np.full(num_rows, np.inf)
    max_years = np.full(num_rows, -np.inf)
    np.minimum.at(min_years, row_index, years)
    np.maximum.at(max_years, row_index, years)

    def npv_sign(log_rate: np.ndarray) -> np.ndarray:
        # Discount to the endpoint with the largest weight: every factor stays at or below 1 and the sign is unchanged.
        anchor = np.where(log_rate < 0, max_years, min_years)
        return np.sign(
            np.bincount(
                row_index,
                amount * np.exp(log_rate[row_index] * (anchor[row_index] - years)),
                num_rows,
            )
        )

    low = np.full(num_rows, np.log1p(MIN_RATE))
    high = np.full(num_rows, np.log1p(MAX_RATE))
    low_sign = npv_sign(low)
    is_bracketed = low_sign * npv_sign(high) < 0
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        below_root = npv_sign(midpoint) == low_sign
        low = np.where(below_root, midpoint, low)
        high = np.where(below_root, high, midpoint)
    return pa.array(np.expm1((low + high) / 2), mask=~is_bracketed)


def closest_mixes(differences: pa.Array) -> pa.Array:
    """Find the minimum-norm convex combination of each list of equal-length series.

    Returns its `weights` (non-negative, summing to 1) and its root mean square as `error`.
    """
    fits = []
    for candidates in differences:
        matrix = candidates.values.flatten().to_numpy().reshape(len(candidates), -1).T
        weights = _solve_simplex_weights(matrix)
        fits.append(
            {"weights": weights, "error": np.sqrt(np.mean((matrix @ weights) ** 2))}
        )
    return pa.array(
        fits, pa.struct([("weights", pa.list_(pa.float64())), ("error", pa.float64())])
    )


def _solve_simplex_weights(matrix: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares (Lawson-Hanson) with an extra equation for the sum-to-one constraint.

    The problem is otherwise homogeneous, so normalizing the solution to sum to 1 gives the exact optimum.
    """
    norms = np.linalg.norm(matrix, axis=0)
    if not 0 < norms.min() <= norms.max() < np.inf:
        return (np.arange(len(norms)) == norms.argmin()).astype(float)
    scales = norms.min() / norms
    system = np.vstack([matrix / norms, scales])
    target = np.append(np.zeros(len(matrix)), 1.0)
    solution = np.zeros(len(norms))
    previous_loss = np.inf
    while True:
        residual = target - system @ solution
        negative_gradient = np.where(solution > 0, 0.0, system.T @ residual)
        if negative_gradient.max() <= 0 or residual @ residual >= previous_loss:
            return solution * scales / (solution @ scales)
        previous_loss = residual @ residual
        active = solution > 0
        active[negative_gradient.argmax()] = True
        solution = _solve_active_set(system, target, active, solution)


def _solve_active_set(
    system: np.ndarray, target: np.ndarray, active: np.ndarray, current: np.ndarray
) -> np.ndarray:
    """Step from `current` to the least-squares fit on the `active` columns, dropping any whose weight reaches 0."""
    while True:
        trial = np.zeros_like(current)
        trial[active] = np.linalg.lstsq(system[:, active], target, rcond=None)[0]
        negative_indices = np.flatnonzero(trial < 0)
        if not len(negative_indices):
            return trial
        step_sizes = current[negative_indices] / (
            current[negative_indices] - trial[negative_indices]
        )
        current = np.maximum(current + step_sizes.min() * (trial - current), 0.0)
        active[negative_indices[step_sizes.argmin()]] = False
