"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

By Sylvester's law, the factor D of ``LDLᵀ = A - shift`` has as many positive eigenvalues as A has
eigenvalues above the shift. Halving an interval by these counts isolates the wanted eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts certify that it has the wanted number.
"""

from __future__ import annotations

import numpy as np

#: Bunch and Parlett's bound: a diagonal pivot is used if it is this large against the largest entry beside the diagonal.
PIVOT = (1 + 17**0.5) / 8


def count_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``a`` are larger than ``shift``."""
    a = a - shift * np.eye(len(a))
    count = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        beside = np.abs(a)
        np.fill_diagonal(beside, 0)
        i, j = np.unravel_index(beside.argmax(), a.shape)
        pivots = [diagonal.argmax()] if diagonal.max() >= PIVOT * beside[i, j] else [i, j]
        block = a[np.ix_(pivots, pivots)]
        if not block.any():
            break
        # A block of two has a negative determinant, so one eigenvalue of either sign.
        count += 1 if len(pivots) == 2 else int(block[0, 0] > 0)
        rest = np.delete(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return count


def _converge(a: np.ndarray, start: float, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from an approximate eigenvalue, at right angles to the vectors already found."""

    def solve(shift: float, v: np.ndarray) -> np.ndarray:
        try:
            w = np.linalg.solve(a - shift * np.eye(len(a)), v)
        except np.linalg.LinAlgError:
            w = np.linalg.solve(a - (shift + tiny) * np.eye(len(a)), v)
        for _ in range(2):
            w = w - found.T @ (found @ w)
            w = w / np.linalg.norm(w)
        return w

    v = np.random.default_rng(len(found)).normal(size=len(a))
    for _ in range(3):
        v = solve(start, v)
    value = v @ a @ v
    error = np.linalg.norm(a @ v - value * v)
    while error > 0:
        better = solve(value, v)
        moved = better @ a @ better
        left = np.linalg.norm(a @ better - moved * better)
        # Cubic convergence ends at the precision of doubles, where a step gains nothing.
        if not left < error / 2:
            break
        value, v, error = moved, better, left
    return float(value), v


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a positive semidefinite matrix in falling order, and unit eigenvectors as rows.

    Eigenvalues that are equal in double precision get vectors at right angles to each other.
    """
    k = min(k, len(a))
    top = float(np.trace(a))
    values, vectors = np.zeros(k), np.zeros((0, len(a)))
    if not top > 0:
        return values, np.eye(len(a))[:k]
    tiny = 4 * len(a) * np.finfo(float).eps * top
    for number in range(1, k + 1):
        low, high = -tiny, (values[number - 2] if number > 1 else top) + tiny
        above_low, above_high = len(a), count_above(a, high)
        while True:
            # Two eigenvalues in the interval can be one value twice; then it shrinks until they are equal in double precision.
            while (above_low > number or above_high < number - 1) and high - low > tiny:
                middle = (low + high) / 2
                above = count_above(a, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
            value, vector = _converge(a, (low + high) / 2, vectors, tiny)
            if count_above(a, value - 2 * tiny) >= number > count_above(a, value + 2 * tiny) or high - low <= tiny:
                break
            # The iteration went to a neighbour outside the interval: start nearer.
            middle = (low + high) / 2
            above = count_above(a, middle)
            low, above_low, high, above_high = (middle, above, high, above_high) if above >= number else (low, above_low, middle, above)
        values[number - 1] = max(value, 0.0)
        vectors = np.vstack([vectors, vector])
    return values, vectors
