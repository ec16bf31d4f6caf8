"""Leading eigenvalues and eigenvectors of a symmetric matrix by slicing its spectrum.

Factoring a matrix shifted by s as L D Lt shows how many eigenvalues lie above s: as many
as D has positive ones. Such counts fence in one eigenvalue after the other, Rayleigh
quotient iteration then finds it with its vector, and two last counts prove its place in
the order.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a) > 1:
        below = np.abs(a[1:, 0])
        far = int(np.argmax(below)) + 1
        largest, pair = below[far - 1], False
        if abs(a[0, 0]) < _PIVOT * largest:
            across = np.abs(a[far])
            across[far] = 0
            if abs(a[0, 0]) * across.max() < _PIVOT * largest**2:
                pair = abs(a[far, far]) < _PIVOT * across.max()
                order = np.arange(len(a))
                order[[1 if pair else 0, far]] = order[[far, 1 if pair else 0]]
                a = a[np.ix_(order, order)]
        if pair:
            # A pivot of two rows has one positive and one negative eigenvalue.
            above += 1
            side = a[2:, :2]
            a = a[2:, 2:] - side @ np.linalg.solve(a[:2, :2], side.T)
        else:
            above += int(a[0, 0] > 0)
            side = a[1:, 0]
            a = a[1:, 1:] - np.outer(side, side / a[0, 0]) if a[0, 0] else a[1:, 1:]
    return above + int(len(a) and a[0, 0] > 0)


def _turned(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, grain: float) -> np.ndarray:
    """One step of inverse iteration, kept at right angles to the vectors already found."""
    try:
        turned = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        turned = np.linalg.solve(matrix - (shift + grain) * np.eye(len(matrix)), vector)
    for _ in range(2):
        turned = turned / np.linalg.norm(turned)
        turned = turned - found.T @ (found @ turned)
    return turned / np.linalg.norm(turned)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a positive semidefinite matrix in falling order,
    and a unit eigenvector of each as rows. Eigenvalues that are zero to working precision
    are left out. Each vector's entry of largest size is positive."""
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
    grain = reach * size * np.finfo(float).eps
    values, vectors = np.zeros(0), np.zeros((0, size))
    random = np.random.default_rng(13)
    for place in range(1, min(count, size) + 1):
        low, high, at_low, at_high = grain, reach + grain, eigenvalues_above(matrix, grain), 0
        if at_low < place:
            break
        vector, steps = None, 0
        for _ in range(200):
            if vector is not None:
                break
            # Fence the eigenvalue in until it is alone, or until those beside it are as good as equal.
            while high - low > 4 * grain and (at_low > place or at_high < place - 1 or steps):
                steps = max(steps - 1, 0)
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                low, high, at_low, at_high = (middle, high, above, at_high) if above >= place else (low, middle, at_low, above)
            trial = _turned(matrix, (low + high) / 2, random.standard_normal(size), vectors, grain)
            slack = 4 * grain if high - low <= 4 * grain else 0
            for _ in range(12):
                value = float(trial @ matrix @ trial)
                if not low - slack <= value <= high + slack:
                    break
                if np.linalg.norm(matrix @ trial - value * trial) <= 4 * grain:
                    vector = _turned(matrix, value, trial, vectors, grain)
                    break
                trial = _turned(matrix, value, trial, vectors, grain)
            steps = 2
        value = float(vector @ matrix @ vector) if vector is not None else np.nan
        if not eigenvalues_above(matrix, value - 16 * grain) >= place > eigenvalues_above(matrix, value + 16 * grain):
            raise ArithmeticError(f"eigenvalue {place} could not be confirmed")
        values = np.append(values, value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return values, vectors
