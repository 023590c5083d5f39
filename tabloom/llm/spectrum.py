"""Largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

An integral of complex shifted solves around an interval of the real line, taken
by quadrature, projects any vectors onto the eigenvectors whose eigenvalues lie
in the interval. Within the projected space the eigenvectors follow from a small
matrix, and repeating the two steps sharpens them. How many eigenvalues lie below
a number is the number of negative pivots of the shifted matrix. Such counts place
the interval in a gap of the spectrum and confirm that no eigenvalue in it is missed.
"""

from __future__ import annotations

import numpy as np

#: Points at which the half circle around the interval is evaluated.
POINTS = 12
#: Eigenvalues closer than this part of their size belong to one interval.
GAP = 1e-3
#: Most repetitions; a few suffice.
ROUNDS = 60


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and next diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


class Spectrum:
    """The eigenvalues of a symmetric matrix, as counts below any number."""

    def __init__(self, a: np.ndarray):
        self.main, self.side = tridiagonal(a)
        self.size = float(np.abs(a).sum(1).max())  # no eigenvalue is larger

    def above(self, x: float) -> int:
        """How many eigenvalues are larger than ``x``."""
        count, pivot = 0, 1.0
        tiny = np.finfo(float).eps * self.size + np.finfo(float).tiny
        for d, s in zip(self.main.tolist(), [0.0, *self.side.tolist()]):
            pivot = d - x - s * s / pivot
            pivot = pivot if abs(pivot) > tiny else -tiny
            count += pivot > 0
        return count

    def value(self, k: int) -> float:
        """The ``k``-th largest eigenvalue, to a small part of :data:`GAP`."""
        low, high = -self.size, self.size
        while high - low > GAP / 50 * max(abs(low), abs(high)) and high - low > 1e-14 * self.size:
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return (low + high) / 2


def intervals(spectrum: Spectrum, count: int) -> list[tuple[float, float]]:
    """Bounds, in gaps of the spectrum, of the intervals that hold the ``count`` largest eigenvalues."""
    value = spectrum.value(1)
    high = value + GAP * abs(value)
    found = []
    for k in range(1, len(spectrum.main) + 1):
        following = spectrum.value(k + 1) if k < len(spectrum.main) else value - spectrum.size
        if value - following > GAP * abs(value):
            found.append(((value + following) / 2, high))
            high = min(found[-1][0], following + abs(following) / 2)
            if k >= count:
                break
        value = following
    return found


def within(a: np.ndarray, spectrum: Spectrum, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between two bounds, falling, and their unit vectors as columns."""
    wanted = spectrum.above(low) - spectrum.above(high)
    angles, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (angles + 1))  # the upper half; the lower one mirrors it
    centre, radius = (low + high) / 2, (high - low) / 2
    space = np.random.default_rng(1).standard_normal((len(a), min(len(a), 2 * wanted + 4)))
    for _ in range(ROUNDS):
        solved = (w * radius * t * np.linalg.solve((centre + radius * t) * np.eye(len(a)) - a, space) for w, t in zip(weights, turns))
        space, _ = np.linalg.qr(sum(solved).real)
        values, turned = np.linalg.eigh(space.T @ a @ space)
        space = space @ turned
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        vectors = space[:, inside]
        error = np.linalg.norm(a @ vectors - vectors * values[inside])
        if len(inside) == wanted and error <= 1e-14 * len(a) * spectrum.size:
            return values[inside], vectors
    raise ArithmeticError(f"{wanted} eigenvalues lie between {low} and {high}, but {len(inside)} were found")


def largest_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Fails if the vectors found don't account for every eigenvalue of an interval.
    """
    spectrum = Spectrum(a)
    values, vectors = zip(*(within(a, spectrum, *bounds) for bounds in intervals(spectrum, count)))
    return np.concatenate(values)[:count], np.concatenate(vectors, axis=1)[:, :count]
