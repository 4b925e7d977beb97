"""The eigendecomposition of a scatter matrix, kept up to date row by row.

Adding a row to a set changes its scatter matrix (the sum of the centred rows'
outer products) by one outer product. The new eigenvalues are the roots of a
secular equation, one between each two old ones; where the change does not
touch an eigenvector, or two eigenvalues are equal, the problem is deflated
first, so that the roots are well apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
_MOST_STEPS = 40


def _secular_roots(d: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (d - x)) with ``d`` rising and ``weights``
    positive, and d - root for each root (row) and each d (column). Each root
    is measured from its nearer pole, so small distances keep their digits."""
    k = len(d)
    ends = np.append(d[1:], d[-1] + weights.sum())
    half = (ends - d) / 2
    gaps = d - d[:, None]
    at_half = 1 + (weights / (gaps - half[:, None])).sum(axis=1)
    near_low = at_half >= 0
    near_low[-1] = True
    origin = np.where(near_low, d, ends)
    from_origin = d - origin[:, None]
    low = np.where(near_low, np.where(at_half >= 0, 0.0, half), -half)
    high = np.where(near_low, np.where(at_half >= 0, half, 2 * half), 0.0)
    x = (low + high) / 2
    left = np.tri(k)
    to_do = np.arange(k)
    for _ in range(_MOST_STEPS):
        now = x[to_do]
        apart = from_origin[to_do] - now[:, None]
        terms = weights / apart
        f = 1 + terms.sum(axis=1)
        open_ = np.abs(f) > 8 * _EPS * (1 + np.abs(terms).sum(axis=1))
        if not open_.any():
            break
        to_do, now, f, slopes = to_do[open_], now[open_], f[open_], (terms / apart)[open_]
        low[to_do], high[to_do] = np.where(f < 0, now, low[to_do]), np.where(f < 0, high[to_do], now)
        slope, slope_left = slopes.sum(axis=1), np.einsum("ij,ij->i", slopes, left[to_do])
        to_low, to_high = (d - origin)[to_do] - now, (ends - origin)[to_do] - now
        a = (to_low + to_high) * f - to_low * to_high * slope
        b = to_low * to_high * f
        c = f - to_low * slope_left - to_high * (slope - slope_left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            new = now + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        inside = (new > low[to_do]) & (new < high[to_do])
        x[to_do] = np.where(inside, new, (low[to_do] + high[to_do]) / 2)
    return origin + x, from_origin - x[:, None]


@dataclass
class Spectrum:
    """Number and mean of the rows seen, and the eigenvalues (rising) and
    eigenvectors (columns) of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add_row(self, row: np.ndarray) -> None:
        away = row - self.mean
        self.n += 1
        self.mean = self.mean + away / self.n
        self._add_outer(away * np.sqrt((self.n - 1) / self.n))

    def add(self, other: Spectrum) -> None:
        """The other rows' scatter, one eigenvector at a time, and the
        distance of the two means."""
        if not other.n:
            return
        away, total = other.mean - self.mean, self.n + other.n
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._add_outer(np.sqrt(value) * vector)
        self._add_outer(away * np.sqrt(self.n * other.n / total))
        self.mean = self.mean + away * (other.n / total)
        self.n = total

    def _add_outer(self, z: np.ndarray) -> None:
        """The decomposition of the matrix plus z z'."""
        part = z @ self.vectors
        length = float(np.sqrt(part @ part))
        if not length:
            return
        tolerance = 8 * _EPS * max(self.values[-1], length * length)
        for k in np.flatnonzero(np.diff(self.values) <= tolerance).tolist():
            r = np.hypot(part[k], part[k + 1])
            if r and part[k]:
                turn = np.array([[part[k + 1], part[k]], [-part[k], part[k + 1]]]) / r
                self.vectors[:, k : k + 2] = self.vectors[:, k : k + 2] @ turn
                part[k], part[k + 1] = 0.0, r
        live = np.flatnonzero(np.abs(part) * length > tolerance)
        if not len(live):
            return
        d, part = self.values[live], part[live]
        roots, apart = _secular_roots(d, part * part)
        # The vector for which these roots are exact keeps the eigenvectors at right angles.
        ratios = -apart
        between = d[:, None] - d
        np.fill_diagonal(between, 1.0)
        exact = np.sqrt(np.abs(np.prod(ratios / between, axis=0))) * np.sign(part)
        turned = exact / apart
        turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
        if len(live) == len(self.values):
            self.values, self.vectors = roots, self.vectors @ turned.T
            return
        self.values[live], self.vectors[:, live] = roots, self.vectors[:, live] @ turned.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]
