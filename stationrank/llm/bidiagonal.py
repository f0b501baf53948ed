"""Singular values and right singular vectors of a small matrix, for whitening.

Householder reflections turn the matrix into a bidiagonal one.  The differential
quotient-difference algorithm with shifts (dqds) finds its squared singular
values to high relative accuracy, and twisted factorisations give the vectors.
The work depends on the number of columns alone.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
# Values closer than this, relative to the larger one, need their vectors made orthogonal.
CLOSE = 1e-3
# Singular values below this share of the largest count as zero.
NEGLIGIBLE = 1e-12


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector of the reflection that maps ``x`` to a multiple of the first axis, and that multiple."""
    norm = float(np.linalg.norm(x))
    target = -norm if x[0] >= 0 else norm
    v = x.copy()
    v[0] -= target
    size = float(np.linalg.norm(v))
    return (v / size if size else v), target


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of U'RW, and the reflections whose product is W."""
    a, n = np.array(r, float), r.shape[1]
    right: list[np.ndarray] = []
    for k in range(n):
        v, _ = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v, _ = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential quotient-difference step; also its ``d``, negative where the shift is too large."""
    new_q, new_e, ds = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for i in range(len(e)):
        ds[i] = d
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    ds[-1] = new_q[-1] = d
    return new_q, new_e, ds


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling.

    The ``d`` of a step without shift are the inverse diagonal entries of the
    inverse matrix, so the inverse of their inverses' sum never exceeds the
    smallest value: it is Newton's step from below, and safe to shift by.
    """
    found: list[float] = []
    blocks = [(np.asarray(diagonal, float) ** 2, np.asarray(upper, float) ** 2, 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        for _ in range(200 * (len(q) + 1)):
            small = np.flatnonzero(e <= EPS * EPS * (total + np.minimum(q[:-1], q[1:]))) if len(e) else e
            if len(small):
                cut = int(small[-1])
                blocks.append((q[: cut + 1], e[:cut], total))
                q, e = q[cut + 1 :], e[cut + 1 :]
            if len(q) == 1:
                break
            if q[0] < q[-1]:
                q, e = q[::-1].copy(), e[::-1].copy()
            new_q, new_e, ds = _sweep(q, e, 0.0)
            if ds.min() > 0:
                shift = (1 - 4 * len(q) * EPS) / float(np.sum(1 / ds))
                if shift > EPS * total / 4:
                    shifted = _sweep(q, e, shift)
                    if shifted[2].min() >= 0:
                        (new_q, new_e, _), total = shifted, total + shift
            q, e = new_q, new_e
        else:
            raise ArithmeticError("the singular values did not converge")
        found.append(total + float(q[0]))
    return np.sort(np.array(found))[::-1]


class _Twisted:
    """B'B - value as a twisted factorisation, which solves for vectors that lie close to its null space."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        n, tiny = len(diagonal), EPS * EPS * value
        pivot = lambda x: x if abs(x) > tiny else -tiny
        d, low = diagonal**2, upper / diagonal[:-1]
        self.down, self.up = np.empty(n - 1), np.empty(n - 1)
        self.above, self.below = np.empty(n), np.empty(n)
        s, p = np.empty(n), np.empty(n)
        s[0] = -value
        for i in range(n - 1):
            self.above[i] = pivot(s[i] + d[i])
            if self.above[i] == -tiny:
                s[i] = -tiny - d[i]
            self.down[i] = d[i] * low[i] / self.above[i]
            s[i + 1] = self.down[i] * low[i] * s[i] - value
        p[-1] = d[-1] - value
        for i in range(n - 2, -1, -1):
            self.below[i + 1] = pivot(d[i] * low[i] ** 2 + p[i + 1])
            if self.below[i + 1] == -tiny:
                p[i + 1] = -tiny - d[i] * low[i] ** 2
            ratio = d[i] / self.below[i + 1]
            self.up[i] = low[i] * ratio
            p[i] = p[i + 1] * ratio - value
        middle = s + p + value
        self.twist = int(np.argmin(np.abs(middle)))
        self.middle = pivot(middle[self.twist])

    def vector(self) -> np.ndarray:
        """The vector that the factorisation gives at once."""
        z = np.zeros(len(self.above))
        z[self.twist] = 1.0
        return self._back(z)

    def _back(self, z: np.ndarray) -> np.ndarray:
        for i in range(self.twist - 1, -1, -1):
            z[i] -= self.down[i] * z[i + 1]
        for i in range(self.twist, len(z) - 1):
            z[i + 1] -= self.up[i] * z[i]
        return z / np.linalg.norm(z)

    def solve(self, x: np.ndarray) -> np.ndarray:
        """Direction of the solution for the right-hand side ``x``."""
        z, r = x.copy(), self.twist
        for i in range(r):
            z[i + 1] -= self.down[i] * z[i]
        for i in range(len(z) - 2, r - 1, -1):
            z[i] -= self.up[i] * z[i + 1]
        z[:r] /= self.above[:r]
        z[r + 1 :] /= self.below[r + 1 :]
        z[r] /= self.middle
        return self._back(z / np.abs(z).max())


def _orthogonal(z: np.ndarray, others: np.ndarray, noise: np.random.Generator) -> np.ndarray:
    """The unit vector of what ``z`` has beyond the orthonormal ``others``, or of noise if it has nothing."""
    for _ in range(3):
        z = z - others @ (others.T @ z)
        if np.linalg.norm(z) < 1e-12:
            z = noise.standard_normal(len(z))
            z -= others @ (others.T @ z)
        z /= np.linalg.norm(z)
    return z


def leading_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r`` that differ from zero, falling, and their right vectors as columns.

    At most ``most`` are returned.  A vector's sign has its largest entry positive.
    """
    n = r.shape[1]
    diagonal, upper, right = bidiagonalise(r)
    values = squared_singular_values(diagonal, upper)
    values = values[values > NEGLIGIBLE**2 * values[0]][:most] if n and values[0] > 0 else values[:0]
    if not len(values):
        return values, np.zeros((n, 0))
    least = EPS * np.sqrt(values[0])
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    vectors = np.zeros((n, len(values)))
    noise = np.random.default_rng(0)
    for k, value in enumerate(values):
        factors = _Twisted(diagonal, upper, value)
        z = factors.vector()
        start = k
        while start and values[start - 1] - values[start] < CLOSE * values[start - 1]:
            start -= 1
        if start < k:
            near = vectors[:, start:k]
            for _ in range(8):
                z = factors.solve(_orthogonal(z, near, noise))
            z = _orthogonal(z, near, noise)
        vectors[:, k] = z
    for k in range(len(right) - 1, -1, -1):
        v = right[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(0), range(len(values))] < 0, -1.0, 1.0)
