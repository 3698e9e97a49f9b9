"""Singular values and right singular vectors of one small matrix, by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal, the differential qd
algorithm finds the singular values with high relative accuracy, small ones
too, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector of the reflection that turns ``x`` onto its first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of a square ``r`` = U B V'."""
    b, width = np.array(r, float), len(r)
    v = np.eye(width)
    for k in range(width):
        left = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(left, left @ b[k:, k:])
        if k + 2 < width:
            right = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ right, right)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ right, right)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential qd transform with a shift; also its running differences."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d[0] = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d[i] + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d[i + 1] = d[i] * ratio - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, largest first, from squared diagonals of a bidiagonal matrix."""
    found = []
    floor = max(q.max(), e.max(initial=0)) * 1e-60 or 1e-300
    blocks = [(np.maximum(q, floor), e.copy(), 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        if len(q) == 1:
            found.append(base + q[0])
            continue
        cut = np.flatnonzero(e <= (10 * EPS) ** 2 * (base + np.minimum(q[:-1], q[1:])))
        if len(cut):
            k = cut[-1] + 1
            blocks += [(q[:k], e[: k - 1], base), (q[k:], e[k:], base)]
            continue
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        # Without a shift, the differences are one over the diagonal of the
        # inverse: their harmonic sum is a lower bound of the smallest value.
        q, e, _ = _step(q, e, 0.0)
        shift = (1 - 1e-10) / np.sum(1 / _step(q, e, 0.0)[2])
        while shift > EPS * base:
            next_q, next_e, d = _step(q, e, shift)
            if d.min() > 0:
                q, e, base = next_q, next_e, base + shift
                break
            shift /= 2
        blocks.append((np.maximum(q, floor), e, base))
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and how well each twist fits."""
    q, e, n = a * a, b * b, len(a)
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.empty(n)
    tiny = EPS * EPS * value or 1e-300
    for i in range(n - 1):
        down[i] = a[i] * b[i] / (q[i] + s[i] or tiny)
        s[i + 1] = down[i] * b[i] / a[i] * s[i] - value
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        ratio = q[i] / (e[i] + p[i + 1] or tiny)
        up[i] = b[i] / a[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return down, up, np.abs(s + p + value)


def _vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B, one column for each of ``values`` of one unbroken block."""
    out = np.zeros((len(a), len(values)))
    for j, value in enumerate(values):
        down, up, misfit = _twisted(a, b, value)
        near = out[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * value]
        best = 0.0
        for k in np.argsort(misfit):
            z = np.zeros(len(a))
            z[k] = 1
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, len(a) - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            z -= near @ (near.T @ z)
            size = np.linalg.norm(z)
            if size > best:
                best, out[:, j] = size, z / size
            # Values that all but agree share their best twist; another one tells them apart.
            if best > 0.5:
                break
        out[:, j] -= near @ (near.T @ out[:, j])
        out[:, j] /= np.linalg.norm(out[:, j])
    return out


def right_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` squared singular values of ``r`` and their right vectors, in columns.

    Values that are zero but for rounding are left out.
    """
    a, b, v = bidiagonalise(r)
    size = np.sqrt(np.sum(a * a) + np.sum(b * b))
    if not size:
        return np.empty(0), np.empty((len(r), 0))
    a[np.abs(a) < 1e-30 * size] = 1e-30 * size
    ends = [*(np.flatnonzero(np.abs(b) <= EPS * size) + 1), len(a)]
    values, vectors, start = [], [], 0
    for end in ends:
        block = slice(start, end), slice(start, end - 1)
        top = squared_values(a[block[0]] ** 2, b[block[1]] ** 2)[:count]
        top = top[np.sqrt(top) > len(r) * EPS * size]
        values.append(top)
        vectors.append(v[:, block[0]] @ _vectors(a[block[0]], b[block[1]], top))
        start = end
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]
