"""Singular values and right singular vectors of a small square matrix, through its bidiagonal form.

Householder reflections bring the matrix to upper bidiagonal form. The differential quotient-difference
algorithm with shifts (dqds) finds the squared singular values. A twisted factorisation, one stationary and
one progressive transform that meet where the remainder is smallest, gives the vector of each value.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector u, and the first entry of (I - 2uu')x, whose other entries are zero."""
    size = float(np.linalg.norm(x))
    if size == 0:
        return np.zeros_like(x), 0.0
    first = -size if x[0] > 0 else size
    u = x.copy()
    u[0] -= first
    return u / np.linalg.norm(u), first


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of the form Q' A V."""
    a = np.array(matrix, float)
    d = len(a)
    right = np.eye(d)
    for k in range(d):
        u, a[k, k] = _reflector(a[k:, k])
        a[k:, k + 1:] -= 2 * np.outer(u, u @ a[k:, k + 1:])
        if k + 2 < d:
            u, first = _reflector(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2 * np.outer(a[k + 1:, k + 1:] @ u, u)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ u, u)
            a[k, k + 1] = first
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One dqds step: the new q and e, and the values of d; None if the shift was above the least eigenvalue."""
    new_q, new_e, ds = [], [], []
    d = q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        ds.append(d)
        total = d + off
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = (d * ratio if total else q[i + 1]) - shift
    if d < 0:
        return None
    return new_q + [d], new_e, ds + [d]


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    largest = max(float(np.max(diagonal ** 2, initial=0)), float(np.max(above ** 2, initial=0)))
    if largest == 0:
        return np.zeros(len(diagonal))
    found = []
    parts = [((diagonal ** 2 / largest).tolist(), (above ** 2 / largest).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q) > 1:
            small = [i for i, off in enumerate(e) if off <= EPS * 1e-3 * (shifted + min(q[i], q[i + 1])) or off < 1e-290]
            if small:
                cut = small[-1] + 1
                parts.append((q[:cut], e[:cut - 1], shifted))
                q, e = q[cut:], e[cut:]
                continue
            # A step without a shift keeps the eigenvalues, and its d bound the least of them from below.
            q, e, ds = _transform(q, e, 0.0)
            shift = 0.0 if min(ds) <= 0 else 1.0 / sum(1.0 / d for d in ds)
            while shift > EPS * shifted and (step := _transform(q, e, shift)) is None:
                shift *= 0.5
            if shift > EPS * shifted:
                q, e, _ = step
                shifted += shift
        found.append(shifted + q[0])
    return np.sort(np.array(found))[::-1] * largest


def _twisted(diagonal: np.ndarray, lower: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers of the stationary and the progressive transform of LDL' - value, and the size of the
    remainder where they meet at each position."""
    d, n = diagonal, len(diagonal)
    tiny = np.finfo(float).tiny / EPS
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * lower[i] / pivot
        s[i + 1] = down[i] * lower[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * lower[i] ** 2 + p[i + 1] or tiny
        up[i] = lower[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    return down, up, np.abs(s + p + value)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Columns: unit right singular vectors of a bidiagonal matrix for the given squared values.

    Vectors of equal or close values are made orthogonal; each twist position offers another candidate.
    """
    n = len(diagonal)
    largest = max(float(np.max(np.abs(diagonal), initial=0)), float(np.max(np.abs(above), initial=0)))
    a = diagonal / largest
    a = np.where(np.abs(a) < EPS, EPS, a)
    d, lower = a ** 2, above / largest / a[:-1]
    found = np.zeros((n, len(values)))
    for k, value in enumerate(values / largest ** 2):
        down, up, remainder = _twisted(d, lower, float(value))
        best = None
        for start in np.argsort(remainder, kind="stable"):
            z = np.zeros(n)
            z[start] = 1.0
            for i in range(start - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(start, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.abs(z).max()
            z /= np.linalg.norm(z)
            rest = z - found[:, :k] @ (found[:, :k].T @ z)
            rest -= found[:, :k] @ (found[:, :k].T @ rest)
            size = float(np.linalg.norm(rest))
            if best is None or size > 2 * best[0]:
                best = (size, rest / size) if size else best
            if best and best[0] > 0.1:
                break
        found[:, k] = best[1]
    return found


def principal(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, and the right singular vectors (columns) of the k largest that aren't zero."""
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_values(diagonal, above)
    k = min(k, int(np.sum(values > values[0] * len(values) * EPS)) if len(values) else 0)
    return values, right @ right_vectors(diagonal, above, values[:k]) if k else np.zeros((len(values), 0))
