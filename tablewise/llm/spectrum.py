"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

By Sylvester's law, the signs in the LDL' factors of ``V - s`` tell how many eigenvalues
lie above s.  Such counts narrow an interval until it holds one eigenvalue; Rayleigh
quotient iteration then converges on it cubically.  As the value found lies inside its
interval, the counts at both ends prove which eigenvalue it is.
"""

from __future__ import annotations

import numpy as np

PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are greater than ``shift``, from the signs of its LDL' pivots."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        one = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        i, j = np.unravel_index(off.argmax(), off.shape)
        if diagonal[one] >= PIVOT * off[i, j]:
            if diagonal[one] == 0:  # nothing but zeros is left
                return positive
            positive += a[one, one] > 0
            rest = np.arange(len(a)) != one
            column = a[rest, one]
            a = a[np.ix_(rest, rest)] - np.outer(column, column / a[one, one])
        else:  # a two by two pivot with a negative determinant: one eigenvalue on either side
            positive += 1
            rest = np.ones(len(a), bool)
            rest[[i, j]] = False
            columns = a[np.ix_(rest, [i, j])]
            a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(a[np.ix_([i, j], [i, j])], columns.T)
            a = (a + a.T) / 2
    return int(positive)


def _iterate(matrix: np.ndarray, start: float, known: np.ndarray, seed: int, size: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, orthogonal to the columns of ``known``."""
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    value, least = start, np.inf
    best = (start, vector)
    for step in range(40):
        vector = vector - known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - quotient * vector)
        if error < least:
            best = quotient, vector
        elif step > 6 and least <= 1e-12 * size:
            break
        least = min(least, error)
        value = start if step < 3 else quotient  # inverse iteration first, to come near the right one
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * size) * np.eye(len(matrix)), vector)
        if not np.isfinite(vector).all():
            break
        vector /= np.abs(vector).max()  # the norm of huge numbers would overflow
    return best


def leading_eigenvectors(matrix: np.ndarray, most: int, floor: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues in falling order, and their unit vectors as columns.

    Eigenvalues of at most ``floor`` times the trace count as zero and are left out.
    Equal eigenvalues get orthogonal vectors.
    """
    size = float(np.trace(matrix))
    values, vectors = [], np.zeros((len(matrix), 0))
    if not size > 0:
        return np.array(values), vectors
    counts = {floor * size: count_above(matrix, floor * size), size * (1 + 1e-9): 0}
    for k in range(1, min(most, counts[floor * size]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= k)
            high = min(s for s, n in counts.items() if n < k)
            narrow = high - low <= 1e-13 * size  # nothing tells the eigenvalues in it apart
            if narrow or counts[low] == k and counts[high] == k - 1:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, k, size)
                if narrow or low < value < high:
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
