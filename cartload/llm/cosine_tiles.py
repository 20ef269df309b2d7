"""Cosine similarity search between two tiles of vectors, with early pruning of dot products.

After rotation onto their principal axes, unit vectors differ most in their leading dimensions. Once
those are summed, the remainder of a dot product is bounded by the product of the two suffix norms
(Cauchy-Schwarz). A vector is pruned as soon as none of its pairs can reach the threshold.

The suffix norms are appended as two extra dimensions, so a single matrix multiplication adds a
step's dimensions, subtracts the previous suffix bound, and adds the tighter one.
"""

from collections.abc import Iterator

import numpy as np

# Vectors per block, sized so that the product of two blocks fits in the CPU cache.
_BLOCK = 512
# Check the bound after this many dimensions, then each time the dimension count doubles.
_FIRST_STEP = 16
# Tolerance for the single-precision bounds. Matches are verified in double precision.
TOLERANCE = 1e-3


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class RotatedVectors:
    """Nonzero vectors projected onto the columns of ``axes`` for similarity search."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self._exact = rescale_rows(vectors)
        self._norms = np.linalg.norm(self._exact, axis=1)
        rotated = (self._exact / self._norms[:, None] @ axes).astype(np.float32)
        # Each step holds its dimensions, followed by the current and previous suffix norms.
        self._steps = []
        start = 0
        stop = _FIRST_STEP
        prev_suffix_norms = np.zeros(len(rotated), np.float32)
        while start < rotated.shape[1]:
            suffix_norms = np.linalg.norm(rotated[:, stop:], axis=1)
            self._steps.append(
                np.column_stack(
                    [rotated[:, start:stop], suffix_norms, prev_suffix_norms]
                )
            )
            start = stop
            stop = 2 * stop
            prev_suffix_norms = suffix_norms

    def links(
        self, left: range, right: range, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per block, index pairs a < b from the two ranges with cosine >= ``threshold``."""
        for rows in _blocks(left):
            for columns in _blocks(right):
                if rows[0] < columns[-1]:
                    a, b = self._verified(
                        *self.survivors(rows, columns, threshold), threshold
                    )
                    if len(a):
                        yield a, b

    def survivors(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of a block that remain after upper-bound pruning."""
        prev_bounds = None
        for step in self._steps:
            left = step[rows]
            left[:, -1] *= -1
            bounds = left @ step[columns].T
            if prev_bounds is not None:
                bounds += prev_bounds
            column_mask = bounds.max(axis=0) >= threshold - TOLERANCE
            columns = columns[column_mask]
            bounds = bounds.compress(column_mask, axis=1)
            row_mask = bounds.max(axis=1, initial=-np.inf) >= threshold - TOLERANCE
            rows = rows[row_mask]
            prev_bounds = bounds[row_mask]
            if not len(rows):
                break
        return rows, columns

    def _verified(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        dot_products = self._exact[rows] @ self._exact[columns].T
        similarities = dot_products / np.outer(self._norms[rows], self._norms[columns])
        a, b = np.nonzero((similarities >= threshold) & (rows[:, None] < columns))
        return rows[a], columns[b]


def _blocks(indices: range) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(start + _BLOCK, indices.stop))
        for start in indices[::_BLOCK]
    )
